"""Byte-level BPE encoding and decoding of whole texts, without a shuffle.

The ranks are broadcast, and each task compiles them into a transducer as far as its texts need.
"""

import base64
from array import array
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from candlewick.llm.frames import map_column, map_texts
from candlewick.llm.pieces import SPLIT_PATTERN, pretokenize
from candlewick.llm.transducer import StreamDecoder, Transducer

REMEMBERED_PIECES = 250_000
MAX_CACHED_PIECE_LENGTH = 32
TOKENS_PER_CHUNK = 4096


class _TokenIdCache(dict[str, bytes]):
    """The token ids of short pieces, most of which recur.

    Frequent pieces are met early, so it is the newest quarter that makes room when it is full.
    """

    def __init__(self, transducer: Transducer):
        self._encode = transducer.encode

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._encode(piece.encode())).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                for _ in range(REMEMBERED_PIECES // 4):
                    self.popitem()
            self[piece] = packed
        return packed


class Codec:
    """Encodes and decodes single texts within a task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._decoder = StreamDecoder(ranks)

    def encode(self, text: bytes) -> np.ndarray:
        pieces = pretokenize(text.decode(errors="replace"), self._pattern)
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, pieces)), np.int32
        )

    def decode(self, ids: np.ndarray) -> str:
        steps = range(0, len(ids), TOKENS_PER_CHUNK)
        parts = [self._decoder.feed(ids[at : at + TOKENS_PER_CHUNK]) for at in steps]
        return "".join(parts) + self._decoder.finish()

    @cached_property
    def _packed_ids(self) -> _TokenIdCache:
        return _TokenIdCache(Transducer(self._ranks))


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has a token in Base64 and its rank on each line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
) -> DataFrame:
    """Replace ``text`` by its ``token_ids``, encoding each match of ``pattern`` separately.

    There are no special tokens. Null and empty texts have no tokens, and bytes that are not UTF-8
    are read as U+FFFD. Every row gives one row, repeated ones too. With ``verify``, the job fails
    on a text whose tokens do not decode to it, as happens if ``pattern`` skips characters.
    """

    def token_ids(codec: Codec, text: bytes) -> tuple[np.ndarray]:
        ids = codec.encode(text)
        if verify and codec.decode(ids) != text.decode(errors="replace"):
            raise ValueError("the tokens of a text do not decode to it")
        return (ids,)

    return map_texts(
        docs,
        _make_task_initializer(token_ids, docs, ranks, pattern),
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``token_ids`` by their ``text``, streaming them through a UTF-8 state machine.

    Null and empty lists give empty text. Null and unknown ids, and bytes that are not UTF-8, become
    U+FFFD. Every row gives one row, repeated ones too.
    """
    start = _make_task_initializer(
        lambda codec, ids: (codec.decode(ids),), encoded, ranks, SPLIT_PATTERN
    )
    ids = coalesce("token_ids", F.array())
    return map_column(encoded, "token_ids", ids, start, "text string")


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``encode`` and then ``decode`` in one pass, giving both ``token_ids`` and ``text``."""

    def there_and_back(codec: Codec, text: bytes) -> tuple[np.ndarray, str]:
        return (ids := codec.encode(text)), codec.decode(ids)

    start = _make_task_initializer(there_and_back, docs, ranks, pattern)
    return map_texts(docs, start, "token_ids array<int>, text string")


def _make_task_initializer(
    function: Callable[..., tuple],
    rows: DataFrame,
    ranks: dict[bytes, int],
    pattern: str,
) -> Callable[[], Callable]:
    """What starts a task: ``function`` with a new codec as the first argument."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    return lambda: partial(function, Codec(shared.value, pattern))
