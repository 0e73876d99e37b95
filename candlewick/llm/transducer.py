"""State machines for byte-level BPE: an encoder (bytes to tokens) and a decoder (tokens to text).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes. A transducer can therefore hypothesise token boundaries and validate each one
against the previous token. The determinised transducer tracks all viable hypotheses and emits a
token once they agree on it. The required lookahead depends on the vocabulary, not on the input.
There are too many states to enumerate, so they are built lazily on first use.
"""

import marshal
import math
from array import array
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

MAX_STATES = 250_000
START_STATE = 0

Tokens = tuple[int, ...]
# One hypothesis: the tokens pending until all hypotheses agree, and the bytes read after them.
EncoderState = tuple[Tokens, bytes]
# One step in merging a token's bytes: the first part, the last part, and the next merge's rank.
MergeStep = tuple[bytes, bytes, float]

_INITIAL_ENCODER_STATE: EncoderState = ((), b"")
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


class Transducer:
    """BPE encoder equivalent to repeatedly merging the leftmost lowest-rank pair.

    ``ranks`` must contain all 256 single bytes. When the state cache reaches ``max_states`` it is
    cleared and rebuilt lazily, which bounds memory without affecting results.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._merges: dict[int, list[MergeStep]] = {}
        self._max_states = max_states
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece of text. A piece that is in the vocabulary becomes a single token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        state, tokens = START_STATE, []
        for byte in piece:
            if (next_state := self._targets[byte].get(state)) is None:
                emitted, state = self.move(state, byte)
            else:
                emitted = self._outputs[byte].get(state)
                state = next_state
            if emitted:
                tokens += emitted
        tokens += self._ending(state)
        return tokens

    def move(self, state: int, byte: int) -> tuple[Tokens, int]:
        """Build the transition on ``byte`` and return the emitted tokens and the next state."""
        hypotheses = marshal.loads(self._states[state])
        new_byte = _SINGLE_BYTES[byte]
        prefixes = self._prefixes
        viable = [
            (pending, extended)
            for pending, suffix in hypotheses
            if (extended := suffix + new_byte) in prefixes
        ]
        if final_tokens := self._ending(state):
            viable.append((tuple(final_tokens), new_byte))
        if emitted := _common_prefix(min(viable)[0], max(viable)[0]):
            viable = [(pending[len(emitted) :], suffix) for pending, suffix in viable]

        if len(self._states) >= self._max_states:
            self._forget()
            return emitted, self._number(viable)
        if emitted:
            self._outputs[byte][state] = self._distinct_outputs.setdefault(
                emitted, emitted
            )
        return emitted, self._targets[byte].setdefault(state, self._number(viable))

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._ending_tokens, self._ending_bounds = array("i"), array("i", [0])
        # Per-byte tables and interned outputs avoid allocating an object for each transition.
        self._targets: list[dict[int, int]] = [{} for _ in _SINGLE_BYTES]
        self._outputs: list[dict[int, Tokens]] = [{} for _ in _SINGLE_BYTES]
        self._distinct_outputs: dict[Tokens, Tokens] = {}
        self._fits_after: dict[int, dict[int | None, bool]] = defaultdict(dict)
        self._number([_INITIAL_ENCODER_STATE])

    def _number(self, hypotheses: list[EncoderState]) -> int:
        # Serialising cuts memory to a fifth. Marshal version 2 gives equal bytes for equal values.
        serialized = marshal.dumps(hypotheses, 2)
        state_id = self._numbers.setdefault(serialized, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialized)
            self._ending_tokens.extend(self._ending_here(hypotheses))
            self._ending_bounds.append(len(self._ending_tokens))
        return state_id

    def _ending(self, state: int) -> Sequence[int]:
        """Return the tokens to flush if the input ends in this state."""
        return self._ending_tokens[
            self._ending_bounds[state] : self._ending_bounds[state + 1]
        ]

    def _ending_here(self, hypotheses: list[EncoderState]) -> Tokens:
        """Return the tokens of the only hypothesis that allows a boundary after the last byte."""
        for pending, suffix in hypotheses:
            if (token := self._ranks.get(suffix)) is not None:
                prev_token = pending[-1] if pending else None
                if (is_valid := self._fits_after[token].get(prev_token)) is None:
                    is_valid = self._fits_after[token][prev_token] = self._may_follow(
                        prev_token, token
                    )
                if is_valid:
                    return (*pending, token)
        return ()

    def _may_follow(self, prev_token: int | None, token: int) -> bool:
        """Check that both tokens are fully merged before any merge applies across the boundary."""
        right = self._merges_of(token)
        if right[-1][0] != self._tokens[token]:
            return False
        if prev_token is None:
            return True
        left = iter(self._merges_of(prev_token))
        right = iter(right)
        (_, last, left_rank), (first, _, right_rank) = next(left), next(right)
        while True:
            boundary_rank = self._ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                first, _, right_rank = next(right)
            elif left_rank < math.inf:
                _, last, left_rank = next(left)
            else:
                return True

    def _merges_of(self, token: int) -> list[MergeStep]:
        if token not in self._merges:
            parts = [_SINGLE_BYTES[byte] for byte in self._tokens[token]]
            steps = []
            while not steps or steps[-1][2] < math.inf:
                ranks = [
                    self._ranks.get(left + right, math.inf)
                    for left, right in pairwise(parts)
                ]
                steps.append(
                    (parts[0], parts[-1], min_rank := min(ranks, default=math.inf))
                )
                if min_rank < math.inf:
                    i = ranks.index(min_rank)
                    parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._merges[token] = steps
        return self._merges[token]


def _common_prefix(left: Tokens, right: Tokens) -> Tokens:
    while left != right[: len(left)]:
        left = left[:-1]
    return left


def _build_utf8_transitions() -> list[list[int]]:
    """Build the UTF-8 transition table. A state is the number of continuation bytes expected."""

    def get_next_state(remaining: int, byte: int) -> int:
        if 0x80 <= byte < 0xC0:
            return max(remaining - 1, 0)
        return sum(byte >= lead for lead in (0xC2, 0xE0, 0xF0)) if byte <= 0xF4 else 0

    return [
        [get_next_state(remaining, byte) for byte in range(256)]
        for remaining in range(4)
    ]


class StreamDecoder:
    """Incremental token decoder that buffers incomplete UTF-8 characters.

    The concatenated output does not depend on how tokens are chunked. Invalid bytes become U+FFFD.
    """

    _MOVES = _build_utf8_transitions()

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank, b"\xff") for rank in range(self._unknown + 1)]
        )
        self._unfinished = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode tokens and return the completed characters. An unknown id is one invalid byte."""
        ids = np.asarray(ids)
        indices = np.where(
            (ids >= 0) & (ids < self._unknown), ids, self._unknown
        ).astype(np.int32)
        data = self._unfinished + self._tokens.take(indices).buffers()[2].to_pybytes()
        # Every lead byte resets the state machine, so the last three bytes determine its state.
        remaining, split_index = 0, len(data)
        for i in range(max(len(data) - 3, 0), len(data)):
            if self._MOVES[0][data[i]]:
                split_index = i
            remaining = self._MOVES[remaining][data[i]]
        split_index = split_index if remaining else len(data)
        self._unfinished = data[split_index:]
        return data[:split_index].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next stream."""
        buffered, self._unfinished = self._unfinished, b""
        return buffered.decode(errors="replace")
