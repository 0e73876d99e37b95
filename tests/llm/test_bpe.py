from itertools import batched, pairwise

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import bpe
from candlewick.llm.pieces import pretokenize
from candlewick.llm.queries import read_ranks
from candlewick.llm.transducer import START_STATE, StreamDecoder, Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_from_texts,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TOKENIZER_EDGE_CASES = [
    "I'll say it's DON'T, they've 1,234.50 of ½ <|endoftext|>",
    "spaces   and\t\ttabs \n\n\n end  \u3000\u00a0 ",
    "-" * 1001 + "=" * 333 + " " * 500 + "a" * 777,
    "日本語のテキスト، مرحبا 👩‍👩‍👧 antidisestablishmentarianism",
    "new\u088f's letters \U000323b0'll and digits 1\U00011de0't",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def reference_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in pairwise(parts)]
        merges = [(ranks[pair], pos) for pos, pair in enumerate(pairs) if pair in ranks]
        if not merges:
            return [ranks[part] for part in parts]
        _, pos = min(merges)
        parts[pos : pos + 2] = [pairs[pos]]


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "tests", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_every_code_point(kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    expected = bytes(
        make_tiktoken_encoding(BYTE_RANKS, kind).encode_ordinary(text)
    ).decode()
    assert not set(pretokenize(text, regex.compile(kind))) ^ set(expected)


def test_pattern_with_capture_groups_uses_full_matches(ranks):
    pattern, text = r"( ?)(\w+)|\W", "one two, three"
    expected = make_tiktoken_encoding(ranks, pattern).encode_ordinary(text)
    assert bpe.Codec(ranks, pattern).encode(text.encode()).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.sampled_from([3, 1000]),
)
def test_transducer_matches_reference_bpe_for_any_vocabulary(
    tokens, pieces, max_states
):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    transducer = Transducer(ranks, max_states)
    for piece in map(str.encode, pieces):
        assert transducer.encode(piece) == reference_bpe_encode(piece, ranks)


def test_transducer_lookahead_is_bounded_for_long_pieces(ranks):
    transducer = Transducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    state, pending_bytes = START_STATE, 0
    for byte in "".join(generate_text(0, 2000).split()).encode() + b"a" * 2000:
        emitted, state = transducer.move(state, byte)
        pending_bytes += 1 - sum(map(token_lengths.get, emitted))
        assert pending_bytes <= 24


def test_token_ids_are_unchanged_when_piece_cache_is_full(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 20)
    codec = bpe.Codec(ranks, bpe.SPLIT_PATTERN)
    text = generate_text(0, 3000)
    assert codec.encode(text.encode()).tolist() == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)
    assert 15 < len(codec._packed_ids) <= 20


@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)).map(b"".join),
    st.integers(1, 5),
)
def test_stream_decoder_output_is_independent_of_chunk_size(data, chunk_size):
    decoder = StreamDecoder(BYTE_RANKS)
    parts = [decoder.feed(token_ids) for token_ids in batched(data, chunk_size)]
    assert "".join(parts) + decoder.finish() == data.decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_byte():
    decoder = StreamDecoder(BYTE_RANKS)
    assert [decoder.feed([byte]) for byte in "aé😀".encode()] == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    texts = (EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES) * 2
    reference_encoding = make_tiktoken_encoding(ranks)
    encoded_df = bpe.encode(
        add_conflicting_columns(make_documents_from_texts(spark, texts), "token_ids"),
        ranks,
        verify=True,
    )
    token_ids = [
        row["token_ids"] for row in check_and_drop_conflicting_columns(encoded_df)
    ]
    assert token_ids == [
        reference_encoding.encode_ordinary(text or "") for text in texts
    ]
    decoded_rows = check_and_drop_conflicting_columns(bpe.decode(encoded_df, ranks))
    assert [row["text"] for row in decoded_rows] == [text or "" for text in texts]


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    cases = [None, [], [97, None, 98], [97, 999], [0xC3]]
    encoded_df = spark.createDataFrame(
        [(token_ids,) for token_ids in cases], "token_ids array<int>"
    )
    texts = [row.text for row in bpe.decode(encoded_df, BYTE_RANKS).collect()]
    assert texts == ["", "", "a\ufffdb", "a\ufffd", "\ufffd"]


def test_lossy_pattern_or_vocabulary_is_rejected(spark):
    docs_df = make_documents_from_texts(spark, ["a b"])
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(docs_df, {b"a": 0})
    with pytest.raises(Exception, match="do not decode"):
        bpe.encode(docs_df, BYTE_RANKS, pattern=r"\w+", verify=True).collect()


def test_empty_input_returns_empty_output(spark):
    assert bpe.decode(
        bpe.encode(make_documents_from_texts(spark, []), BYTE_RANKS), BYTE_RANKS
    ).isEmpty()
