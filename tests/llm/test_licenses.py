"""Tests for license detection. The text around the notices and the edits to them are synthetic."""

import math
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import licenses
from candlewick.llm.license_templates import NOTICES, TEMPLATES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_from_texts,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

MIT_TEXT = next(notice.text for notice in NOTICES if notice.label == "mit")
LETTER_TEXT_STRATEGY = st.lists(st.sampled_from("abcdef"), min_size=1, max_size=30).map(
    " ".join
)


def find_matches(text: str, templates=TEMPLATES, seed: int = 0) -> list[licenses.Match]:
    index = licenses.TemplateIndex(templates, defaultdict(Random(seed).random))
    return index.matches(licenses.split_words(text.encode()))


def reference_edit_distance(pattern: list[str], words: list[str]) -> int:
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


@settings(deadline=None, max_examples=400)
@given(
    LETTER_TEXT_STRATEGY,
    LETTER_TEXT_STRATEGY,
    st.sampled_from([0, 0.2, 0.4, 0.6]),
    st.integers(0, 9),
)
def test_index_finds_best_match_for_any_idf_weights(
    template_text, text, tolerance, seed
):
    matches = find_matches(
        text, [Template("x", template_text, tolerance=tolerance, weight=1)], seed
    )
    edits = reference_edit_distance(template_text.split(), text.split())
    length = len(template_text.split())
    expected = 1 - edits / length if edits <= math.floor(tolerance * length) else None
    assert max((match.score for match in matches), default=None) == expected


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_notice_in_comment_is_distinguished_from_similar_licenses(notice):
    commented = notice.text.upper().replace(", ", ",\n// ")
    (match,) = find_matches(
        f"{generate_text(0, 24)} {commented} {generate_text(1)}", NOTICES
    )
    assert (match.label, match.start, match.score) == (notice.label, 24, 1.0)


def test_matching_tolerates_edits_but_requires_key_phrases():
    reworded = MIT_TEXT.replace("person ", "legal entity ").replace("merge, ", "")
    (match,) = find_matches(reworded)
    assert (match.label, match.score) == ("mit", pytest.approx(1 - 3 / match.end))
    assert find_matches(MIT_TEXT.replace("is hereby granted", "is not granted")) == []


def test_out_of_order_words_do_not_match():
    words = MIT_TEXT.split()
    assert find_matches(" ".join(words[20:] + [generate_text(0)] + words[:20])) == []
    assert (
        find_matches("license apache, by cc, mit a license, émit license, gnu license")
        == []
    )


def test_idf_counts_each_document_once(spark):
    docs_df = make_documents_from_texts(spark, ["a a b", "A", None]).repartition(2)
    idf = licenses.compute_idf(docs_df, [Template("x", "a b c")])
    assert idf == {b"a": math.log(4 / 3), b"b": math.log(2), b"c": math.log(4)}


def test_edge_case_texts_are_scanned_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} MIT_License.", "cc-by " * 5000]
    docs_df = make_documents_from_texts(spark, texts)
    rows = check_and_drop_conflicting_columns(
        licenses.scan(
            add_conflicting_columns(docs_df.union(docs_df), "matches", "n_words")
        )
    )
    assert rows[: len(texts)] == rows[len(texts) :]
    assert [row["n_words"] for row in rows[:5]] == [0, 0, 0, 1, 2]
    actual = [
        [(match["label"], match["start"]) for match in row["matches"]] for row in rows
    ]
    expected_mentions = [
        [("mit", 70_000)],
        [("cc-by", start) for start in range(0, 10_000, 2)],
    ]
    assert actual[: len(texts)] == [[]] * len(EDGE_CASE_TEXTS) + expected_mentions


def test_empty_input_returns_empty_output(spark):
    assert licenses.scan(make_documents_from_texts(spark, [])).isEmpty()
