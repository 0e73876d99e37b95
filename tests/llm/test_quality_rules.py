"""Tests for rule-based quality filtering. The low-quality text is synthetic."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from candlewick.llm import quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    make_labels_df,
    make_documents_from_texts,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal

SOUND = dict(zip(quality_rules.COUNT_COLUMNS, (1000, 5000, 0, 0, 0, 10, 100, 100)))


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_counts_and_labels(spark, rows):
    """Build counts and labels from ``(lang, quality, overrides)`` rows, defaulting to passing counts."""
    counts = [
        (n, lang, *(SOUND | overrides).values())
        for n, (lang, _, overrides) in enumerate(rows)
    ]
    schema = ", ".join(
        ["doc_id long, lang string", *[f"{name} long" for name in SOUND]]
    )
    labels = [(n, quality) for n, (_, quality, _) in enumerate(rows)]
    return spark.createDataFrame(counts, schema), make_labels_df(
        spark, "quality", labels
    )


def test_text_counts_match_reference_implementation(spark):
    rng = Random(0)
    fragments = ["a", "b", "ab", "é#", "<|>", " ", " ", " ", "\n", "\t", "\r"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    texts += ["a a a", "a a a a", "a b c a b c", "a b c x a b c", "a bc d ab c d"]
    counts_df = quality_rules.add_text_counts(make_documents_from_texts(spark, texts))
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert_rows_equal(
        counts_df.select("doc_id", *quality_rules.COUNT_COLUMNS[:5]), expected
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    unique_words_text = " ".join(map(str, range(300_000)))
    assert (
        quality_rules.add_text_counts(
            make_documents_from_texts(spark, [unique_words_text])
        )
        .first()
        .n_repeat_words
        == 0
    )


def test_counts_unicode_uppercase_and_punctuation(spark):
    row = quality_rules.add_text_counts(
        make_documents_from_texts(spark, ["Éa, ΣΩ 42 «b»\n\nc!"])
    ).first()
    assert (row.n_lines, row.n_capitals, row.n_marks) == (2, 3, 4)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 86), (3, 10), (10, 10), (40, 1000), (950, 20_000)]
    df = spark.createDataFrame(cases, "k long, n long")
    expected = [
        (
            k,
            n,
            float(
                Fraction(
                    sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
                )
            ),
        )
        for k, n in cases
    ]
    assert_rows_equal(
        df.withColumn("p", quality_rules.binomial_cdf(df.k, df.n, 0.05)), expected
    )


def test_risk_bound_holds_per_stratum_even_if_stricter_cutoffs_reject_more_bad_docs(
    spark,
):
    """Symbol counts are uniform up to each stratum's maximum, so a cutoff's true risk is known."""
    rng = Random(0)
    max_symbols_by_lang = {"en": 400, "code": 2000, None: 1000}
    rows = [
        (
            lang,
            quality,
            {
                "n_symbols": rng.randrange(
                    (1 - quality) * max_symbols // 2, max_symbols + 1
                )
            },
        )
        for lang, max_symbols in max_symbols_by_lang.items()
        for quality in [1] * 600 + [0] * 1500
    ]
    rows += [
        (lang, 0, {"n_symbols": max_symbols * 7 // 5})
        for lang, max_symbols in max_symbols_by_lang.items()
    ]
    calibrations = quality_rules.calibrate_cutoffs(
        *make_counts_and_labels(spark, rows), risk=0.3
    ).collect()
    assert {row.stratum for row in calibrations} == set(max_symbols_by_lang)
    for row in calibrations:
        true_risk = (
            1
            - row.cutoffs["symbols"]
            * SOUND["n_words"]
            / max_symbols_by_lang[row.stratum]
        )
        assert 0 < true_risk <= 0.3
        assert row.p_value <= 0.05 / 3 / (len(quality_rules.RULES) + 1)


def test_more_strata_require_more_labels_per_stratum(spark):
    """0.95^n < 0.05 / 8 requires at least 99 labels, while 0.95^n < 0.05 / 16 requires 113."""
    english_rows = [("en", 1, {})] * 105 + [("en", 0, {"n_symbols": 900})]
    one_stratum_df = quality_rules.evaluate_quality(
        *make_counts_and_labels(spark, english_rows)
    )
    assert_rows_equal(
        one_stratum_df.filter("NOT kept").select("doc_id", "broken_rules"),
        [(105, ["symbols"])],
    )

    counts_df, labels_df = make_counts_and_labels(spark, [*english_rows, ("de", 1, {})])
    two_strata_df = quality_rules.evaluate_quality(
        counts_df.union(counts_df), labels_df.union(labels_df)
    )
    assert two_strata_df.filter("NOT kept").isEmpty()


def test_rule_is_disabled_for_stratum_where_it_rejects_good_docs(spark):
    long_word_counts = {"word_chars": 40_000}
    rows = [("zh", 1, long_word_counts)] * 120 + [
        ("zh", 0, long_word_counts | {"n_dup_lines": 8})
    ] * 5
    (calibration,) = quality_rules.calibrate_cutoffs(
        *make_counts_and_labels(spark, rows)
    ).collect()
    assert calibration.cutoffs["long_words"] is None
    assert (calibration.good_rejected, calibration.bad_rejected) == (0, 5)


def test_filter_handles_edge_cases_and_returns_passing_rows_unchanged(spark):
    good_docs = [make_document(n, generate_text(n), lang=None) for n in range(130)]
    good_docs += [
        make_document(None, generate_text(1, 50)),
        make_document(None, generate_text(1, 50)),
        make_document(7, EDGE_CASE_TEXTS[-1]),
    ]
    bad_docs = [
        make_document(200 + n, generate_text(n).replace(" ", " | "), lang=None)
        for n in range(10)
    ]
    bad_docs += [
        make_document(None, text)
        for text in (*EDGE_CASE_TEXTS[:-1], generate_text(1, 49), "a b c d " * 20)
    ]
    labels = [
        *[(n, 1) for n in range(130)],
        (200, 0),
        (None, 1),
        (201, None),
        (202, 0),
        (202, 1),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, good_docs + bad_docs), "kept", "n_words"
    )
    filtered_df = quality_rules.filter_by_quality(
        docs_df, add_conflicting_columns(make_labels_df(spark, "quality", labels))
    )
    expected = Counter((*row.values(), "kept", "n_words") for row in good_docs)
    assert (
        Counter(
            tuple(row.values())
            for row in check_and_drop_conflicting_columns(filtered_df)
        )
        == expected
    )


@pytest.mark.parametrize(
    "texts", [[], [generate_text(0)]], ids=["no documents", "no labels"]
)
def test_filter_handles_empty_input(spark, texts):
    filtered_df = quality_rules.filter_by_quality(
        make_documents_from_texts(spark, texts), make_labels_df(spark, "quality", [])
    )
    assert filtered_df.count() == len(texts)
