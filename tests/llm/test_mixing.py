import math
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest

from candlewick.llm import mixing
from candlewick.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows_equal

LIMITS = {"share": 1.5, "max_repeats": 2}


def reference_targets(
    sizes: dict, weights: dict, share: float, max_repeats: int
) -> dict:
    """Compute target sizes by redistributing excess budget until no source exceeds its cap."""
    capped, budget = {}, Fraction(share) * sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        rate = (budget - sum(capped.values())) / (sum(uncapped_weights.values()) or 1)
        over_cap = [
            s
            for s, weight in uncapped_weights.items()
            if rate * weight > max_repeats * sizes[s]
        ]
        if not over_cap:
            return capped | {
                source: float(rate * weight)
                for source, weight in uncapped_weights.items()
            }
        capped |= {source: max_repeats * sizes[source] for source in over_cap}


def make_sizes_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def make_weights_df(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, weight double")


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a hot source dominated by one size, and a few very long documents."""
    rng = Random(0)
    sources = rng.choices(["hot", "a", "b", "é", None], [6, 1, 3, 2, 2], k=3000)
    sizes = [int(rng.paretovariate(1.5) * 30) for _ in sources]
    return [
        (n, s, 77 if s == "hot" and n % 3 else sizes[n]) for n, s in enumerate(sources)
    ]


@pytest.mark.parametrize("share", [0.25, 1.5, 1.9, 3])
def test_targets_are_capped_and_excess_is_redistributed(spark, share):
    rng = Random(share)
    sizes = {f"s{n}": rng.choice([0, 10, 10, 300, 5000]) for n in range(12)}
    weights = {source: rng.choice([0, 1, 2, 3]) for source in sizes}
    rows = [(source, size, weights[source]) for source, size in sizes.items()]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight long"
    )
    targets_df = mixing.add_target_sizes(sources_df, share, 2).select(
        "source", "target"
    )
    assert_rows_equal(
        targets_df,
        [(s, float(t)) for s, t in reference_targets(sizes, weights, share, 2).items()],
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "\uffff", "\U0001f600", None]
    sources_df = make_sizes_df(spark, [(1, source, 1) for source in sorted_sources * 2])
    assert_rows_equal(
        mixing.assign_cyclic_weights(sources_df, (3, 1, 2, 5)),
        zip(sorted_sources, [3.0, 1, 2, 5, 3, 1]),
    )


def test_each_source_is_within_one_document_of_its_target(spark, rows):
    sizes_df = make_sizes_df(spark, rows)
    weights_df = mixing.assign_cyclic_weights(sizes_df, (3, 1, 2))
    rows_by_source = defaultdict(list)
    for row in mixing.plan_copies(sizes_df, weights_df, **LIMITS).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in rows_by_source
    }
    targets = reference_targets(
        sizes, {"a": 3, "b": 1, "hot": 2, "é": 3, None: 1}, **LIMITS
    )
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, source_rows in rows_by_source.items():
        rate = targets[source] / sizes[source]
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_plan_depends_on_seed_but_not_on_partitioning(spark, rows):
    def collect_plan(sizes_df, seed):
        weights_df = make_weights_df(spark, ("hot", 1.0), ("b", 1.0))
        plan_df = mixing.plan_copies(
            sizes_df, weights_df, share=0.5, max_repeats=2, seed=seed
        )
        return sorted(plan_df.collect())

    baseline = collect_plan(make_sizes_df(spark, rows), 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            collect_plan(make_sizes_df(spark, rows[::-1]).repartition(7), 1) == baseline
        )
    assert collect_plan(make_sizes_df(spark, rows), 2) != baseline


def test_edge_case_rows_are_upsampled_unchanged(spark):
    included = [
        make_document(n % 4 or None, text, source=None)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    excluded = [
        make_document(1, "", source="wordless"),
        make_document(2, "a b", source="unweighted"),
    ]
    excluded += [
        make_document(3, "a", source="nan"),
        make_document(4, "a", source="negative"),
    ]
    weights = [(None, 1.0), ("wordless", 1.0), ("nan", math.nan)]
    weights += [("negative", -1.0), ("absent", 9.0)]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, included + excluded), "size", "copies", "target"
    )
    mixed_df = mixing.mix(
        docs_df, make_weights_df(spark, *weights), share=9, max_repeats=3
    )
    assert mixed_df.columns == docs_df.columns
    expected = [(*row.values(), "size", "copies", "target") for row in included * 3]
    assert Counter(
        tuple(row.values()) for row in check_and_drop_conflicting_columns(mixed_df)
    ) == Counter(expected)


def test_empty_input_returns_empty_output(spark):
    docs_df = make_documents_df(spark, [])
    assert mixing.mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, (1,)), **LIMITS
    ).isEmpty()
