import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from candlewick.llm import top_k
from tests.builders import INF, NAN
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<long>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@settings(deadline=None)
@given(
    arrays(int, st.tuples(st.integers(1, 120), st.just(3)), elements=st.integers(-3, 3))
)
def test_pruned_search_matches_brute_force_including_ties(vectors):
    ids = np.random.default_rng(0).permutation(len(vectors))
    hits = top_k.BlockIndex(ids, vectors).search(vectors[0], ids[0], 4)
    expected = brute_force_top_k([(ids[0], vectors[0])], list(zip(ids, vectors)), 4)
    assert list(zip(ids[hits.rows], hits.scores)) == [row[2:] for row in expected]


def test_most_blocks_are_pruned_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (40, 32))
    vectors = centroids[rng.integers(40, size=8000)] + rng.integers(-10, 10, (8000, 32))
    index = top_k.BlockIndex(np.arange(8000), vectors)
    blocks_scored = [index.search(vectors[i], i, 5).blocks_scored for i in range(20)]
    assert np.mean(blocks_scored) < 0.15 * len(index.rows)


def test_tiled_search_matches_brute_force_on_skewed_data(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, [9] * 6 if n % 3 == 0 else rng.integers(-9, 9, 6).tolist())
        for n in range(300)
    ]
    queries_df = make_vectors_df(spark, rows[::4])
    candidates_df = make_vectors_df(spark, rows)
    result_df = top_k.search(queries_df, candidates_df, 5, rows_per_tile_side=40)
    assert_rows_equal(result_df, brute_force_top_k(rows[::4], rows, 5))


def test_search_handles_null_duplicate_and_ragged_vectors(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1]),
        (2, [2**30 + 1]),
        (3, []),
        (4, [-1, -1, 5]),
    ]
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, [*valid_rows, (None, [7]), (5, None), (6, [1, None])])
    )
    distinct_rows = [valid_rows[0], *valid_rows[2:]]
    assert_rows_equal(
        top_k.search(vectors_df, vectors_df, 9),
        brute_force_top_k(distinct_rows, valid_rows, 9),
    )


def test_scores_saturate_on_overflow(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)]), (4, [1])]
    )
    result_df = top_k.search(vectors_df.filter("vec_id = 1"), vectors_df, 3)
    assert_rows_equal(
        result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 4, 2**62), (1, 3, 3, -(2**63))]
    )


def test_search_handles_empty_input_and_rejects_zero_k(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_k.search(vectors_df, empty_df, 3).isEmpty()
    assert top_k.search(empty_df, vectors_df, 3).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        top_k.search(vectors_df, vectors_df, 0)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    cases = [[0.5, -0.001, 0.999], [1.0, NAN], [INF], [-INF], [None, 1.0], None, []]
    vectors_df = spark.createDataFrame(
        [(case,) for case in cases], "vector array<float>"
    )
    quantized = [
        row[0]
        for row in vectors_df.select(top_k.quantize(vectors_df.vector, 256)).collect()
    ]
    assert quantized == [[128, -1, 255], None, None, None, None, None, []]
