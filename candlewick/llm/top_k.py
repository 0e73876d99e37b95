"""Exact top-k inner product search with block-max pruning.

Each vector component maps to two terms, one per sign. Candidates are sorted by similarity and split
into small blocks, each storing its per-term maxima and a forward index. The dot product of a
query's weights with those maxima is an upper bound on every score in the block. Blocks are scored
in descending order of upper bound, stopping once a bound falls below the current k-th best score.

Neither side is broadcast. Candidates are hash-partitioned into shards and queries into batches.
Each (batch, shard) tile is searched in a single task and emits at most k rows per query.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from candlewick.llm.frames import named
from candlewick.workspace import materialize

ROWS_PER_TILE_SIDE = 32_768
ROWS_PER_BLOCK = 8

_INITIAL_STRIDE = 4
_INT64_INFO = np.iinfo(np.int64)
# (limit, dtype) pairs: integer sums are exact in each dtype for magnitudes below its limit.
_EXACT_TYPES = (
    (2**24, np.float32),
    (2**53, np.float64),
    (2**62, np.int64),
    (math.inf, object),
)


class Hits(NamedTuple):
    """The top ``rows`` for a query, their ``scores``, and the number of blocks scored."""

    rows: np.ndarray
    scores: np.ndarray
    blocks_scored: int


class BlockIndex:
    """Block-max index over one shard: term maxima and a forward index per ``size``-row block."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, size: int = ROWS_PER_BLOCK
    ):
        order = _order_by_similarity(
            vectors.astype(np.float64), np.arange(len(ids)), size
        )
        self.ids = ids
        self.rows = np.pad(order, (0, -len(order) % size), constant_values=-1).reshape(
            -1, size
        )
        self.forward = vectors[np.where(self.rows < 0, order[-1], self.rows)]
        self.maxima = np.hstack([self.forward.max(axis=1), -self.forward.min(axis=1)])

    def search(self, query: np.ndarray, exclude_id: int, k: int) -> Hits:
        """Return the top ``k`` rows, skipping ``exclude_id`` and breaking ties by smaller id."""
        upper_bounds = self.maxima @ np.maximum(np.concatenate([query, -query]), 0)
        pending = np.argsort(-upper_bounds)
        rows = np.empty(0, np.intp)
        scores = np.empty(0, query.dtype)
        threshold = -math.inf
        stride = _INITIAL_STRIDE
        blocks_scored = 0
        while len(pending):
            blocks = pending[:stride]
            pending = pending[stride:]
            new_rows = self.rows[blocks].ravel()
            new_scores = self.forward[blocks].reshape(-1, len(query)) @ query
            mask = (
                (new_scores >= threshold)
                & (new_rows >= 0)
                & (self.ids[new_rows] != exclude_id)
            )
            rows = np.concatenate([rows, new_rows[mask]])
            scores = np.concatenate([scores, new_scores[mask]])
            top_k = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                # Keep blocks whose bound equals the k-th score: they may hold a smaller tied id.
                threshold = scores[-1]
                pending = pending[upper_bounds[pending] >= threshold]
            stride = 3 * stride
            blocks_scored = blocks_scored + len(blocks)
        return Hits(rows, scores, blocks_scored)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    rows_per_block: int = ROWS_PER_BLOCK,
    rows_per_tile_side: int = ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``key`` column and an integer array ``vector`` column; other columns
    are ignored. Ties are broken by smaller id, and a query never matches its own id. Rows with a
    null id, vector or component are dropped, and short vectors are zero-padded. Duplicate queries
    are deduplicated, while each copy of a duplicate candidate gets its own rank. Scores are clamped
    to the range of a long. The result is empty if either input is empty.

    ``rows_per_block`` affects performance only. Sparse or clustered vectors allow larger blocks
    than uniformly distributed ones.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _deduplicate_vectors(df, key, vector) for df in (queries, candidates)
    )
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_batches = max(1, math.ceil(queries.count() / rows_per_tile_side))
    num_shards = max(
        math.ceil(num_cores / num_batches),
        math.ceil(candidates.count() / rows_per_tile_side),
    )

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        counts = {"batch": num_batches, "shard": num_shards}
        tiled_df = (
            df.withColumn(hash_col, pmod(F.hash("id", "vector"), lit(counts[hash_col])))
            .withColumn(
                replica_col, explode(sequence(lit(0), lit(counts[replica_col] - 1)))
            )
            .withColumn("tile", col("batch") * num_shards + col("shard"))
        )
        # Tiles are CPU-heavy for their size, so AQE must not coalesce their partitions.
        num_partitions = min(num_batches * num_shards, 16 * num_cores)
        return tiled_df.repartitionById(num_partitions, "tile").groupBy("tile")

    def search_tile(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(batch, shard, k, rows_per_block)

    tiles = group_by_tile(queries, "batch", "shard").cogroup(
        group_by_tile(candidates, "shard", "batch")
    )
    hits_df = tiles.applyInArrow(
        search_tile, "query_id long, variant long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = hits_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Deduplicate valid (``id``, ``vector``) pairs. ``variant`` distinguishes an id's vectors."""
    typed_df = df.select(named(key).cast("long"), named(vector).cast("array<long>"))
    is_valid = col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    counts_df = (
        typed_df.toDF("id", "vector").filter(is_valid).groupBy("id", "vector").count()
    )
    return materialize(counts_df.withColumn("variant", xxhash64("vector")), "vectors")


def _search_tile(
    batch: pa.Table, shard: pa.Table, k: int, rows_per_block: int
) -> pa.Table:
    results = [np.empty((0, 4), np.int64)]
    if batch.num_rows and shard.num_rows:
        queries, vectors = _to_exact_matrices(batch["vector"], shard["vector"])
        index = BlockIndex(shard["id"].to_numpy(), vectors, rows_per_block)
        counts = shard["count"].to_numpy()
        for query, *query_key in zip(
            queries, batch["id"].to_numpy(), batch["variant"].to_numpy()
        ):
            hits = index.search(query, query_key[0], k)
            scores = hits.scores
            if scores.dtype == object:
                scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
            matches = np.empty((len(scores), 4), np.int64)
            matches[:, :2], matches[:, 2], matches[:, 3] = (
                query_key,
                index.ids[hits.rows],
                scores,
            )
            results.append(matches.repeat(np.minimum(counts[hits.rows], k), axis=0)[:k])
    return pa.table(
        list(np.vstack(results).T), names=["query_id", "variant", "vec_id", "score"]
    )


def _to_exact_matrices(
    queries: pa.ChunkedArray, vectors: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both inputs to equal-width matrices in the fastest dtype with exact dot products."""
    all_vectors = pa.concat_arrays(queries.chunks + vectors.chunks)
    lengths = all_vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        all_vectors.flatten().to_numpy()
    )
    query_bounds, vector_bounds = np.split(
        np.abs(matrix.astype(np.float64)) + 1, [len(queries)]
    )
    score_bound = query_bounds.sum(axis=1).max() * vector_bounds.max()
    exact_dtype = next(dtype for limit, dtype in _EXACT_TYPES if score_bound < limit)
    return np.split(matrix.astype(exact_dtype), [len(queries)])


def _order_by_similarity(
    vectors: np.ndarray, rows: np.ndarray, block_size: int
) -> np.ndarray:
    """Sort ``rows`` to keep block maxima low by recursively bisecting along the principal axis."""
    if len(rows) <= block_size:
        return rows
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    direction = centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(2):
        direction = centred.T @ (centred @ direction)
    rows = rows[np.argsort(centred @ direction)]
    halves = np.split(rows, [math.ceil(len(rows) / block_size / 2) * block_size])
    return np.concatenate(
        [_order_by_similarity(vectors, half, block_size) for half in halves]
    )
