"""Near-duplicate detection using SimHash with bit-sliced comparison.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. With the bits split
into ``radius`` + 2 parts, two fingerprints within the radius match on at least two parts, and so
share the bucket for that pair of parts. Oversized buckets are split recursively in the same way on
their remaining bits, without losing any matches.

Within a bucket, fingerprints are stored as bit planes, 64 per machine word. Each fingerprint is
compared with a block of 64 by counting differing bits in bit-sliced carry-save counters. A block is
pruned as soon as all of its counters exceed the radius.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from candlewick.llm.frames import restore_columns, map_texts, stash_columns
from candlewick.operators.components import connected_components
from candlewick.operators.forests import build_local_forest
from candlewick.operators.lookups import Lookup
from candlewick.workspace import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
MAX_BUCKET_SIZE = 4096
HASH_SEED = 42

_BITS = _LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_SHINGLES_PER_CHUNK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long: the bits set in over half the shingles' XXH64 hashes.

    Shingles are word n-grams with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLES_PER_CHUNK]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices i and j, with i < j < ``bucket_ends[i]``, within Hamming distance ``radius``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    plane_bits = _unpack_bits(padded).T.copy()
    planes = np.packbits(plane_bits, axis=1, bitorder="little").view("<u8")
    probes, blocks, active_lanes = _get_candidate_blocks(bucket_ends)

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * np.uint64(bias >> n & 1))
        for n in range(width)
    ]
    # Start with the planes where adjacent fingerprints differ most, to prune blocks early.
    plane_order = np.argsort(
        (plane_bits[:, 1:] == plane_bits[:, :-1]).sum(axis=1), kind="stable"
    )
    for group in plane_order.reshape(-1, _PLANES_BETWEEN_CHECKS // 2, 2):
        for pair in group:
            diff_a, diff_b = (
                planes[n, blocks] ^ plane_bits[n, probes] * _ALL_LANES for n in pair
            )
            half_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | counters[0] & half_sum
            counters[0] ^= half_sum
            for n in range(1, width):
                counters[n], carry = counters[n] ^ carry, counters[n] & carry
            active_lanes &= ~carry
        remaining = np.flatnonzero(active_lanes)
        probes, blocks, active_lanes, *counters = (
            row[remaining] for row in (probes, blocks, active_lanes, *counters)
        )
    match_idx, lane = np.nonzero(_unpack_bits(active_lanes))
    return probes[match_idx], blocks[match_idx] * _LANES + lane


def build_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be unique on ``fingerprint``. Each bucket emits a spanning forest, so it
    has fewer edges than members.
    """

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, sizes in _iter_complete_buckets(batches):
            members = members[np.repeat(sizes > 1, sizes)]
            sizes = sizes[sizes > 1]
            if len(members):
                sources, targets = find_close_pairs(
                    members, np.repeat(sizes.cumsum(), sizes), radius
                )
                forest_edges = build_local_forest(sources, targets, len(members)).links
                endpoints = [
                    members[sources[forest_edges]],
                    members[targets[forest_edges]],
                ]
                yield pa.record_batch(endpoints, names=["source", "target"])

    buckets = _assign_bounded_buckets(fingerprints, radius, max_bucket).repartition(
        "mask", "shared"
    )
    sorted_buckets = buckets.sortWithinPartitions("mask", "shared", "fingerprint")
    return sorted_buckets.mapInArrow(emit_edges, "source long, target long")


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``, a ``group_key`` and a ``component_id``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and each group
    is a connected component. ``component_id`` is the group's smallest ``doc_id``, and is null only
    if all its ids are null. ``group_key`` is unique per group even with null or duplicate ids. Null
    and empty texts have fingerprint zero and are matched like any other. The output has one row per
    input row, so empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= radius < _BITS - 1:
        raise ValueError(
            "shingles need a word, and the radius must lie between 0 and 62"
        )

    def make_hasher():
        return lambda text: (fingerprint(text, shingle_words),)

    fingerprint_col = col("fingerprint")
    doc_id = col("doc_id")
    hashed_docs = map_texts(docs, make_hasher, "fingerprint long")
    work_df = materialize(
        stash_columns(hashed_docs, doc_id=doc_id, fingerprint=fingerprint_col),
        "fingerprints",
    )
    fingerprints = materialize(
        work_df.groupBy(fingerprint_col).agg(F.min(doc_id).alias("doc_id")), "distinct"
    )

    components = connected_components(
        build_spanning_edges(fingerprints, radius, max_bucket)
    )
    grouped = fingerprints.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    grouped = materialize(grouped, "groups")
    min_ids = (
        grouped.filter(col("root").isNotNull())
        .groupBy("root")
        .agg(F.min(doc_id).alias("id"))
    )
    min_ids = Lookup(min_ids, col("root"), col("id"))
    group_key = coalesce("root", fingerprint_col).alias("group_key")
    grouped = min_ids.attach(grouped, "first", group_key, spread=fingerprint_col)

    group = struct(group_key, coalesce("first", doc_id).alias("component_id"))
    work_df = Lookup(grouped, fingerprint_col, group).attach(
        work_df, "group", fingerprint_col, spread=doc_id
    )
    return restore_columns(
        work_df.select("*", "group.*"), "fingerprint", "component_id", "group_key"
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one document, unchanged, per group found by ``group_near_duplicates`` with ``options``.

    The document with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a
    hash of the text. Among rows with the same id and hash, an arbitrary one is kept.
    """
    doc_id = col("doc_id")
    identity = struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("hash")
    )
    groups = group_near_duplicates(
        docs.select(doc_id, "text", identity.alias("identity")), **options
    )
    members = materialize(groups.groupBy("group_key", "identity").count(), "members")

    group_key = col("group_key")
    identity_col = col("identity")
    group_stats = members.groupBy(group_key).agg(
        F.min(identity_col).alias("first"), F.sum("count").alias("n")
    )
    canonical_lookup = Lookup(group_stats.filter(col("n") > 1), group_key, col("first"))
    members = canonical_lookup.attach(members, "first", group_key, spread=identity_col)
    is_canonical = identity_col == col("first")
    # The lookup holds only rows to drop and canonical rows with exact duplicates. Only the latter
    # go through dropDuplicates.
    duplicate_lookup = Lookup(
        members.filter(~is_canonical | (col("count") > 1)), identity_col, is_canonical
    )

    work_df = stash_columns(docs, identity=identity)
    work_df = duplicate_lookup.attach(
        work_df, "stays", identity_col, spread=spark_partition_id()
    )
    deduplicated = work_df.filter(col("stays").isNull())
    if not duplicate_lookup.table.filter("value").isEmpty():
        deduplicated = deduplicated.unionByName(
            work_df.filter("stays").dropDuplicates(["identity"])
        )
    return restore_columns(deduplicated)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, _BITS)


def _get_candidate_blocks(
    bucket_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each position with every block holding later members of its bucket, plus a lane mask."""
    positions = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    first_block = (positions + 1) // _LANES
    counts = (bucket_ends[positions] - 1) // _LANES - first_block + 1
    probes = np.repeat(positions, counts)
    blocks = np.arange(len(probes)) + np.repeat(
        first_block - (counts.cumsum() - counts), counts
    )
    skip_low = np.maximum(probes + 1 - blocks * _LANES, 0).astype(np.uint64)
    skip_high = np.maximum((blocks + 1) * _LANES - bucket_ends[probes], 0).astype(
        np.uint64
    )
    return probes, blocks, (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (fingerprints, bucket sizes) from sorted batches, without splitting any bucket."""
    rows = np.empty((0, 3), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("mask", "shared", "fingerprint")]
        rows = np.vstack([rows, np.column_stack(columns)])
        starts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        if len(starts):
            yield rows[: starts[-1], 2], np.diff(starts, prepend=0)
            rows = rows[starts[-1] :]
    yield rows[:, 2], np.array([len(rows)])


def _assign_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Assign each ``fingerprint`` to its buckets, keyed by a ``mask`` and the ``shared`` bits."""
    bucket_key = struct("mask", "shared")
    fingerprint_col = col("fingerprint")
    mask = col("mask")
    # Any bucket above this size has enough unmasked bits for at least one per part.
    max_bucket = max(max_bucket, 2 ** (radius + 1))

    def split_buckets(df: DataFrame, masks: list[int]) -> DataFrame:
        refined_masks = lit([_refine_mask(parent, radius) for parent in masks]).cast(
            "array<array<long>>"
        )
        refined_masks = map_from_arrays(lit(masks).cast("array<long>"), refined_masks)[
            mask
        ]
        bucketed = df.select(fingerprint_col, explode(refined_masks).alias("mask"))
        return bucketed.withColumn("shared", fingerprint_col.bitwiseAND(mask))

    bucketed, finalized = (
        split_buckets(fingerprints.withColumn("mask", lit(0)), [0]),
        [],
    )
    while True:
        sizes = bucketed.groupBy("mask", "shared").count()
        oversized = Lookup(
            sizes.filter(col("count") > max_bucket), bucket_key, lit(True)
        )
        if oversized.is_empty:
            return reduce(DataFrame.unionByName, finalized, bucketed)
        flagged = oversized.attach(
            bucketed, "is_crowded", bucket_key, spread=fingerprint_col
        )
        finalized.append(flagged.filter(col("is_crowded").isNull()).drop("is_crowded"))
        # The number of masks collected to the driver is bounded by the radius, not the data size.
        masks = oversized.table.select(collect_set("key.mask")).first()[0]
        bucketed = materialize(
            split_buckets(flagged.filter("is_crowded"), masks).distinct(), "buckets"
        )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each pair of ``radius`` + 2 parts of its unset bits, as signed longs."""
    bit_values = [1 << bit for bit in range(_BITS - 1)] + [-1 << _BITS - 1]
    free_bits = [value for value in bit_values if not mask & value]
    parts = [sum(free_bits[part :: radius + 2]) for part in range(radius + 2)]
    return [mask | part_a | part_b for part_a, part_b in combinations(parts, 2)]
