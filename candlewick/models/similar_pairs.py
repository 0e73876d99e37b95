"""Find highly correlated pairs in a large universe with locality-sensitive hashing (LSH).

Uses random hyperplanes (Charikar, 2002): two return vectors fall on the same side of one with a
probability that rises with their correlation. Each band of hyperplanes hashes symbols into buckets,
and only symbols that collide in at least one band are compared. Comparisons are exact and run in
tiles, so a skewed bucket is spread over many tasks and no candidate pair is dropped.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode_outer

from candlewick.models.panel import Panel, matrix_to_lists, lists_to_matrix
from candlewick.operators.tiles import SYMBOLS_PER_BLOCK, open_tile, tile_within

# Maximum false negative rates for pairs exactly at the threshold and for near-duplicate pairs.
_MAX_MISS_RATE_AT_THRESHOLD = 0.02
_NEAR_DUPLICATE_CORRELATION = 0.95
_MAX_MISS_RATE_NEAR_DUPLICATE = 1e-12

_HYPERPLANE_COUNTS = range(6, 48)


class Banding(NamedTuple):
    """LSH parameters: the number of bands and the number of hyperplanes per band."""

    bands: int
    planes: int


def compute_banding(num_planes: int, threshold: float) -> Banding:
    """Return the banding with the fewest bands of ``num_planes`` that meets both miss rates."""

    def required_bands(correlation: float, miss_rate: float) -> int:
        collision_prob = (1 - math.acos(correlation) / math.pi) ** num_planes
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        )

    near_duplicate_bands = required_bands(
        max(threshold, _NEAR_DUPLICATE_CORRELATION), _MAX_MISS_RATE_NEAR_DUPLICATE
    )
    return Banding(
        max(
            required_bands(threshold, _MAX_MISS_RATE_AT_THRESHOLD), near_duplicate_bands
        ),
        num_planes,
    )


def choose_cheapest_banding(symbol_count: int, threshold: float) -> Banding:
    """Return the banding that replicates each series to the fewest tiles.

    Larger universes need more hyperplanes per band.
    """

    def tiles_per_symbol(banding: Banding) -> int:
        return banding.bands * math.ceil(
            symbol_count / 2**banding.planes / SYMBOLS_PER_BLOCK
        )

    candidates = [
        compute_banding(num_planes, threshold) for num_planes in _HYPERPLANE_COUNTS
    ]
    return min(candidates, key=tiles_per_symbol)


def find_correlated_pairs(
    panel: Panel, threshold: float = 0.8, banding: Banding | None = None, seed: int = 0
) -> DataFrame:
    """Return pairs of panel symbols whose correlation is at least ``threshold``.

    A small fraction of qualifying pairs may be missed, but there are no false positives.
    """
    num_bands, num_planes = banding or choose_cheapest_banding(
        panel.symbol_count, threshold
    )
    num_days = panel.width

    def hash_to_buckets(unit_returns: pa.Array) -> pa.Array:
        normals = np.random.default_rng(seed).standard_normal(
            (num_days, num_bands * num_planes)
        )
        sign_bits = (lists_to_matrix(unit_returns) @ normals > 0).reshape(
            len(unit_returns), num_bands, num_planes
        )
        return matrix_to_lists(sign_bits @ (1 << np.arange(num_planes)))

    def find_pairs_in_tile(group: pa.Table) -> pa.Table:
        tile = open_tile(group)
        unit_returns = lists_to_matrix(tile.members["shape"])
        buckets = lists_to_matrix(tile.members["buckets"])
        correlation = np.minimum(
            unit_returns[tile.rows] @ unit_returns[tile.columns].T, 1
        )
        is_match = tile.distinct_pairs() & (correlation >= threshold)
        (left, right), correlation = tile.ends(is_match), correlation[is_match]
        # Deduplicate across bands: emit a pair only from the first band in which it collides.
        for earlier_buckets in buckets.T[: group["band"][0].as_py()]:
            is_new_pair = earlier_buckets[left] != earlier_buckets[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
            correlation = correlation[is_new_pair]
        return pa.table(
            {
                "symbol_a": tile.symbols(left),
                "symbol_b": tile.symbols(right),
                "correlation": correlation,
            }
        )

    hashed = panel.series.select(
        "symbol",
        "shape",
        arrow_udf(hash_to_buckets, "array<long>")("shape").alias("buckets"),
    )
    bucketed = hashed.select("*", posexplode_outer("buckets").alias("band", "bucket"))
    tiles = tile_within(bucketed, ["band", "bucket"])
    return tiles.applyInArrow(
        find_pairs_in_tile, "symbol_a string, symbol_b string, correlation double"
    )
