"""Order-dependent operators that are resistant to data skew.

A window function processes each group in a single task. That works for daily bars, where a symbol
has at most one row per day, but not for ticks. These operators range-partition the rows into blocks
of similar size, run windows within each block, and propagate results across block boundaries using
one summary row per block.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    concat,
    count,
    from_json,
    get,
    greatest,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from candlewick.functions.evaluation import evaluate_once

_BLOCKS_PER_CORE = 4
_SAMPLES_PER_BLOCK = 16
# Block count and size both scale with sqrt(rows): about 2,000 blocks for 1e9 rows, 62,500 for 1e12.
_ROOT_ROWS_PER_BLOCK = 16
_BLOCK_COLUMN = "_block"


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order`` values for each ``key``, ranking nulls lowest.

    The remaining columns break ties, so the result is deterministic. Partial aggregation reduces a
    hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in key and name not in order]
    deduplicated_df = df.groupBy(*key).agg(
        F.max(struct(*order, *other_cols)).alias("_row")
    )
    return deduplicated_df.select(*key, "_row.*").select(df.columns)


class RangeBlocks(NamedTuple):
    """Contiguous ranges of a sort ``key``. ``levels`` holds the boundaries as a binary search tree."""

    key: Column
    levels: list[Column]

    def place(self, df: DataFrame, output_col: str = _BLOCK_COLUMN) -> DataFrame:
        """Add each row's block ID by binary search, appending one bit per tree level."""
        block_id = F.col(output_col)
        blocked_df = df.withColumns({"_key": self.key, output_col: lit(0)})
        for boundaries in self.levels:
            bit = when(get(boundaries, block_id) <= F.col("_key"), 1).otherwise(0)
            blocked_df = blocked_df.withColumn(
                output_col, evaluate_once(2 * block_id + bit)
            )
        return blocked_df.drop("_key")


def compute_range_blocks(
    df: DataFrame, sort_key: Sequence[Column | str], num_blocks: int | None = None
) -> RangeBlocks:
    """Compute ``sort_key`` ranges that split ``df`` into blocks of similar size.

    As in ``repartitionByRange``, boundaries are estimated from a few samples per block and only
    affect load balancing. Unlike a partition ID, a block ID is a deterministic function of the row,
    so it is the same in every branch of a query plan and across retries.
    """
    row_count = df.count()
    if num_blocks is None:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            _BLOCKS_PER_CORE * num_cores, math.isqrt(row_count) // _ROOT_ROWS_PER_BLOCK
        )

    key_cols = [F.col(col) if isinstance(col, str) else col for col in sort_key]
    key = struct(*[col.alias(f"part_{index}") for index, col in enumerate(key_cols)])
    keys_df = df.select(key.alias("key"))
    sample_df = keys_df.sample(
        fraction=min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(row_count, 1)), seed=0
    )
    sorted_sample_df = sample_df.agg(sort_array(collect_list("key")).alias("keys"))

    def is_boundary(_: Column, index: Column) -> Column:
        return (index > 0) & (
            index.cast("long") * num_blocks % size("keys") < num_blocks
        )

    # Serialize the boundaries as JSON so that a single call can build a literal of any key type.
    boundaries = transform(
        F.filter("keys", is_boundary), lambda boundary: to_json(boundary)
    )
    json_keys = sorted_sample_df.select(boundaries).first()[0]
    levels = []
    while json_keys:
        level = ",".join(json_keys[::2])
        json_keys = json_keys[1::2]
        levels.insert(
            0, from_json(lit(f"[{level}]"), ArrayType(keys_df.schema["key"].dataType))
        )
    return RangeBlocks(key, levels)


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of ``value``, ignoring nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value``."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, RunningAggregate],
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    blocks: RangeBlocks,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per ``group``, or over all rows if ``group`` is empty.

    The sort key of ``blocks`` must keep each group contiguous and follow ``order`` within it.
    """
    blocked_df = blocks.place(df)
    partition_cols = [*group, _BLOCK_COLUMN]

    block_totals_df = blocked_df.groupBy(partition_cols).agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    prefix_window = (
        Window.partitionBy(*group)
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = block_totals_df.select(
        struct(partition_cols).alias("_piece"),
        count("*").over(prefix_window).alias("_earlier_pieces"),
        struct(
            *[
                m.aggregate(F.col(name)).over(prefix_window).alias(name)
                for name, m in measures.items()
            ]
        ).alias("_carried"),
    )
    # Each boundary splits at most one group, so the broadcast has fewer rows than there are blocks.
    prefix_df = broadcast(
        prefix_df.filter(F.col("_earlier_pieces") > 0).drop("_earlier_pieces")
    )

    frame_end = Window.currentRow if include_current else -1
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    partial_aggs = {
        name: m.aggregate(m.value).over(window) for name, m in measures.items()
    }
    merged_aggs = {
        name: m.combine(F.col("_carried")[name], F.col(name))
        for name, m in measures.items()
    }
    return (
        blocked_df.withColumns({**partial_aggs, "_piece": struct(partition_cols)})
        .join(prefix_df, "_piece", "left")
        .withColumns(merged_aggs)
        .select(*df.columns, *measures)
    )


def with_neighbours(
    df: DataFrame,
    value: str,
    window_radius: int,
    *,
    group: Sequence[str],
    order: Sequence[str],
    blocks: RangeBlocks,
) -> DataFrame:
    """Add ``neighbours``, the ``value`` of up to ``window_radius`` rows on each side in the ``group``.

    Interior rows have all their neighbours in the same block. Rows near a boundary are handled by a
    second window that contains only the few rows at both ends of each of the group's blocks.
    """

    def collect_neighbours(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        preceding = collect_list(value).over(window.rowsBetween(-window_radius, -1))
        following = collect_list(value).over(window.rowsBetween(1, window_radius))
        return concat(preceding, following)

    block_window = Window.partitionBy(*group, _BLOCK_COLUMN).orderBy(*order)

    def is_near_boundary(distance: int) -> Column:
        is_near_block_end = lead(_BLOCK_COLUMN, distance).over(block_window).isNull()
        return is_near_block_end | (row_number().over(block_window) <= distance)

    blocked_df = blocks.place(df).withColumns(
        {
            "_at_end": is_near_boundary(window_radius),
            "_in_seam": is_near_boundary(2 * window_radius),
        }
    )
    interior_df = blocked_df.withColumn(
        "neighbours", collect_neighbours(*group, _BLOCK_COLUMN)
    ).filter(~F.col("_at_end"))
    boundary_df = (
        blocked_df.filter("_in_seam")
        .withColumn("neighbours", collect_neighbours(*group))
        .filter("_at_end")
    )
    return interior_df.unionByName(boundary_df).select(*df.columns, "neighbours")
