"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of ``target / source_size``. These counts are accumulated
from one random offset per source, and a document is sampled once for each integer its interval
crosses, so its copy count is the expected count rounded up or down. Documents are ordered by size,
which keeps each source's sampled word count within one document of its target.

Prefix sums are computed in blocks so that no task processes an entire source. Documents with the
same source and size are bucketed by hash, and only per-block counts are summed across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from candlewick.functions.numbers import sum_or_zero
from candlewick.llm.expressions import word_count
from candlewick.llm.frames import restore_columns, stash_columns
from candlewick.operators.ordering import (
    compute_range_blocks,
    running_sum,
    with_running_aggregates,
)
from candlewick.session import get_shuffle_partitions
from candlewick.workspace import materialize

# Fractional bits for expected copy counts. Fixed-point sums do not depend on summation order.
_COPY_BITS = 24


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are ordered by code point, with nulls last.
    """
    sources_df = materialize(docs.select("source").distinct(), "sources")
    indexed_df = _add_exclusive_prefix_sums(
        sources_df, [isnull("source"), "source"], place=lit(1)
    )
    weight = get(lit(list(map(float, cycle))), (col("place") % len(cycle)).cast("int"))
    return indexed_df.select("source", weight.alias("weight"))


def add_target_sizes(
    sources_df: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` size, given one row per source with ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated in proportion to weight. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed to the other
    sources by weight. Null, NaN, infinite and negative weights are treated as zero.
    """
    raw_weight = col("weight").cast("double")
    weight = when((raw_weight > 0) & (raw_weight < float("inf")), raw_weight).otherwise(
        0.0
    )
    cap = col("source_size") * float(max_repeats)
    sources_df = materialize(sources_df, "sources")
    total_size, total_weight = sources_df.agg(
        sum_or_zero("source_size"), sum_or_zero(weight)
    ).first()

    # Water-filling: sources reach their caps in this order. Assuming all earlier sources are capped
    # gives a lower bound on the rate per unit of weight, exact for the first uncapped source.
    order = [try_divide(cap, weight), "source"]
    cumulative_df = _add_exclusive_prefix_sums(
        sources_df.filter(weight > 0), order, full=cap, served=weight
    )
    rate = try_divide(
        total_size * float(share) - col("full"), total_weight - col("served")
    )
    rate = cumulative_df.agg(F.max(rate)).first()[0] or 0.0
    return sources_df.withColumn("target", least(cap, rate * weight))


def plan_copies(
    doc_sizes_df: DataFrame,
    weights: DataFrame,
    *,
    share: float,
    max_repeats: float,
    seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, given ``doc_id``, ``source`` and ``size``.

    ``weights`` maps each ``source`` to a ``weight``; multiple weights for a source are summed.
    Sources with no weight or no words are not sampled. Null is a valid source or id, and a null
    size is treated as zero. Duplicate rows are sampled as separate documents. The result depends on
    ``seed`` but not on row order or partitioning. Empty input gives no rows.
    """
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 32)
    block = struct(
        "source",
        coalesce("size", lit(0)).cast("long").alias("size"),
        shiftright(
            doc_hash * get_shuffle_partitions(doc_sizes_df.sparkSession), 32
        ).alias("slice"),
    )
    stashed_df = stash_columns(
        doc_sizes_df, block=block, draw=doc_hash, doc_id=col("doc_id")
    )
    block_counts_df = materialize(
        stashed_df.groupBy("block").count().select("block", "block.*", "count"), "sizes"
    )
    offsets_df = _compute_block_offsets(
        block_counts_df, weights, share, max_repeats, seed
    )

    block_window = Window.partitionBy("block").orderBy("draw", "doc_id")
    start = col("start") + _exclusive_prefix_sum(col("expected"), block_window)
    num_copies = shiftright(start + col("expected"), _COPY_BITS) - shiftright(
        start, _COPY_BITS
    )
    plan_df = stashed_df.join(offsets_df, "block").withColumn("copies", num_copies)
    return restore_columns(plan_df, "source_size", "target", "copies")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float,
    max_repeats: float,
    seed: int = 0
) -> DataFrame:
    """Replicate each document unchanged according to ``plan_copies``, using word count as size."""
    size = word_count(col("text"))
    doc_sizes_df = stash_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=size
    )
    plan_df = plan_copies(
        doc_sizes_df, weights, share=share, max_repeats=max_repeats, seed=seed
    )
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return restore_columns(plan_df.withColumn("copy", repeats))


def _compute_block_offsets(
    block_counts_df: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Return each block's source size, target, ``expected`` copies per row and ``start`` offset."""
    word_counts_df = block_counts_df.select(
        "source", (col("size") * col("count")).alias("words")
    )
    sources_df = (
        word_counts_df.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(F.sum("words").alias("source_size"), F.sum("weight").alias("weight"))
        .filter(col("source_size").isNotNull())
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    sources_df = add_target_sizes(sources_df, share, max_repeats).select(
        struct("source").alias("of_source"),
        "source_size",
        "target",
        F.round(expected_copies * 2**_COPY_BITS).cast("long").alias("expected"),
        pmod(xxhash64(lit(seed), "source"), lit(2**_COPY_BITS)).alias("offset"),
    )

    num_smaller_docs = _exclusive_prefix_sum(
        col("count"), Window.partitionBy("source").orderBy("size")
    )
    sizes_df = block_counts_df.groupBy("source", "size").agg(
        F.sum("count").alias("count")
    )
    sizes_df = sizes_df.select(
        struct("source").alias("of_source"),
        struct("source", "size").alias("of_size"),
        num_smaller_docs.alias("smaller"),
    ).join(sources_df, "of_source")

    slice_offset = _exclusive_prefix_sum(
        col("count"), Window.partitionBy("of_size").orderBy("slice")
    )
    start = col("offset") + (col("smaller") + slice_offset) * col("expected")
    blocks_df = block_counts_df.withColumn("of_size", struct("source", "size")).join(
        sizes_df, "of_size"
    )
    return blocks_df.select(
        "block", "source_size", "target", "expected", start.alias("start")
    )


def _add_exclusive_prefix_sums(
    df: DataFrame, order: list, **values: Column
) -> DataFrame:
    """Add a global exclusive prefix sum for each of ``values``, computed in blocks to scale."""
    sums = {name: running_sum(values[name]) for name in values}
    blocks = compute_range_blocks(df, order)
    summed_df = with_running_aggregates(
        df, sums, group=[], order=order, blocks=blocks, include_current=False
    )
    return summed_df.fillna(0, list(values))


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
