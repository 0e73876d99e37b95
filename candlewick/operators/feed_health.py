"""Health metrics for the tick feed: gaps, out-of-order events, coverage and load."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    unix_millis,
    xxhash64,
)

from candlewick.functions.numbers import sum_or_zero
from candlewick.functions.times import HOUR, MINUTE, millis_between, utc_date
from candlewick.operators.ordering import (
    compute_range_blocks,
    running_max,
    with_running_aggregates,
)
from candlewick.operators.ticks import is_regular_session, venue, with_event_time
from candlewick.schemas import BAR_KEY, TICK_FIELDS

LATENESS_THRESHOLDS = {
    "out_of_order": 0,
    "over_minute": MINUTE,
    "over_ten_minutes": 10 * MINUTE,
    "over_hour": HOUR,
}

# 2**16 HLL registers give a 0.4% standard error. Quantile rank error is at most 1 / accuracy.
_SKETCH_BITS = 16
_QUANTILE_ACCURACY = 1000


def find_feed_gaps(raw_ticks: DataFrame, min_gap_ms: int = 60_000) -> DataFrame:
    """Find gaps longer than ``min_gap_ms`` in each venue's feed within a regular trading session.

    Events are grouped into time buckets of ``min_gap_ms``. A longer gap cannot fit inside one
    bucket, so only the first and last event of each bucket are needed.
    """
    time_bucket = floor(unix_millis("event_timestamp") / min_gap_ms).alias("interval")
    day_window = Window.partitionBy("exchange", "day").orderBy("interval")
    return (
        with_event_time(raw_ticks)
        .filter(is_regular_session() & col("exchange").isNotNull())
        .groupBy("exchange", utc_date("event_timestamp").alias("day"), time_bucket)
        .agg(
            F.min("event_timestamp").alias("gap_end"),
            F.max("event_timestamp").alias("last"),
        )
        .select("exchange", lag("last").over(day_window).alias("gap_start"), "gap_end")
        .withColumn("gap_ms", millis_between("gap_start", "gap_end"))
        .filter(col("gap_ms") > min_gap_ms)
    )


def measure_event_lateness(raw_ticks: DataFrame) -> DataFrame:
    """Summarize, per venue and landing date, how far rows lag the maximum event time seen so far."""
    arrivals_df = with_running_aggregates(
        raw_ticks,
        {"newest": running_max(col("event_timestamp"))},
        group=[],
        order=["arrival_id"],
        blocks=compute_range_blocks(raw_ticks, ["arrival_id"]),
    )
    lateness_ms = col("newest") - col("event_timestamp")
    return arrivals_df.groupBy(venue(), utc_date("landed_at").alias("landed_date")).agg(
        count("*").alias("row_count"),
        *[
            count_if(lateness_ms > seconds * 1000).alias(name)
            for name, seconds in LATENESS_THRESHOLDS.items()
        ],
        F.max(lateness_ms).alias("max_lateness_ms"),
    )


def summarize_partition_health(decoded_messages: DataFrame) -> DataFrame:
    """Summarize load, skipped offsets, invalid messages and maximum delay per topic partition.

    Expects the output of ``decode_messages``. Ticks with the wrong key may be out of order.
    """
    delay_ms = unix_millis("broker_time") - col("event_timestamp")
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = count("*")
    return decoded_messages.groupBy("topic_partition").agg(
        message_count.alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - message_count + 1).alias("skipped_offsets"),
        count_if(col("status") != "OK").alias("undecodable"),
        count_if(~col("key_matches")).alias("wrong_key"),
        F.max(delay_ms).alias("max_delay_ms"),
    )


def estimate_trade_value_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of trade value per symbol and day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    trade_value = col("price") * col("volume")
    estimates = percentile_approx(
        trade_value, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        ticks.filter(col("volume") > 0)
        .groupBy("symbol", utc_date("event_timestamp").alias("trade_date"))
        .agg(count("*").alias("tick_count"), estimates.alias("estimates"))
        .select(
            *BAR_KEY,
            "tick_count",
            *[
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def estimate_distinct_counts(raw_ticks: DataFrame) -> DataFrame:
    """Estimate distinct symbol and tick counts per venue and day, per day, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the rollups.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    tick_hash = xxhash64(*TICK_FIELDS, *[col(name).isNull() for name in TICK_FIELDS])
    sketches_df = raw_ticks.groupBy(
        venue(), utc_date("landed_at").alias("landed_date")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("distinct_symbols"),
        hll_sketch_agg(tick_hash, _SKETCH_BITS).alias("distinct_ticks"),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("distinct_symbols", "distinct_ticks")
    ]
    grouping_sets = {
        "EXCHANGE_DAY": ["exchange", "landed_date"],
        "DAY": ["landed_date"],
        "ALL": [],
    }
    rollup_dfs = [
        sketches_df.groupBy(group_cols)
        .agg(sum_or_zero("row_count").alias("row_count"), *estimates)
        .select(lit(level).alias("level"), "*")
        for level, group_cols in grouping_sets.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        rollup_dfs,
    )


def find_heavy_hitters(raw_ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the symbols that account for at least ``min_share`` of a landing date's rows.

    The counts are exact: after partial aggregation each task shuffles one count per symbol and
    day, which is no more than a sketch would.
    """
    symbol_counts_df = raw_ticks.groupBy(
        utc_date("landed_at").alias("landed_date"), "symbol"
    ).agg(count("*").alias("estimated_rows"))
    daily_totals_df = symbol_counts_df.groupBy("landed_date").agg(
        F.sum("estimated_rows").alias("day_rows")
    )
    joined_df = symbol_counts_df.join(broadcast(daily_totals_df), "landed_date")
    return joined_df.filter(col("estimated_rows") / col("day_rows") >= min_share)
