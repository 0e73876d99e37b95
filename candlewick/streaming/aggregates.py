"""Streaming aggregations over ticks.

Each table is updated after every micro-batch, open windows included, by rewriting only the affected
hourly or daily partitions. Jobs deduplicate against their own state table, ``seen``, which holds
the ticks they have already processed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    exists,
    floor,
    lit,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.numbers import is_positive
from candlewick.functions.times import HOUR, MINUTE, floor_time, utc_date
from candlewick.operators import tick_bars
from candlewick.operators.quality import check_status
from candlewick.operators.sectors import with_sector
from candlewick.operators.ticks import (
    has_valid_quote,
    is_late,
    trade_aggregates,
    traded_volume,
    venue,
    with_event_time,
)
from candlewick.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from candlewick.sources.layouts import (
    HOUR_PARTITION_COLUMNS,
    COMPANY_DIMENSION_LAYOUT,
    LIVE_BARS_LAYOUT,
    SILVER_TICKS_LAYOUT,
    with_hour_columns,
)
from candlewick.sources.readers import read_stored
from candlewick.sources.store import TableLayout
from candlewick.sources.table import MicroBatch, Table
from candlewick.streaming.feeds import StreamSource, follow
from candlewick.streaming.live_ticks import (
    ARRIVAL_ORDER_COLUMNS,
    filter_on_time_ticks,
    process_new_ticks,
)
from candlewick.streaming.runner import StreamRun, start_stream

_MEASURE_TYPES = {"tick_count": LONG, "volume": LONG, "traded_value": DOUBLE}
_HOUR_PARTITION_TYPES = {"event_date": DATE, "event_hour": INT}
_DQ_METRIC_COLUMNS = ("bad_price", "bad_quote", "bad_volume", "late_rows")

SLIDING_VWAP_LAYOUT = TableLayout(
    build_schema(
        {
            "symbol": STRING,
            "window_start": TIMESTAMP,
            **_MEASURE_TYPES,
            "vwap": DOUBLE,
            **_HOUR_PARTITION_TYPES,
        }
    ),
    partition_by=HOUR_PARTITION_COLUMNS,
    sort_by=("symbol", "window_start"),
)
SESSIONS_LAYOUT = TableLayout(
    build_schema(
        {"symbol": STRING, "session_start": TIMESTAMP, "session_end": TIMESTAMP}
        | {
            "tick_count": LONG,
            "volume": LONG,
            "high": DOUBLE,
            "low": DOUBLE,
            "end_hour": LONG,
        }
    ),
    partition_by=("end_hour",),
    sort_by=("symbol", "session_start"),
)
SECTOR_TURNOVER_LAYOUT = TableLayout(
    build_schema(
        {
            "sector": STRING,
            "hour_start": TIMESTAMP,
            **_MEASURE_TYPES,
            "event_date": DATE,
        }
    ),
    partition_by=("event_date",),
)
FEED_QUALITY_LAYOUT = TableLayout(
    build_schema(
        {"exchange": STRING, "window_start": TIMESTAMP}
        | dict.fromkeys(("row_count", *_DQ_METRIC_COLUMNS), LONG)
        | {"status": STRING, "landed_date": DATE}
    ),
    partition_by=("landed_date",),
)


def keep_bars(
    raw: StreamSource, run: StreamRun, target: str, seen: str, seconds: int = MINUTE
) -> StreamingQuery:
    """Maintain OHLCV bars at an interval of ``seconds``, which must evenly divide an hour."""
    if HOUR % seconds:
        raise ValueError(f"bars of {seconds} seconds do not divide an hour")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        seen_table = Table(batch_df.sparkSession, seen, SILVER_TICKS_LAYOUT, batch)
        process_new_ticks(batch_df, seen_table)
        _rebuild_affected_bars(
            seen_table, filter_on_time_ticks(batch_df), target, seconds
        )

    return start_stream(raw, process_batch, run)


def stream_bars_from_silver(
    spark: SparkSession, silver: str, run: StreamRun, target: str
) -> StreamingQuery:
    """Maintain one-minute bars from the writes published to a Silver tick table."""

    def process_batch(changes_df: DataFrame, _: MicroBatch) -> None:
        _rebuild_affected_bars(
            Table(changes_df.sparkSession, silver, SILVER_TICKS_LAYOUT),
            changes_df,
            target,
            MINUTE,
        )

    return start_stream(follow(spark, silver, SILVER_TICKS_LAYOUT), process_batch, run)


def keep_moving_vwap(
    raw: StreamSource,
    run: StreamRun,
    target: str,
    seen: str,
    length: str = "15 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Maintain each symbol's volume-weighted average price (VWAP) over sliding windows."""

    def merge_vwap(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        totals_df = _merge_totals(
            existing_df,
            new_df,
            ["symbol", "window_start", *HOUR_PARTITION_COLUMNS],
            *_MEASURE_TYPES,
        )
        return totals_df.withColumn("vwap", col("traded_value") / col("volume"))

    def process_batch(ticks_df: DataFrame, batch: MicroBatch) -> None:
        windows_df = (
            ticks_df.filter(col("volume") > 0)
            .groupBy("symbol", window("event_timestamp", length, slide))
            .agg(*trade_aggregates())
            .select(
                "symbol", col("window.start").alias("window_start"), *_MEASURE_TYPES
            )
        )
        table = Table(ticks_df.sparkSession, target, SLIDING_VWAP_LAYOUT, batch)
        table.merge(with_hour_columns(windows_df, "window_start"), merge_vwap)

    return _start_dedup_stream(raw, process_batch, run, seen)


def keep_sessions(
    raw: StreamSource,
    run: StreamRun,
    target: str,
    seen: str,
    gap_seconds: int = tick_bars.SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain gap-based trading sessions per symbol, partitioned by their current end hour.

    Spark's session windows emit a session only after it closes, and send all of a symbol's ticks
    through one task. Instead, each batch is pre-aggregated into partial sessions, which are then
    merged with the existing sessions they could extend.
    """

    def to_epoch_hour(time_column: str, offset_seconds: int = 0) -> Column:
        return floor((unix_seconds(time_column) + offset_seconds) / HOUR)

    def merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
        sessions_df = tick_bars.merge_sessions(partial_sessions_df, gap_seconds)
        return sessions_df.withColumn("end_hour", to_epoch_hour("session_end"))

    def process_batch(ticks_df: DataFrame, batch: MicroBatch) -> None:
        table = Table(ticks_df.sparkSession, target, SESSIONS_LAYOUT, batch)
        partial_sessions_df = tick_bars.build_partial_sessions(ticks_df, gap_seconds)
        if not table.exists():
            # There are no sessions to merge with, so skip collecting the batch's event hours.
            staged_write = table.write_draft(
                merge_partial_sessions(partial_sessions_df), replacing=()
            )
            if staged_write.row_count:
                staged_write.publish()
            return

        batch_hours = ticks_df.select(
            collect_set(to_epoch_hour("event_timestamp"))
        ).first()[0]
        if not batch_hours:
            return
        hour_bounds = to_epoch_hour("session_start", -gap_seconds), to_epoch_hour(
            "session_end", gap_seconds
        )
        min_end_hour = (min(batch_hours) * HOUR - gap_seconds) // HOUR
        recent_df = table.read_partitions().filter(col("end_hour") >= min_end_hour)
        overlaps_batch = exists(
            lit(batch_hours), lambda hour: hour.between(*hour_bounds)
        )
        affected_partitions = table.partitions_of(recent_df.filter(overlaps_batch))

        existing_df = table.read_partitions(affected_partitions).drop("end_hour")
        table.replace_partitions(
            affected_partitions,
            merge_partial_sessions(existing_df.unionByName(partial_sessions_df)),
        )

    return _start_dedup_stream(raw, process_batch, run, seen)


def keep_sector_turnover(
    raw: StreamSource, run: StreamRun, target: str, seen: str, dimension: str
) -> StreamingQuery:
    """Maintain hourly traded value by sector. The dimension table is re-read for each batch."""

    def merge_turnover(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return _merge_totals(
            existing_df, new_df, ["sector", "hour_start", "event_date"], *_MEASURE_TYPES
        )

    def process_batch(ticks_df: DataFrame, batch: MicroBatch) -> None:
        spark = ticks_df.sparkSession
        hour_start = floor_time("event_timestamp", HOUR).alias("hour_start")
        # Pre-aggregate by symbol so that a hot symbol does not skew the join.
        symbol_totals_df = (
            ticks_df.filter(col("volume") > 0)
            .groupBy("symbol", hour_start)
            .agg(*trade_aggregates())
        )
        enriched_df = with_sector(
            symbol_totals_df, read_stored(spark, dimension, COMPANY_DIMENSION_LAYOUT)
        )
        turnover_df = enriched_df.drop("symbol").withColumn(
            "event_date", utc_date("hour_start")
        )
        Table(spark, target, SECTOR_TURNOVER_LAYOUT, batch).merge(
            turnover_df, merge_turnover
        )

    return _start_dedup_stream(raw, process_batch, run, seen)


def monitor_feed(
    raw: StreamSource, run: StreamRun, target: str, seconds: int = 15 * MINUTE
) -> StreamingQuery:
    """Maintain a control table of data quality metrics per venue and landing-time window."""

    def merge_metrics(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        key_columns = ["exchange", "window_start", "landed_date"]
        totals_df = _merge_totals(
            existing_df, new_df, key_columns, "row_count", *_DQ_METRIC_COLUMNS
        )
        return totals_df.withColumn("status", check_status(col("bad_price") == 0))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        has_invalid_price = ~is_positive(col("price"))
        violations = [
            has_invalid_price,
            ~has_valid_quote(),
            traded_volume().isNull(),
            is_late(),
        ]
        violation_counts = [
            count_if(condition).alias(name)
            for name, condition in zip(_DQ_METRIC_COLUMNS, violations)
        ]
        metrics_df = (
            with_event_time(batch_df)
            .groupBy(venue(), floor_time("landed_at", seconds).alias("window_start"))
            .agg(count("*").alias("row_count"), *violation_counts)
            .withColumn("landed_date", utc_date("window_start"))
        )
        Table(batch_df.sparkSession, target, FEED_QUALITY_LAYOUT, batch).merge(
            metrics_df, merge_metrics
        )

    return start_stream(raw, process_batch, run)


def _start_dedup_stream(
    raw: StreamSource,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    run: StreamRun,
    seen: str,
) -> StreamingQuery:
    def deduplicate_and_process(batch_df: DataFrame, batch: MicroBatch) -> None:
        seen_table = Table(batch_df.sparkSession, seen, SILVER_TICKS_LAYOUT, batch)
        process_new_ticks(
            batch_df, seen_table, lambda new_df: process_batch(new_df, batch)
        )

    return start_stream(raw, deduplicate_and_process, run)


def _rebuild_affected_bars(
    ticks_table: Table, changes_df: DataFrame, target: str, seconds: int
) -> None:
    """Recompute all bars for the hours in ``changes_df``, so batch order and retries are safe."""
    ticks_df = ticks_table.read_partitions(ticks_table.partitions_of(changes_df))
    bar_start = floor_time("event_timestamp", seconds).alias("bar_start")
    bars_df = tick_bars.build_bars(
        ticks_df, bar_start, order=("event_timestamp", *ARRIVAL_ORDER_COLUMNS)
    )
    Table(ticks_table.spark, target, LIVE_BARS_LAYOUT).overwrite_partitions(
        with_hour_columns(bars_df, "bar_start")
    )


def _merge_totals(
    existing_df: DataFrame, new_df: DataFrame, key_columns: list[str], *measures: str
) -> DataFrame:
    combined_df = existing_df.unionByName(new_df, allowMissingColumns=True)
    return combined_df.groupBy(key_columns).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
