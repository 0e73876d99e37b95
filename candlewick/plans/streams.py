"""Queries that replay a stored dataset through a streaming job and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.lake import Lake
from candlewick.operators.tick_bars import BAR_MEASURES
from candlewick.plans.companies import HISTORY_COLUMNS
from candlewick.schemas import DATASET_SCHEMAS, TICK_FIELDS
from candlewick.sources import layouts
from candlewick.sources.readers import get_dataset_path
from candlewick.sources.store import TableLayout
from candlewick.sources.table import Table
from candlewick.sources.topics import FolderTopic
from candlewick.streaming import aggregates, alerts, feeds, landing, silver, tick_feed
from candlewick.streaming.runner import StreamRun, await_termination
from candlewick.workspace import create_scratch_dir


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into Silver, dropping late arrivals, invalid prices and duplicates."""
    job = partial(
        landing.feed_silver_ticks, rejects=create_scratch_dir(spark, "rejected-ticks")
    )
    return _run_stream_job(spark, data_dir, job, layouts.SILVER_TICKS_LAYOUT).select(
        *TICK_FIELDS
    )


def stream_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into one-minute OHLCV bars."""
    bars = _run_dedup_stream_job(
        spark, data_dir, aggregates.keep_bars, layouts.LIVE_BARS_LAYOUT
    )
    return bars.select("symbol", "bar_start", *BAR_MEASURES)


def tick_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick topic through Bronze, Silver and Gold and return the one-minute bars."""
    lake_root = create_scratch_dir(spark, "lake")
    topic = FolderTopic(get_dataset_path(data_dir, "tick_messages"))
    tick_feed.run_feed(topic.stream(spark), lake_root)
    bars = Lake(spark, lake_root).tables()["gold_minute_bars"].read()
    return bars.select("symbol", "bar_start", *BAR_MEASURES)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP over 15-minute windows that slide every 5 minutes."""
    job = aggregates.keep_moving_vwap
    layout = aggregates.SLIDING_VWAP_LAYOUT
    windows = _run_dedup_stream_job(spark, data_dir, job, layout)
    return windows.select("symbol", "window_start", "tick_count", "volume", "vwap")


def stream_tick_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks, splitting on inactivity gaps longer than five minutes."""
    job = aggregates.keep_sessions
    layout = aggregates.SESSIONS_LAYOUT
    return _run_dedup_stream_job(spark, data_dir, job, layout).drop("end_hour")


def stream_sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traded value by sector."""
    job = partial(
        aggregates.keep_sector_turnover,
        dimension=get_dataset_path(data_dir, "company_dim"),
    )
    return _run_dedup_stream_job(
        spark, data_dir, job, aggregates.SECTOR_TURNOVER_LAYOUT
    ).drop("event_date")


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late rows per venue and 15-minute ingestion-time window."""
    job = aggregates.monitor_feed
    layout = aggregates.FEED_QUALITY_LAYOUT
    return _run_stream_job(spark, data_dir, job, layout).drop("landed_date")


def stream_cross_venue_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crossed markets, where one venue's bid for a symbol exceeds another venue's ask."""
    return _run_dedup_stream_job(
        spark, data_dir, alerts.alert_on_crossed_markets, alerts.CROSSED_QUOTES_LAYOUT
    )


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trades priced more than 5% above or below the symbol's last price."""
    job = partial(
        alerts.alert_on_price_jumps,
        latest_prices=create_scratch_dir(spark, "latest-prices"),
    )
    return _run_stream_job(spark, data_dir, job, alerts.PRICE_JUMPS_LAYOUT)


def stream_ohlcv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of Bronze files into the Silver price table and return it."""
    job = silver.keep_silver_prices
    layout = layouts.SILVER_PRICES_LAYOUT
    prices = _run_stream_job(spark, data_dir, job, layout, "bronze_ohlcv")
    return prices.drop("processed_at", *layouts.MONTH_PARTITION_COLUMNS)


def stream_company_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of profile snapshots into the SCD Type 2 company dimension and return it."""
    job = partial(
        silver.keep_company_dimension,
        archive=create_scratch_dir(spark, "profile-archive"),
    )
    versions = _run_stream_job(
        spark, data_dir, job, layouts.COMPANY_DIMENSION_LAYOUT, "bronze_company"
    )
    return versions.select(*HISTORY_COLUMNS)


def _run_dedup_stream_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    layout: TableLayout,
) -> DataFrame:
    return _run_stream_job(
        spark, data_dir, partial(job, seen=create_scratch_dir(spark, "seen")), layout
    )


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    layout: TableLayout,
    dataset: str = "bronze_ticks",
) -> DataFrame:
    schema = DATASET_SCHEMAS[dataset]
    scratch_dir = create_scratch_dir(spark, "stream")
    order_column = "arrival_id" if "arrival_id" in schema.names else None
    stream = feeds.replay_files(
        spark, get_dataset_path(data_dir, dataset), schema, order_column
    )
    await_termination(
        job(stream, StreamRun(f"{scratch_dir}/progress"), f"{scratch_dir}/target")
    )
    return Table(spark, f"{scratch_dir}/target", layout).read_partitions()
