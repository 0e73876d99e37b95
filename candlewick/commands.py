"""CLI command handlers. Each resolves its input and output locations and runs a job."""

import csv
import sys
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.jobs import (
    compaction,
    companies,
    controls,
    daily_run,
    ingestion,
    silver_prices,
    ticks,
)
from candlewick.jobs import gold as gold_jobs
from candlewick.lake import Lake
from candlewick.operators.cleaning import clean_bars, diff_versions
from candlewick.plans import catalog
from candlewick.sources import layouts, readers
from candlewick.sources.store import CATALOG_PREFIX
from candlewick.sources.table import Table
from candlewick.sources.topics import open_topic
from candlewick.streaming import aggregates, alerts, feeds, landing, tick_feed
from candlewick.streaming.runner import StreamRun, await_termination
from candlewick.streaming.silver import keep_company_dimension, keep_silver_prices

_TICK_SOURCE = feeds.follow_ticks
_PRICE_SOURCE = partial(feeds.follow, layout=layouts.BRONZE_PRICES_LAYOUT)
_PROFILE_SOURCE = partial(feeds.follow, layout=layouts.BRONZE_PROFILES_LAYOUT)

# Streaming job name -> (query starter, source reader, *auxiliary table suffixes).
STREAM_JOBS = {
    "archive-ticks": (landing.archive_ticks, _TICK_SOURCE),
    "silver-ticks": (landing.feed_silver_ticks, _TICK_SOURCE, "rejected"),
    "bars": (aggregates.keep_bars, _TICK_SOURCE, "ticks"),
    "moving-vwap": (aggregates.keep_moving_vwap, _TICK_SOURCE, "ticks"),
    "sessions": (aggregates.keep_sessions, _TICK_SOURCE, "ticks"),
    "sector-turnover": (aggregates.keep_sector_turnover, _TICK_SOURCE, "ticks"),
    "feed-quality": (aggregates.monitor_feed, _TICK_SOURCE),
    "price-jumps": (alerts.alert_on_price_jumps, _TICK_SOURCE, "prices"),
    "crossed-markets": (alerts.alert_on_crossed_markets, _TICK_SOURCE, "quotes"),
    "silver-prices": (keep_silver_prices, _PRICE_SOURCE),
    "companies": (keep_company_dimension, _PROFILE_SOURCE, "profiles"),
}


def ingest_prices(
    spark: SparkSession,
    pulls: str,
    watchlist: str,
    bronze: str,
    lookback_days: int,
    output: str | None,
) -> None:
    """Ingest the vendor's daily prices into Bronze and report the outcome per tracked symbol."""
    pulls_df = spark.read.schema(schemas.PRICE_PULL_SCHEMA).parquet(pulls)
    watchlist_df = _read_watchlist(spark, watchlist)
    _write_result(
        ingestion.ingest_prices(pulls_df, watchlist_df, bronze, lookback_days).outcomes,
        output,
    )


def ingest_profiles(
    spark: SparkSession, pulls: str, watchlist: str, bronze: str, output: str | None
) -> None:
    """Ingest each tracked company's latest profile into Bronze and report missing profiles."""
    pulls_df = spark.read.schema(schemas.PROFILE_PULL_SCHEMA).parquet(pulls)
    watchlist_df = _read_watchlist(spark, watchlist)
    _write_result(
        ingestion.ingest_profiles(pulls_df, watchlist_df, bronze).outcomes, output
    )


def scan_files(
    spark: SparkSession, folder: str, quarantine: str, output: str | None
) -> None:
    """Read a folder of JSON files with one bar per file and quarantine the corrupt files."""
    _write_result(
        ingestion.scan_files(readers.read_text_files(spark, folder), quarantine), output
    )


def screen_prices(
    spark: SparkSession, bronze: list[str], good: str, quarantine: str, multi_line: bool
) -> None:
    """Split Bronze price records into valid rows and quarantined rows with rejection reasons."""
    raw_df = readers.read_raw_bars(spark, *bronze, multi_line=multi_line)
    silver_prices.quarantine_bars(raw_df, good, quarantine)


def load_prices(
    spark: SparkSession,
    bronze: list[str],
    silver: str,
    multi_line: bool,
    since: date | None,
) -> None:
    """Clean Bronze price records and load them into the Silver price table."""
    silver_prices.bronze_to_silver(spark, bronze, silver, multi_line, since)


def merge_prices(
    spark: SparkSession, bronze: list[str], silver: str, multi_line: bool
) -> None:
    """Upsert late and revised price records into Silver, keeping the latest pull for each key."""
    raw_df = readers.read_raw_bars(spark, *bronze, multi_line=multi_line)
    silver_prices.upsert_bars(clean_bars(raw_df), silver)


def merge_companies(
    spark: SparkSession, bronze: str, dimension: str, run_date: date, multi_line: bool
) -> None:
    """Merge the latest Bronze profiles into the SCD Type 2 company dimension."""
    companies.merge_profiles(spark, bronze, dimension, run_date, multi_line)


def rebuild_companies(
    spark: SparkSession, bronze: str, dimension: str, multi_line: bool
) -> None:
    """Rebuild and overwrite the company dimension from an archive of snapshots."""
    companies.rebuild_dimension(
        readers.read_raw_profiles(spark, bronze, multi_line), dimension
    )


def refresh_companies(
    spark: SparkSession, bronze: str, dimension: str, multi_line: bool
) -> None:
    """Update market cap and other untracked attributes in place, without creating new versions."""
    companies.refresh_attributes(
        readers.read_raw_profiles(spark, bronze, multi_line), dimension
    )


def check_prices(
    spark: SparkSession,
    prices: str,
    results: str,
    run_date: date,
    max_lag_days: int,
    gate: bool,
) -> None:
    """Run data quality checks on a price table and record the results."""
    check_results = controls.check_prices(
        spark, prices, results, run_date, max_lag_days
    )
    if gate:
        check_results.require_pass()


def release_prices(
    spark: SparkSession, prices: str, downstream: str, output: str | None
) -> None:
    """Publish months with no invalid rows downstream and report the status of every month."""
    prices_df = readers.read_stored(spark, prices, layouts.SILVER_PRICES_LAYOUT)
    _write_result(controls.publish_passing_months(prices_df, downstream), output)


def build_gold(spark: SparkSession, prices: str, dimension: str, gold: str) -> None:
    """Publish the Gold daily, metrics and portfolio tables."""
    gold_jobs.silver_to_gold(spark, prices, dimension, gold)


def refresh_metrics(spark: SparkSession, prices: str, gold: str) -> None:
    """Incrementally recompute the Gold metrics affected by new and revised bars."""
    gold_jobs.refresh_metrics(spark, prices, gold)


def refresh_gold(spark: SparkSession, prices: str, dimension: str, gold: str) -> None:
    """Incrementally refresh the three Gold tables for changed bars and companies."""
    gold_jobs.refresh_gold(spark, prices, dimension, gold)


def reconcile(
    spark: SparkSession,
    bronze: list[str],
    silver: str,
    gold_daily: str,
    summary: str,
    multi_line: bool,
    gate: bool,
) -> None:
    """Reconcile prices across Bronze, Silver and Gold and record the results."""
    check_results = controls.reconcile_layers(
        spark, bronze, silver, gold_daily, summary, multi_line
    )
    if gate:
        check_results.require_pass()


def run_day(
    spark: SparkSession,
    root: str,
    feed: str | None,
    silver: str | None,
    gold: str | None,
    run_date: date,
    gate: bool,
    since: date | None,
) -> None:
    """Run the daily pipeline from ingestion (or existing Bronze data) through reconciliation."""
    vendor_feed = daily_run.VendorFeed.read(spark, feed) if feed else None
    daily_run.run_daily_pipeline(
        vendor_feed, Lake(spark, root, silver, gold), run_date, gate, since=since
    )


def publish_ticks(
    spark: SparkSession, source: str, watchlist: str, topic: str, partitions: int
) -> None:
    """Publish ticks to the topic as binary messages keyed by symbol."""
    watchlist_df = _read_watchlist(spark, watchlist)
    ticks.publish_ticks(
        readers.read_raw_ticks(spark, source),
        watchlist_df,
        open_topic(topic, partitions),
    )


def land_ticks(
    spark: SparkSession,
    topic: str,
    bronze: str,
    dead_letters: str,
    progress: str,
    interval: str | None,
    avro: bool,
) -> None:
    """Consume ticks from the topic and write them to Bronze."""
    messages_df = open_topic(topic).stream(spark)
    stream_run = StreamRun(progress, interval)
    await_termination(
        *landing.land_ticks(messages_df, stream_run, bronze, dead_letters, avro)
    )


def run_feed(spark: SparkSession, topic: str, root: str, interval: str | None) -> None:
    """Stream the topic through Bronze and Silver to Gold bars and reconcile message counts."""
    tick_feed.run_feed(open_topic(topic).stream(spark), root, interval)


def compact_ticks(spark: SparkSession, bronze: str, file_bytes: int) -> None:
    """Compact small files in the Bronze tick table."""
    compaction.compact(Table(spark, bronze, layouts.BRONZE_TICKS_LAYOUT), file_bytes)


def import_ticks(
    spark: SparkSession, source: str, bronze: str, quarantine: str
) -> None:
    """Import ticks from a folder of Avro files into Bronze and quarantine the corrupt files."""
    ticks.import_containers(
        readers.read_binary_files(spark, source), bronze, quarantine
    )


def load_ticks(
    spark: SparkSession, bronze: str, silver: str, since: date | None
) -> None:
    """Clean Bronze ticks and load them into the Silver tick table."""
    ticks.ticks_to_silver(spark, bronze, silver, since)


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    progress: str,
    interval: str | None,
    dimension: str | None,
) -> None:
    """Run a streaming job that updates a table from incoming Bronze ticks, prices or profiles."""
    start_query, read_source, *table_suffixes = STREAM_JOBS[job]
    locations = [target, *[f"{target}_{suffix}" for suffix in table_suffixes]]
    if job == "sector-turnover":
        if not dimension:
            raise SystemExit("sector-turnover needs --dimension")
        locations.append(dimension)
    await_termination(
        start_query(
            read_source(spark, source), StreamRun(progress, interval), *locations
        )
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a predefined query on a folder of datasets."""
    _write_result(catalog.queries()[name](spark, data_dir), output)


def diff_prices(
    spark: SparkSession, prices: str, as_of: datetime, output: str | None
) -> None:
    """List the bars that differ between a price table and its snapshot at a given timestamp."""
    table = Table(spark, prices, layouts.SILVER_PRICES_LAYOUT)
    _write_result(diff_versions(table.read_as_of(as_of), table.read()), output)


def sql(
    spark: SparkSession,
    statement: str,
    root: str,
    as_of: datetime | None,
    output: str | None,
) -> None:
    """Run Spark SQL on a lake's tables, optionally as of a given timestamp."""
    Lake(spark, root).register_views(as_of)
    _write_result(spark.sql(statement), output)


def _read_watchlist(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.WATCHLIST_SCHEMA).parquet(location)


def _write_result(df: DataFrame, output: str | None) -> None:
    if not output:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())
    elif output.startswith(CATALOG_PREFIX):
        df.write.saveAsTable(output.removeprefix(CATALOG_PREFIX))
    else:
        df.write.parquet(output)
