"""Queries that build and maintain the Silver price and tick tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs import silver_prices, ticks
from candlewick.operators import cleaning
from candlewick.operators.json_files import bars_with_dividends, json_files
from candlewick.plans.inputs import (
    PRICE_FILE_PREFIX,
    read_clean_bronze_bars,
    export_json,
    create_history_table,
    read_typed_bronze_bars,
)
from candlewick.schemas import BAR_KEY, TICK_FIELDS
from candlewick.sources import layouts
from candlewick.sources.readers import get_dataset_path, read_for_parsing
from candlewick.sources.table import Table
from candlewick.workspace import create_scratch_dir

DIFF_BASELINE = datetime(2024, 12, 1, tzinfo=UTC)
KNOWLEDGE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def ohlcv_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze JSON records, write them to a new Silver price table and return it."""
    scratch_dir = create_scratch_dir(spark, "silver-prices")
    bronze_path = export_json(spark, data_dir, "bronze_ohlcv", f"{scratch_dir}/bronze")
    silver_prices.bronze_to_silver(spark, [bronze_path], f"{scratch_dir}/silver")
    return (
        Table(spark, f"{scratch_dir}/silver", layouts.SILVER_PRICES_LAYOUT)
        .read()
        .drop("processed_at")
    )


def ticks_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze ticks, write them to a new Silver tick table and return it."""
    silver_path = create_scratch_dir(spark, "silver-ticks")
    ticks.ticks_to_silver(
        spark, get_dataset_path(data_dir, "bronze_ticks"), silver_path
    )
    return (
        Table(spark, silver_path, layouts.SILVER_TICKS_LAYOUT)
        .read()
        .select("arrival_id", *TICK_FIELDS)
    )


def ohlcv_schema_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw bars with schema enforcement and return the per-column validation report."""
    raw_bars = read_for_parsing(spark, data_dir, "bronze_ohlcv")
    return silver_prices.load_with_schema_enforcement(
        raw_bars, create_scratch_dir(spark, "strict-silver")
    ).report


def ohlcv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw bars and return the quarantined rows with their rejection reasons."""
    scratch_dir = create_scratch_dir(spark, "screening")
    raw_bars = read_for_parsing(spark, data_dir, "bronze_ohlcv")
    silver_prices.quarantine_bars(
        raw_bars, f"{scratch_dir}/good", f"{scratch_dir}/quarantine"
    )
    return Table(
        spark, f"{scratch_dir}/quarantine", layouts.QUARANTINED_BARS_LAYOUT
    ).read()


def ohlcv_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bars with a new ``dividends`` column using schema evolution and return the table."""
    table = create_history_table(spark, data_dir)
    files = json_files(
        read_for_parsing(spark, data_dir, "bronze_files"), PRICE_FILE_PREFIX
    )
    silver_prices.append_with_schema_evolution(
        bars_with_dividends(files), table.location
    )
    return table.read().select(*BAR_KEY, "close", "volume", "dividends")


def silver_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the month partitions present in the cleaned Bronze bars and return the table."""
    table = create_history_table(spark, data_dir)
    silver_prices.overwrite_month_partitions(
        read_clean_bronze_bars(spark, data_dir), table.location
    )
    return table.read().drop("processed_at")


def silver_ohlcv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned Bronze bars by key and return the table with each row's merge action."""
    table = create_history_table(spark, data_dir)
    upserted = silver_prices.upsert_bars(
        read_clean_bronze_bars(spark, data_dir), table.location
    )
    merged = table.read().drop("processed_at", *layouts.MONTH_PARTITION_COLUMNS)
    actions = upserted.select(*BAR_KEY, "action")
    return merged.join(actions, list(BAR_KEY), "left").fillna({"action": "KEPT"})


def ohlcv_version_diff(
    spark: SparkSession, data_dir: str, since: datetime = DIFF_BASELINE
) -> DataFrame:
    """Return the Silver bars inserted or updated by records ingested after ``since``."""
    return cleaning.get_changes_since(read_typed_bronze_bars(spark, data_dir), since)


def ohlcv_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = KNOWLEDGE_TIME
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the Silver bars from Bronze for any ``as_of`` time."""
    return cleaning.get_latest_bars(read_typed_bronze_bars(spark, data_dir), as_of)


def ohlcv_split_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits from date ranges whose Bronze prices were restated by a common ratio."""
    return cleaning.detect_split_restatements(read_typed_bronze_bars(spark, data_dir))
