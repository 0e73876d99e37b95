"""Queries for data quality checks and reconciliation between layers."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs import controls, gold, silver_prices
from candlewick.jobs.ticks import ticks_to_silver
from candlewick.operators import quality, reconciliation
from candlewick.operators.cleaning import get_latest_bars
from candlewick.plans.inputs import (
    read_clean_bronze_bars,
    export_json,
    silver_ticks,
    read_typed_bronze_bars,
)
from candlewick.session import cached
from candlewick.sources import layouts
from candlewick.sources.readers import get_dataset_path, read_dataset
from candlewick.sources.table import Table
from candlewick.workspace import create_scratch_dir

CHECK_DATE = date(2024, 10, 14)
FRESHNESS_DATE = date(2025, 2, 3)
GOLD_BUILD_TIME = datetime(2025, 1, 15, tzinfo=UTC)


def dq_checks(
    spark: SparkSession, data_dir: str, run_date: date = CHECK_DATE
) -> DataFrame:
    """Run the quality checks on the stored prices and return the recorded results."""
    prices_path = get_dataset_path(data_dir, "ohlcv_history")
    run = controls.check_prices(
        spark, prices_path, create_scratch_dir(spark, "check-results"), run_date
    )
    return run.results.drop("run_timestamp")


def dq_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish months that pass the quality gate; return each month's violation counts and status."""
    prices = read_dataset(spark, data_dir, "ohlcv_history")
    return controls.publish_passing_months(
        prices, create_scratch_dir(spark, "checked-prices")
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (symbol, trade_date) keys in Bronze and whether their values conflict."""
    return quality.find_duplicate_keys(read_typed_bronze_bars(spark, data_dir))


def dq_symbol_freshness(
    spark: SparkSession, data_dir: str, run_date: date = FRESHNESS_DATE
) -> DataFrame:
    """Check each tracked symbol for stale or missing daily prices."""
    watchlist = read_dataset(spark, data_dir, "watchlist")
    return quality.check_symbol_freshness(
        read_typed_bronze_bars(spark, data_dir), watchlist, run_date
    )


def dq_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passed and failed check counts and the quality gate status for each past run."""
    return quality.summarize_runs(read_dataset(spark, data_dir, "dq_history"))


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pass/fail trend of each quality check from the run history."""
    return quality.compute_check_trend(read_dataset(spark, data_dir, "dq_history"))


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw bars through Bronze, Silver and Gold and return the reconciliation results."""
    scratch_dir = create_scratch_dir(spark, "reconciliation")
    bronze_paths = [
        export_json(spark, data_dir, "bronze_ohlcv", f"{scratch_dir}/bronze")
    ]
    silver_table = Table(spark, f"{scratch_dir}/silver", layouts.SILVER_PRICES_LAYOUT)
    silver_prices.bronze_to_silver(spark, bronze_paths, silver_table.location)
    gold_table = gold.publish_daily(silver_table.read(), f"{scratch_dir}/gold")
    layer_paths = bronze_paths, silver_table.location, gold_table.location
    run = controls.reconcile_layers(
        spark, *layer_paths, summary=f"{scratch_dir}/summary"
    )
    return run.results.drop("run_timestamp")


def reconcile_by_symbol(
    spark: SparkSession, data_dir: str, gold_built_at: datetime = GOLD_BUILD_TIME
) -> DataFrame:
    """Reconcile Bronze, Silver and a stale Gold build by symbol and month."""
    with cached(read_typed_bronze_bars(spark, data_dir)) as bronze:
        stale_gold = get_latest_bars(bronze, as_of=gold_built_at)
        return controls.locate_breaks(bronze, get_latest_bars(bronze), stale_gold)


def reconciliation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze against Silver as of the end of each ingestion day."""
    return reconciliation.reconcile_by_ingestion_day(
        read_typed_bronze_bars(spark, data_dir)
    )


def reconcile_ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tick feed's last regular trade with the vendor's close, per symbol and day."""
    ticks = silver_ticks(spark, data_dir)
    bars = read_clean_bronze_bars(spark, data_dir)
    return reconciliation.compare_closes(ticks, bars)


def reconcile_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver tick table and reconcile its row counts against Bronze."""
    silver_table = Table(
        spark, create_scratch_dir(spark, "silver-ticks"), layouts.SILVER_TICKS_LAYOUT
    )
    ticks_to_silver(
        spark, get_dataset_path(data_dir, "bronze_ticks"), silver_table.location
    )
    bronze = read_dataset(spark, data_dir, "bronze_ticks")
    return reconciliation.account_for_ticks(bronze, silver_table.read())
