"""Data quality checks, quality gates and reconciliation, with their result tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from candlewick.jobs.reporting import count_by, log_finding
from candlewick.operators import quality, reconciliation
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from candlewick.session import run_concurrently
from candlewick.sources import layouts
from candlewick.sources.catalog import open_table
from candlewick.sources.readers import read_raw_bars, read_stored
from candlewick.sources.store import BaseTable, TableNotFound
from candlewick.workspace import materialize

log = logging.getLogger(__name__)

SILVER_PRICES_NAME = "silver.ohlcv"


class QualityGateError(RuntimeError):
    """Raised when a check does not pass and downstream stages must not run."""


@dataclass(frozen=True)
class ControlRun:
    """The ``results`` recorded by one run, with the check names grouped by outcome."""

    results: DataFrame
    passed: list[str]
    not_passed: list[str]

    def require_pass(self) -> None:
        """Raise ``QualityGateError`` unless every check passed."""
        if self.not_passed:
            raise QualityGateError(f"not passed: {', '.join(self.not_passed)}")


def check_prices(
    spark: SparkSession,
    prices: str,
    results: str,
    run_date: date,
    max_lag_days: int = quality.MAX_LAG_DAYS,
    table_name: str = SILVER_PRICES_NAME,
) -> ControlRun:
    """Run quality checks on a price table and append the results. Failed checks do not raise."""
    prices_df = read_stored(spark, prices, layouts.SILVER_PRICES_LAYOUT)
    results_df = quality.run_checks(prices_df, table_name, run_date, max_lag_days)
    table = open_table(spark, results, layouts.CHECK_RESULTS_LAYOUT)
    return _record_results(table, results_df, "check_name", "details")


def publish_passing_months(prices: DataFrame, target_location: str) -> DataFrame:
    """Publish the months that pass every check. Return violation and published row counts by month."""
    checks_df = materialize(quality.check_months(prices), "month-checks")
    for row in checks_df.filter(col("status") == "BLOCKED").collect():
        violations = {
            name: row[name] for name in quality.MONTHLY_VIOLATION_COLUMNS if row[name]
        }
        log.warning("Held back month %s of %s: %s", row.month, row.year, violations)

    partition_cols = list(layouts.MONTH_PARTITION_COLUMNS)
    passing_df = broadcast(checks_df.filter(col("status") == "PUBLISHED"))
    bars_df = layouts.with_month_columns(
        prices.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "ingested_at")
    )
    table = open_table(
        prices.sparkSession, target_location, layouts.SILVER_PRICES_LAYOUT
    )
    table.overwrite_partitions(
        layouts.with_current_timestamp(
            bars_df.join(passing_df, partition_cols, "left_semi")
        )
    )
    published_counts_df = (
        table.read().groupBy(partition_cols).agg(count("*").alias("published_rows"))
    )
    return checks_df.join(published_counts_df, partition_cols, "left").fillna(
        {"published_rows": 0}
    )


def reconcile_layers(
    spark: SparkSession,
    bronze: Sequence[str],
    silver: str,
    gold_daily: str,
    summary: str,
    multi_line: bool = False,
) -> ControlRun:
    """Reconcile row counts and checksums across the layers and append the results to ``summary``."""
    row_count = count("*").alias("count")
    checksum = reconciliation.checksum().alias("checksum")
    read_bronze = partial(read_raw_bars, spark, *bronze, multi_line=multi_line)
    read_silver = partial(read_stored, spark, silver, layouts.SILVER_PRICES_LAYOUT)
    read_gold = partial(read_stored, spark, gold_daily, layouts.GOLD_DAILY_LAYOUT)
    layer_metrics = run_concurrently(
        spark,
        lambda: _compute_layer_metrics(read_bronze, row_count),
        lambda: _compute_layer_metrics(read_silver, row_count, checksum),
        lambda: _compute_layer_metrics(read_gold, row_count, checksum),
    )
    totals_df = spark.range(1, numPartitions=1).select(
        [
            lit(metrics.get(metric)).cast(data_type).alias(f"{layer}_{metric}")
            for layer, metrics in zip(("bronze", "silver", "gold"), layer_metrics)
            for metric, data_type in (("count", "long"), ("checksum", "double"))
        ]
    )
    table = open_table(spark, summary, layouts.RECONCILIATION_RESULTS_LAYOUT)
    return _record_results(
        table, reconciliation.reconcile_totals(totals_df), "dataset", "issues"
    )


def locate_breaks(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare typed bars across the layers by symbol and month, and log any reconciliation breaks."""
    comparison_df = materialize(
        reconciliation.compare_by_symbol(bronze, silver, gold), "breaks"
    )
    status_counts = count_by(comparison_df, "status")
    for status in ("COUNT_BREAK", "CHECKSUM_BREAK"):
        breaks_df = comparison_df.filter(col("status") == status).select(
            "symbol", "month_start"
        )
        log_finding(
            log, f"symbol-months have a {status}", status_counts[status], breaks_df
        )
    return comparison_df


def _compute_layer_metrics(
    read_layer: Callable[[], DataFrame], *agg_exprs: Column
) -> dict[str, float]:
    """Return a layer's aggregate metrics, or an empty dict if the layer cannot be read."""
    try:
        return read_layer().agg(*agg_exprs).first().asDict()
    except (TableNotFound, PySparkException, Py4JJavaError) as error:
        log.error("Could not read a layer: %s", error)
        return {}


def _record_results(
    table: BaseTable, results_df: DataFrame, name_col: str, details_col: str
) -> ControlRun:
    """Append one row per check with a shared ``run_timestamp``, and log the outcomes."""
    draft = table.write_draft(
        layouts.with_current_timestamp(results_df, "run_timestamp"), replacing=()
    )
    draft.publish()
    recorded_df = draft.read()
    checks: list[Row] = recorded_df.select(name_col, "status", details_col).collect()
    passed_names = [check[name_col] for check in checks if check.status == "PASS"]
    not_passed = [check for check in checks if check.status != "PASS"]
    log.info("%d of %d controls passed", len(passed_names), len(checks))
    for check in not_passed:
        log.warning("%s ended with %s: %s", *check)
    return ControlRun(
        recorded_df, passed_names, [check[name_col] for check in not_passed]
    )
