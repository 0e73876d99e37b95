"""Silver price loads: partition overwrite, upsert, schema evolution or enforcement, and quarantine."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, explode, split

from candlewick.jobs.reporting import count_by
from candlewick.operators.cleaning import clean_bars, validate_bars, get_bars_to_upsert
from candlewick.operators.quality import build_schema_report
from candlewick.schemas import BAR_KEY
from candlewick.session import cached
from candlewick.sources import layouts
from candlewick.sources.catalog import open_table
from candlewick.sources.readers import read_raw_bars
from candlewick.sources.store import BaseTable
from candlewick.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The number of rows read and written by a load."""

    raw_rows: int
    clean_rows: int


@dataclass(frozen=True)
class StrictLoadResult:
    """The per-column validation report, and any columns that caused the load to be rejected."""

    report: DataFrame
    failed_columns: list[str]


@dataclass(frozen=True)
class QuarantineResult:
    """Valid and quarantined row counts. A quarantined row is counted under each of its reasons."""

    good_rows: int
    quarantined_rows: int
    reasons: Counter


def add_silver_columns(bars_df: DataFrame) -> DataFrame:
    """Add the Silver partition columns and processing timestamp to typed bars."""
    return layouts.with_current_timestamp(layouts.with_month_columns(bars_df))


def bronze_to_silver(
    spark: SparkSession,
    bronze: Sequence[str],
    silver: str,
    multi_line: bool = False,
    since: date | None = None,
) -> LoadResult:
    """Clean the combined JSON records of all ``bronze`` paths and overwrite their month partitions.

    With ``since``, months before that date's month are neither read nor overwritten.
    """
    observation = Observation()
    raw_df = read_raw_bars(spark, *bronze, multi_line=multi_line, since=since)
    clean_count = overwrite_month_partitions(
        clean_bars(raw_df.observe(observation, count("*").alias("rows"))), silver
    )
    # Spark prunes an empty branch from the query plan, along with its observation.
    raw_count = observation.get["rows"] if clean_count else raw_df.count()
    log.info("Cleaned %d raw bars into %d Silver bars", raw_count, clean_count)
    return LoadResult(raw_count, clean_count)


def overwrite_month_partitions(bars_df: DataFrame, silver: str) -> int:
    """Fully overwrite the month partitions present in ``bars_df``, leaving the others unchanged."""
    return _open_silver_table(bars_df, silver).overwrite_partitions(
        add_silver_columns(bars_df)
    )


def upsert_bars(bars_df: DataFrame, silver: str) -> DataFrame:
    """Upsert clean bars by key, never replacing newer data with older. Return the upserted bars."""
    table = _open_silver_table(bars_df, silver)
    with cached(add_silver_columns(bars_df)) as batch_df:
        existing_df = table.read_partitions(table.partitions_of(batch_df))
        upserts_df = materialize(
            get_bars_to_upsert(existing_df, batch_df), "winning-bars"
        )
    table.upsert(upserts_df.drop("action"), BAR_KEY)
    return upserts_df


def append_with_schema_evolution(bars_df: DataFrame, silver: str) -> int:
    """Add any missing columns to the table schema, then append the bars with new keys."""
    table = _open_silver_table(bars_df, silver)
    for field in bars_df.schema:
        table.add_column(field.name, field.dataType)
    with cached(add_silver_columns(bars_df)) as batch_df:
        existing_df = table.read_partitions(table.partitions_of(batch_df))
        return table.append(batch_df.join(existing_df, list(BAR_KEY), "left_anti"))


def load_with_schema_enforcement(raw_df: DataFrame, silver: str) -> StrictLoadResult:
    """Load raw bars only if every value conforms to the Silver schema; otherwise write nothing."""
    report_df = materialize(build_schema_report(raw_df), "schema-report")
    failed_columns = [
        row.column_name for row in report_df.filter(col("status") == "FAIL").collect()
    ]
    if failed_columns:
        log.warning(
            "Refused to load %s: bad values in %s", silver, ", ".join(failed_columns)
        )
    else:
        overwrite_month_partitions(clean_bars(raw_df), silver)
    return StrictLoadResult(report_df, failed_columns)


def quarantine_bars(
    raw_df: DataFrame, valid_location: str, quarantine_location: str
) -> QuarantineResult:
    """Write valid bars to a typed table and quarantine invalid bars with their failure reasons."""
    is_valid = col("reasons") == ""
    quarantine_table = open_table(
        raw_df.sparkSession, quarantine_location, layouts.QUARANTINED_BARS_LAYOUT
    )
    with cached(validate_bars(raw_df)) as validated_df:
        invalid_count = quarantine_table.overwrite(
            validated_df.filter(~is_valid).drop("bar")
        )
        valid_count = _open_silver_table(raw_df, valid_location).overwrite(
            add_silver_columns(validated_df.filter(is_valid).select("bar.*"))
        )
    violations_df = quarantine_table.read().select(
        explode(split("reasons", ",")).alias("reason")
    )
    reason_counts = count_by(violations_df, "reason")
    if invalid_count:
        log.warning(
            "Quarantined %d bars: %s", invalid_count, dict(reason_counts.most_common())
        )
    return QuarantineResult(valid_count, invalid_count, reason_counts)


def _open_silver_table(df: DataFrame, location: str) -> BaseTable:
    return open_table(df.sparkSession, location, layouts.SILVER_PRICES_LAYOUT)
