"""Storage layouts of the lake's tables and helpers that derive their partition columns.

No table is partitioned by symbol, which would create millions of small files. Instead, symbols are
hashed into buckets and files are sorted by symbol, so single-symbol lookups use partition pruning
followed by Parquet row-group statistics.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, month, regexp_replace, substring, when, year
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.functions.times import HOUR, slot_of_day, utc_date
from candlewick.schemas import BAR_KEY
from candlewick.sources.store import TableLayout

# Spark ships this format, but only the spark-avro package registers its short name.
AVRO_FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
LANDING_BUCKETS_FILE = "_symbol_buckets"

MONTH_PARTITION_COLUMNS = ("year", "month")
HOUR_PARTITION_COLUMNS = ("event_date", "event_hour")
_TICK_SORT_COLUMNS = ("symbol", "event_timestamp")


def _build_landing_layout(tick_schema: StructType, file_format: str) -> TableLayout:
    partition_types = {
        "event_date": schemas.DATE,
        "event_hour": schemas.INT,
        "symbol_bucket": schemas.INT,
    }
    schema = StructType([*tick_schema, *schemas.build_schema(partition_types)])
    return TableLayout(schema, tuple(partition_types), file_format=file_format)


LANDING_LAYOUT = _build_landing_layout(schemas.LANDED_TICK_SCHEMA, "parquet")
AVRO_LANDING_LAYOUT = _build_landing_layout(schemas.AVRO_TICK_SCHEMA, AVRO_FILE_FORMAT)

BRONZE_PRICES_LAYOUT = TableLayout(
    schemas.BRONZE_BAR_SCHEMA,
    ("bar_month",),
    ("symbol", "bar_date"),
    "json",
    bucketed=True,
)
BRONZE_PROFILES_LAYOUT = TableLayout(
    schemas.BRONZE_PROFILE_SCHEMA, (), ("symbol",), "json", bucketed=True
)
BRONZE_TICKS_LAYOUT = TableLayout(
    schemas.BRONZE_TICK_SCHEMA, HOUR_PARTITION_COLUMNS, _TICK_SORT_COLUMNS
)
PULL_OUTCOMES_LAYOUT = TableLayout(schemas.PULL_OUTCOME_SCHEMA, rebalance=False)
QUARANTINED_BARS_LAYOUT = TableLayout(schemas.QUARANTINED_BAR_SCHEMA)
QUARANTINED_FILES_LAYOUT = TableLayout(schemas.TEXT_FILE_SCHEMA)
QUARANTINED_CONTAINERS_LAYOUT = TableLayout(schemas.BINARY_FILE_SCHEMA)

SILVER_PRICES_LAYOUT = TableLayout(
    schemas.SILVER_BAR_SCHEMA, MONTH_PARTITION_COLUMNS, BAR_KEY, bucketed=True
)
SILVER_TICKS_LAYOUT = TableLayout(
    schemas.SILVER_TICK_SCHEMA, HOUR_PARTITION_COLUMNS, _TICK_SORT_COLUMNS
)
REJECTED_TICKS_LAYOUT = TableLayout(schemas.REJECTED_TICK_SCHEMA, ("landed_date",))
COMPANY_DIMENSION_LAYOUT = TableLayout(
    schemas.COMPANY_VERSION_SCHEMA,
    ("is_current",),
    ("symbol", "effective_from"),
    bucketed=True,
)
CHECK_RESULTS_LAYOUT = TableLayout(
    schemas.CHECK_RESULT_SCHEMA, ("table_name",), rebalance=False
)

GOLD_DAILY_LAYOUT = TableLayout(
    schemas.GOLD_DAILY_SCHEMA, MONTH_PARTITION_COLUMNS, BAR_KEY, bucketed=True
)
GOLD_METRICS_LAYOUT = TableLayout(
    schemas.GOLD_METRICS_SCHEMA, MONTH_PARTITION_COLUMNS, BAR_KEY, bucketed=True
)
GOLD_PORTFOLIO_LAYOUT = TableLayout(
    schemas.GOLD_PORTFOLIO_SCHEMA, ("sector_folder", "year"), BAR_KEY, bucketed=True
)
GOLD_COMPANIES_LAYOUT = TableLayout(schemas.GOLD_COMPANY_SCHEMA, rebalance=False)
LIVE_BARS_LAYOUT = TableLayout(
    schemas.LIVE_BAR_SCHEMA, HOUR_PARTITION_COLUMNS, ("symbol", "bar_start")
)
RECONCILIATION_RESULTS_LAYOUT = TableLayout(
    schemas.RECONCILIATION_RESULT_SCHEMA, rebalance=False
)


def sector_partition_value(sector: Column | str = "sector") -> Column:
    """Sanitize a sector into a partition value. This is lossy, so ``sector`` is stored as well."""
    sanitized = substring(regexp_replace(sector, "[^A-Za-z0-9]+", "_"), 1, 100)
    return when(sanitized != "", sanitized).otherwise("none")


def with_month_columns(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of ``trade_date``."""
    return df.withColumns({"year": year("trade_date"), "month": month("trade_date")})


def with_hour_columns(df: DataFrame, timestamp: Column | str) -> DataFrame:
    """Add the UTC date and hour of ``timestamp`` as ``event_date`` and ``event_hour``."""
    return df.withColumns(
        {"event_date": utc_date(timestamp), "event_hour": slot_of_day(timestamp, HOUR)}
    )


def with_current_timestamp(df: DataFrame, column: str = "processed_at") -> DataFrame:
    """Add the current timestamp as a literal so that it is identical across tasks and retries."""
    return df.withColumn(column, lit(datetime.now(UTC)))
