"""Explicit schemas for the data lake's inputs and tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

_LOSSLESS_CASTS = {(INT, LONG), (INT, DOUBLE), (FloatType(), DOUBLE)}


class SchemaError(ValueError):
    """Raised when data does not conform to the target table's schema."""


def build_schema(
    columns: Mapping[str, DataType], required: Collection[str] = ()
) -> StructType:
    """Build a schema in which the ``required`` columns are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns."""
    return [field.name for field in schema if not field.nullable]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to ``schema`` by name, filling missing nullable columns with null.

    Raises ``SchemaError`` for unknown columns, missing required columns and lossy casts.
    """
    input_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"unknown column {name}" for name in input_types if name not in schema.names
    ]
    errors += [
        f"missing column {name}"
        for name in required_columns(schema)
        if name not in input_types
    ]
    for field in schema:
        input_type = input_types.get(field.name, field.dataType)
        actual = input_type.simpleString()
        expected = field.dataType.simpleString()
        if (
            actual not in (expected, "void")
            and (input_type, field.dataType) not in _LOSSLESS_CASTS
        ):
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(
        [
            (col(f.name) if f.name in input_types else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize out of joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


# Daily prices

BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

_PRICE_TYPES = dict.fromkeys(PRICE_COLUMNS, DOUBLE)
_RAW_BAR_TYPES = dict.fromkeys(
    ("symbol", "date", *BAR_VALUE_COLUMNS, "ingested_at"), STRING
)
_BAR_TYPES = {"symbol": STRING, "trade_date": DATE, **_PRICE_TYPES, "volume": LONG}

RAW_BAR_SCHEMA = build_schema(_RAW_BAR_TYPES)
TYPED_BAR_SCHEMA = build_schema({**_BAR_TYPES, "ingested_at": TIMESTAMP})
BAR_FILE_SCHEMA = build_schema(
    {
        "symbol": STRING,
        "date": STRING,
        **_PRICE_TYPES,
        "volume": LONG,
        "ingested_at": STRING,
    }
)
BRONZE_BAR_SCHEMA = build_schema(
    {**_RAW_BAR_TYPES, "bar_date": DATE, "bar_month": DATE},
    required=("symbol", "bar_date"),
)
SILVER_BAR_SCHEMA = build_schema(
    {
        **_BAR_TYPES,
        "ingested_at": TIMESTAMP,
        "processed_at": TIMESTAMP,
        "year": INT,
        "month": INT,
    },
    required=(*BAR_KEY, "close"),
)
QUARANTINED_BAR_SCHEMA = build_schema(
    {**_RAW_BAR_TYPES, "reasons": STRING}, required=("reasons",)
)
TEXT_FILE_SCHEMA = build_schema(
    {"object_key": STRING, "modified_at": TIMESTAMP, "body": STRING},
    required=("object_key",),
)
BINARY_FILE_SCHEMA = build_schema(
    {"object_key": STRING, "modified_at": TIMESTAMP, "body": BINARY},
    required=("object_key",),
)
GOLD_DAILY_SCHEMA = build_schema(
    {
        **_BAR_TYPES,
        "daily_return": DOUBLE,
        "price_range": DOUBLE,
        "vwap_approx": DOUBLE,
        "ingested_at": TIMESTAMP,
        "processed_at": TIMESTAMP,
        "year": INT,
        "month": INT,
    },
    required=BAR_KEY,
)
GOLD_METRICS_SCHEMA = build_schema(
    {
        "symbol": STRING,
        "trade_date": DATE,
        "close": DOUBLE,
        "daily_return": DOUBLE,
        "vol_7d": DOUBLE,
        "vol_30d": DOUBLE,
        "avg_vol_7d": LONG,
        "avg_vol_30d": LONG,
        "rsi_14": DOUBLE,
        "processed_at": TIMESTAMP,
        "year": INT,
        "month": INT,
    },
    required=BAR_KEY,
)
GOLD_PORTFOLIO_SCHEMA = build_schema(
    {
        "symbol": STRING,
        "trade_date": DATE,
        "sector": STRING,
        "industry": STRING,
        "close": DOUBLE,
        "daily_return": DOUBLE,
        "volume": LONG,
        "vol_30d": DOUBLE,
        "rsi_14": DOUBLE,
        "avg_vol_30d": LONG,
        "market_cap": LONG,
        "processed_at": TIMESTAMP,
        "sector_folder": STRING,
        "year": INT,
    },
    required=BAR_KEY,
)
GOLD_COMPANY_SCHEMA = build_schema(
    {"symbol": STRING, "sector": STRING, "industry": STRING, "market_cap": LONG}
)

# Companies

# Maps each vendor profile field to its column name and data type in the lake.
PROFILE_FIELDS = {
    "shortName": ("short_name", STRING),
    "longName": ("long_name", STRING),
    "sector": ("sector", STRING),
    "industry": ("industry", STRING),
    "exchange": ("exchange", STRING),
    "currency": ("currency", STRING),
    "country": ("country", STRING),
    "state": ("state", STRING),
    "city": ("city", STRING),
    "fullTimeEmployees": ("full_time_employees", INT),
    "marketCap": ("market_cap", LONG),
    "longBusinessSummary": ("business_summary", STRING),
    "website": ("website", STRING),
    "ipoYear": ("ipo_year", INT),
}

_COMPANY_TYPES = {
    name: data_type for name, data_type in PROFILE_FIELDS.values() if name != "ipo_year"
}
COMPANY_ATTRIBUTES = tuple(_COMPANY_TYPES)

_RAW_PROFILE_TYPES = {
    "symbol": STRING,
    **{field: data_type for field, (_, data_type) in PROFILE_FIELDS.items()},
    "snapshot_date": STRING,
    "ingested_at": STRING,
}

RAW_PROFILE_SCHEMA = build_schema(_RAW_PROFILE_TYPES)
BRONZE_PROFILE_SCHEMA = build_schema(_RAW_PROFILE_TYPES, required=("symbol",))
COMPANY_VERSION_SCHEMA = build_schema(
    {
        "symbol": STRING,
        **_COMPANY_TYPES,
        "effective_from": DATE,
        "effective_to": DATE,
        "is_current": BOOLEAN,
        "record_hash": STRING,
        "snapshot_date": DATE,
        "processed_at": TIMESTAMP,
    },
    required=("symbol", "effective_from", "is_current", "record_hash"),
)

# Ticks

# Trade conditions, ordered by their enum index in the wire format.
TRADE_CONDITIONS = ("REGULAR", "EXTENDED_HOURS", "AFTER_HOURS", "PRE_MARKET")

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
TIME_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)

_TICK_TYPES = {
    "symbol": STRING,
    "event_timestamp": LONG,
    "price": DOUBLE,
    "bid": DOUBLE,
    "ask": DOUBLE,
    "volume": LONG,
    "exchange": STRING,
    "trade_condition": STRING,
}
TICK_FIELDS = tuple(_TICK_TYPES)

_HOUR_PARTITION_TYPES = {"event_date": DATE, "event_hour": INT}
_TICK_REQUIRED_COLUMNS = ("symbol", "event_timestamp", "price")
_POSITION_TYPES = {"topic_partition": INT, "msg_offset": LONG}
_MESSAGE_TYPES = {
    **_POSITION_TYPES,
    "msg_key": BINARY,
    "msg_value": BINARY,
    "broker_time": TIMESTAMP,
}
_RAW_TICK_TYPES = {"arrival_id": LONG, **_TICK_TYPES, "landed_at": TIMESTAMP}

MESSAGE_POSITION_COLUMNS = tuple(_POSITION_TYPES)
MESSAGE_SCHEMA = build_schema(_MESSAGE_TYPES, required=_POSITION_TYPES)
DEAD_LETTER_SCHEMA = build_schema(
    {**_MESSAGE_TYPES, "status": STRING}, required=_POSITION_TYPES
)
RAW_TICK_SCHEMA = build_schema(_RAW_TICK_TYPES)
AVRO_TICK_SCHEMA = build_schema(_TICK_TYPES, required=_TICK_REQUIRED_COLUMNS)
LANDED_TICK_SCHEMA = build_schema(
    {**_POSITION_TYPES, **_TICK_TYPES, "landed_at": TIMESTAMP}
)
BRONZE_TICK_SCHEMA = build_schema(
    {
        **_RAW_TICK_TYPES,
        "object_key": STRING,
        "record_no": LONG,
        **_HOUR_PARTITION_TYPES,
    },
    required=_TICK_REQUIRED_COLUMNS,
)
SILVER_TICK_SCHEMA = build_schema(
    {"arrival_id": LONG, **_TICK_TYPES}
    | {
        "event_timestamp": TIMESTAMP,
        "position": build_schema({"landed_at": TIMESTAMP, **_POSITION_TYPES}),
    }
    | {"processed_at": TIMESTAMP, **_HOUR_PARTITION_TYPES},
    required=_TICK_REQUIRED_COLUMNS,
)
LIVE_BAR_SCHEMA = build_schema(
    {"symbol": STRING, "bar_start": TIMESTAMP, **_PRICE_TYPES, "vwap": DOUBLE}
    | {
        "tick_count": LONG,
        "volume": LONG,
        "traded_value": DOUBLE,
        **_HOUR_PARTITION_TYPES,
    }
)
REJECTED_TICK_SCHEMA = build_schema(
    {
        **_RAW_TICK_TYPES,
        "event_timestamp": TIMESTAMP,
        "reason": STRING,
        "landed_date": DATE,
    },
    required=("reason",),
)

# Data quality and audit

CHECK_RESULT_SCHEMA = build_schema(
    {
        "check_name": STRING,
        "table_name": STRING,
        "status": STRING,
        "rows_affected": LONG,
        "total_rows": LONG,
        "details": STRING,
        "run_timestamp": TIMESTAMP,
    },
    required=("check_name", "table_name", "status", "run_timestamp"),
)
RECONCILIATION_RESULT_SCHEMA = build_schema(
    {
        "dataset": STRING,
        "bronze_count": LONG,
        "silver_count": LONG,
        "gold_count": LONG,
        "silver_checksum": DOUBLE,
        "gold_checksum": DOUBLE,
        "status": STRING,
        "issues": STRING,
        "run_timestamp": TIMESTAMP,
    },
    required=("dataset", "status", "run_timestamp"),
)
PULL_OUTCOME_SCHEMA = build_schema(
    {
        "symbol": STRING,
        "records": LONG,
        "outcome": STRING,
        "is_sparse": BOOLEAN,
        "run_timestamp": TIMESTAMP,
    }
)

# Inputs

_PULL_TYPES = {
    "pull_id": LONG,
    "ticker": STRING,
    "pulled_at": TIMESTAMP,
    "error_text": STRING,
}

WATCHLIST_SCHEMA = build_schema({"symbol": STRING, "exchange": STRING})
PRICE_PULL_SCHEMA = build_schema({**_PULL_TYPES, "body": STRING})
PROFILE_PULL_SCHEMA = build_schema({**_PULL_TYPES, "info": STRING})

# Schemas of the Parquet datasets read by the built-in queries.
DATASET_SCHEMAS = {
    "watchlist": WATCHLIST_SCHEMA,
    "vendor_history": PRICE_PULL_SCHEMA,
    "vendor_profiles": PROFILE_PULL_SCHEMA,
    "tick_messages": MESSAGE_SCHEMA,
    "bronze_ticks": RAW_TICK_SCHEMA,
    "bronze_ohlcv": RAW_BAR_SCHEMA,
    "bronze_files": TEXT_FILE_SCHEMA,
    "bronze_company": RAW_PROFILE_SCHEMA,
    "ohlcv_history": TYPED_BAR_SCHEMA,
    "company_dim": COMPANY_VERSION_SCHEMA,
    "dq_history": CHECK_RESULT_SCHEMA,
    "bronze_tick_files": BINARY_FILE_SCHEMA,
}
