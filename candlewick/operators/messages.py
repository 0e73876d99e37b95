"""Serialization and deserialization of messages on the tick topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    crc32,
    get,
    least,
    length,
    lit,
    struct,
    timestamp_millis,
    try_validate_utf8,
    when,
)

from candlewick.functions.avro import WIRE_FIELDS, decode_tick, encode_tick
from candlewick.operators.lookups import Lookup
from candlewick.operators.ticks import UNKNOWN_EXCHANGE
from candlewick.schemas import TIME_RANGE_MS, TRADE_CONDITIONS


def fill_defaults(raw_ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Fill null exchanges from the watchlist, then default any null exchange or trade condition."""
    exchange_lookup = Lookup(watchlist, col("symbol"), col("exchange"))
    enriched_df = exchange_lookup.attach(
        raw_ticks, "home", col("symbol"), spread=col("arrival_id")
    )
    filled_df = enriched_df.withColumn("exchange", coalesce("exchange", "home")).drop(
        "home"
    )
    return filled_df.fillna(
        {"exchange": UNKNOWN_EXCHANGE, "trade_condition": TRADE_CONDITIONS[0]}
    )


def fits_wire_format() -> Column:
    """Check that every wire field is non-null and the trade condition is supported."""
    has_all_fields = least(*[col(name).isNotNull() for name in WIRE_FIELDS])
    return has_all_fields & col("trade_condition").isin(*TRADE_CONDITIONS)


def encode_messages(raw_ticks: DataFrame) -> DataFrame:
    """Add the serialized ``msg_key`` and ``msg_value``. Ticks must satisfy ``fits_wire_format``."""
    enum_index = array_position(_trade_conditions_array(), col("trade_condition")) - 1
    values = {name: col(name) for name in WIRE_FIELDS} | {"trade_condition": enum_index}
    record = struct(
        *[values[name].cast(dtype).alias(name) for name, dtype in WIRE_FIELDS.items()]
    )
    key = col("symbol").cast("binary")
    return raw_ticks.withColumns({"msg_key": key, "msg_value": encode_tick(record)})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages, adding a ``status`` of OK, EMPTY or CORRUPT and, if OK, the tick fields.

    ``event_timestamp`` stays in epoch milliseconds. Supports batch and streaming DataFrames.
    """
    record = col("wire")
    is_ok = col("status") == "OK"

    def decode_utf8(name: str) -> Column:
        return try_validate_utf8(record[name].cast("string"))

    is_valid = (
        record["is_complete"]
        & decode_utf8("symbol").isNotNull()
        & decode_utf8("exchange").isNotNull()
        & record["event_timestamp"].between(*TIME_RANGE_MS)
        & record["trade_condition"].between(0, len(TRADE_CONDITIONS) - 1)
    )
    status = (
        when(is_valid, "OK").when(length("msg_value") > 0, "CORRUPT").otherwise("EMPTY")
    )
    fields = {name: record[name] for name in WIRE_FIELDS} | {
        "symbol": decode_utf8("symbol"),
        "exchange": decode_utf8("exchange"),
        "trade_condition": get(
            _trade_conditions_array(), record["trade_condition"].try_cast("int")
        ),
        "source_tag": decode_utf8("source_tag"),
        "key_matches": col("msg_key").eqNullSafe(record["symbol"]),
    }
    return (
        messages.withColumn("wire", decode_tick(col("msg_value")))
        .withColumn("status", status)
        .withColumns({name: when(is_ok, value) for name, value in fields.items()})
        .drop("wire")
    )


def compute_hourly_checksums(ticks: DataFrame) -> DataFrame:
    """Compute the tick count, event time range and sum of CRC-32s per symbol and event hour."""
    event_time = timestamp_millis("event_timestamp")
    return (
        encode_messages(ticks)
        .groupBy("symbol", "event_date", "event_hour")
        .agg(
            count("*").alias("tick_count"),
            F.min(event_time).alias("first_event"),
            F.max(event_time).alias("last_event"),
            F.sum(crc32("msg_value")).alias("checksum"),
        )
    )


def _trade_conditions_array() -> Column:
    return lit(list(TRADE_CONDITIONS))
