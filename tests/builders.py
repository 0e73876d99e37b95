"""Test data builders. Rows are dictionaries, and omitted columns are null."""

import hashlib
import json
import struct
import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.operators.dimension import TRACKED_ATTRIBUTES

NAN = float("nan")
INF = float("inf")

FIRST_DAY = date(2024, 1, 1)
MARKET_OPEN = datetime(2025, 1, 27, 14, 30, tzinfo=UTC)
MARKET_OPEN_MS = int(MARKET_OPEN.timestamp()) * 1000

AVRO_FIELDS = {
    "symbol": "string",
    "event_timestamp": {"type": "long", "logicalType": "timestamp-millis"},
    **dict.fromkeys(("price", "bid", "ask"), "double"),
    "volume": "long",
    "exchange": "string",
    "trade_condition": {
        "type": "enum",
        "name": "Kind",
        "symbols": schemas.TRADE_CONDITIONS,
    },
}


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_datasets(folder: Path, **rows_by_dataset: list[dict]) -> str:
    """Write every input dataset to ``folder`` as Parquet. Omitted datasets are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_dataset.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_raw_bar(**changes) -> dict:
    prices = {"open": "10", "high": "12", "low": "9", "close": "11", "volume": "100"}
    key = {"symbol": "A", "date": "2024-01-02", "ingested_at": "2024-01-03T00:00:00"}
    return key | prices | changes


def make_bar(symbol: str, number: int, close: float, **changes) -> dict:
    prices = dict.fromkeys(schemas.PRICE_COLUMNS, close)
    return (
        {"symbol": symbol, "trade_date": day(number), "volume": 100} | prices | changes
    )


def make_bar_series(closes: Mapping[str, Sequence[float | None]]) -> list[dict]:
    """Build consecutive daily bars from each symbol's closing prices. None skips that day."""
    return [
        make_bar(symbol, day_offset, float(close))
        for symbol, series in closes.items()
        for day_offset, close in enumerate(series)
        if close is not None
    ]


def make_bars_df(
    spark: SparkSession, closes: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    return make_df(spark, schemas.TYPED_BAR_SCHEMA, make_bar_series(closes))


def tick(arrival_id: int, millis: int = 0, price: float = 100.0, **changes) -> dict:
    """Build a Bronze tick with an event time ``millis`` milliseconds after market open."""
    return {
        "arrival_id": arrival_id,
        "symbol": "A",
        "event_timestamp": MARKET_OPEN_MS + millis,
        "price": price,
        "bid": 99.0,
        "ask": 101.0,
        "volume": 10,
        "exchange": "X",
        "trade_condition": "REGULAR",
        "landed_at": MARKET_OPEN + timedelta(milliseconds=millis + 5),
    } | changes


def make_profile(symbol: str, number: int, **attributes) -> dict:
    """Build a Bronze profile that was ingested on its snapshot date."""
    time_fields = {
        "snapshot_date": str(day(number)),
        "ingested_at": f"{day(number)}T06:00:00",
    }
    return {"symbol": symbol} | time_fields | attributes


def make_company_version(
    symbol: str, start_day: int, end_day: int | None = None, **changes
) -> dict:
    """Build a company dimension row that is valid unless ``changes`` make it otherwise."""
    hash_input = "|".join(changes.get(name) or "" for name in TRACKED_ATTRIBUTES)
    return {
        "symbol": symbol,
        "effective_from": day(start_day),
        "effective_to": None if end_day is None else day(end_day),
        "is_current": end_day is None,
        "record_hash": hashlib.md5(hash_input.encode()).hexdigest(),
    } | changes


def make_pull(pull_id: int, ticker: str, **changes) -> dict:
    return {
        "pull_id": pull_id,
        "ticker": ticker,
        "pulled_at": utc_datetime(2024, 1, 10, 6),
    } | changes


def make_message(offset: int, value: bytes | None, **changes) -> dict:
    metadata = {"topic_partition": 0, "msg_offset": offset, "broker_time": MARKET_OPEN}
    return metadata | {"msg_key": b"A", "msg_value": value} | changes


def encode_avro_long(number: int) -> bytes:
    remaining = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def avro_text(text: str | bytes) -> bytes:
    content = text.encode() if isinstance(text, str) else text
    return encode_avro_long(len(content)) + content


def encode_avro_tick(row: dict) -> bytes:
    """Encode a tick as Avro binary. This is a reference implementation for the batch encoder."""
    return b"".join(
        [
            avro_text(row["symbol"]),
            encode_avro_long(row["event_timestamp"]),
            struct.pack("<3d", row["price"], row["bid"], row["ask"]),
            encode_avro_long(row["volume"]),
            avro_text(row["exchange"]),
            encode_avro_long(schemas.TRADE_CONDITIONS.index(row["trade_condition"])),
        ]
    )


def make_avro_container(
    blocks: list[list[bytes]], fields: dict = AVRO_FIELDS, codec="null"
) -> bytes:
    """Build an Avro container file from the given blocks of encoded records."""
    schema_fields = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    schema, sync_marker = (
        json.dumps({"type": "record", "name": "Any", "fields": schema_fields}),
        b"#" * 16,
    )
    header = map(avro_text, ["avro.schema", schema, "avro.codec", codec])
    parts = [b"Obj\x01", encode_avro_long(2), *header, encode_avro_long(0), sync_marker]
    for records in blocks:
        content = b"".join(records)
        content = zlib.compress(content, wbits=-15) if codec == "deflate" else content
        parts += [encode_avro_long(len(records)), avro_text(content), sync_marker]
    return b"".join(parts)
