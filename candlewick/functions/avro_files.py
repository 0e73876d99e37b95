"""Decode ticks from Avro object container files stored in a binary column.

Spark's Avro source reads files rather than column values, and on a corrupt file it either fails or
returns a partial result. Here decoding is all-or-nothing per file and uses the embedded schema.
"""

import json
import struct
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from candlewick.schemas import (
    AVRO_TICK_SCHEMA,
    DOUBLE,
    LONG,
    STRING,
    TIME_RANGE_MS,
    TRADE_CONDITIONS,
)

_MAGIC = b"Obj\x01"
_SYNC_BYTES = 16
_CODECS = {
    b"null": bytes,
    b"deflate": lambda block: zlib.decompress(block, -zlib.MAX_WBITS),
}
_DEFAULTS = {"trade_condition": TRADE_CONDITIONS[0]}
_PYTHON_TYPES = {STRING: (str,), LONG: (int,), DOUBLE: (float, int)}
_TICK_ARRAY_TYPE = ArrayType(AVRO_TICK_SCHEMA.toNullable())
_DECODE_ERRORS = (ValueError, LookupError, TypeError, RecursionError, zlib.error)

_AVRO_TYPES = {
    "event_timestamp": {"type": "long", "logicalType": "timestamp-millis"},
    "trade_condition": {
        "type": "enum",
        "name": "TradeCondition",
        "symbols": TRADE_CONDITIONS,
    },
}

# Writer schema embedded in output container files.
TICK_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Tick",
        "fields": [
            {
                "name": field.name,
                "type": _AVRO_TYPES.get(field.name, field.dataType.typeName()),
            }
            | ({"default": _DEFAULTS[field.name]} if field.name in _DEFAULTS else {})
            for field in AVRO_TICK_SCHEMA
        ],
    }
)


def decode_container_ticks(content: Column) -> Column:
    """Return a container's ticks in file order, or null if any part of it fails to decode.

    Fields and trade conditions are resolved by name. Unknown fields are ignored.
    """

    def decode_batch(files: pa.Array) -> pa.Array:
        arrow_type = to_arrow_type(_TICK_ARRAY_TYPE)
        return pa.concat_arrays(
            [pa.array([_try_decode_ticks(file.as_py())], arrow_type) for file in files]
        )

    # Mark the UDF non-deterministic so that downstream operators do not evaluate it a second time.
    return arrow_udf(decode_batch, _TICK_ARRAY_TYPE).asNondeterministic()(content)


class _ByteReader:
    """Sequential byte reader that raises on truncated input."""

    def __init__(self, content: bytes):
        self._content, self._position = content, 0

    def has_more(self) -> bool:
        return self._position < len(self._content)

    def take(self, num_bytes: int) -> bytes:
        start, self._position = self._position, self._position + num_bytes
        if not start <= self._position <= len(self._content):
            raise ValueError("cut short")
        return self._content[start : self._position]

    def long(self) -> int:
        zigzag = 0
        for shift in range(0, 64, 7):
            byte = self._content[self._position]
            self._position += 1
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80 and zigzag < 2**64:
                return zigzag >> 1 ^ -(zigzag & 1)
        raise ValueError("overlong integer")

    def sized(self) -> bytes:
        return self.take(self.long())

    def items(self, read_item: Callable) -> Iterator:
        while count := self.long():
            if count < 0:
                self.long()
            if abs(count) > len(self._content):
                raise ValueError("more items than bytes")
            yield from (read_item(self) for _ in range(abs(count)))


_PRIMITIVE_READERS: dict[str, Callable[[_ByteReader], object]] = {
    "null": lambda _: None,
    "boolean": lambda data: data.take(1) != b"\0",
    "int": _ByteReader.long,
    "long": _ByteReader.long,
    "float": lambda data: struct.unpack("<f", data.take(4))[0],
    "double": lambda data: struct.unpack("<d", data.take(8))[0],
    "bytes": _ByteReader.sized,
    "string": lambda data: data.sized().decode(),
}


def _build_reader(
    schema: object, named_readers: dict[str, Callable]
) -> Callable[[_ByteReader], object]:
    """Build a reader for one value of an Avro type, adding named types to ``named_readers``."""
    match schema:
        case str(name):
            return _PRIMITIVE_READERS.get(name) or (
                lambda data: named_readers[name.rpartition(".")[2]](data)
            )
        case list(branches):
            branch_readers = dict(
                enumerate(_build_reader(branch, named_readers) for branch in branches)
            )
            return lambda data: branch_readers[data.long()](data)
        case {"type": "record" | "enum" | "fixed", "name": str(name), **rest}:
            reader = _build_reader({**rest, "type": schema["type"]}, named_readers)
            return named_readers.setdefault(name.rpartition(".")[2], reader)
        case {"type": "record", "fields": fields}:
            field_readers = [
                (field["name"], _build_reader(field["type"], named_readers))
                for field in fields
            ]
            return lambda data: {
                name: read_field(data) for name, read_field in field_readers
            }
        case {"type": "enum", "symbols": symbols}:
            symbols_by_index = dict(enumerate(symbols))
            return lambda data: symbols_by_index[data.long()]
        case {"type": "fixed", "size": size}:
            return lambda data: data.take(size)
        case {"type": "array", "items": item_schema}:
            read_item = _build_reader(item_schema, named_readers)
            return lambda data: list(data.items(read_item))
        case {"type": "map", "values": value_schema}:
            read_value = _build_reader(value_schema, named_readers)
            return lambda data: dict(
                data.items(lambda entry: (entry.sized(), read_value(entry)))
            )
        case {"type": "long", "logicalType": "timestamp-micros"}:
            return lambda data: data.long() // 1000
    return _build_reader(schema["type"], named_readers)


def _try_decode_ticks(content: bytes | None) -> list[tuple] | None:
    try:
        return [
            _to_tick_tuple(_DEFAULTS | record)
            for record in _read_records(_ByteReader(content or b""))
        ]
    except _DECODE_ERRORS:
        return None


def _read_records(file: _ByteReader) -> Iterator[dict]:
    if file.take(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a container")
    header = _build_reader({"type": "map", "values": "bytes"}, {})(file)
    sync_marker = file.take(_SYNC_BYTES)
    schema = json.loads(header[b"avro.schema"])
    decompress = _CODECS[header.get(b"avro.codec", b"null")]
    if not {*_DEFAULTS, *(field["name"] for field in schema["fields"])} >= set(
        AVRO_TICK_SCHEMA.names
    ):
        raise ValueError("not a container of ticks")
    read_record = _build_reader(schema, {})
    while file.has_more():
        record_count, block = file.long(), _ByteReader(decompress(file.sized()))
        yield from (read_record(block) for _ in range(record_count))
        if (
            record_count < 0
            or block.has_more()
            or file.take(_SYNC_BYTES) != sync_marker
        ):
            raise ValueError("a block does not end where it should")


_FIELD_TYPES = [
    (field.name, (*_PYTHON_TYPES[field.dataType], *[type(None)] * field.nullable))
    for field in AVRO_TICK_SCHEMA
]


def _to_tick_tuple(record: dict) -> tuple:
    if not all(
        type(record[name]) in allowed_types for name, allowed_types in _FIELD_TYPES
    ):
        raise TypeError("a field has the wrong type")
    min_time_ms, max_time_ms = TIME_RANGE_MS
    is_valid_condition = record["trade_condition"] in (*TRADE_CONDITIONS, None)
    if not (
        is_valid_condition and min_time_ms <= record["event_timestamp"] <= max_time_ms
    ):
        raise ValueError("impossible time or trade condition")
    return tuple(
        record[name] and allowed_types[0](record[name])
        for name, allowed_types in _FIELD_TYPES
    )
