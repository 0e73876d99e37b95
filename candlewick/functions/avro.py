"""Encode and decode the tick wire format: one Avro binary datum per message, without a header.

Spark's Avro functions ship as a separate package, and they can neither distinguish a truncated tick
from a truncated optional suffix nor detect invalid UTF-8. These two Arrow UDFs are vectorized: they
process one field at a time across a batch of messages, so no Python code runs per row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from candlewick.schemas import BINARY, DOUBLE, BOOLEAN, LONG, build_schema

# Fields in wire order. Strings are kept as raw bytes, and the trade condition is its enum index.
WIRE_FIELDS = {
    "symbol": BINARY,
    "event_timestamp": LONG,
    "price": DOUBLE,
    "bid": DOUBLE,
    "ask": DOUBLE,
    "volume": LONG,
    "exchange": BINARY,
    "trade_condition": LONG,
}

_DECODED_SCHEMA = build_schema(
    {**WIRE_FIELDS, "is_complete": BOOLEAN, "source_tag": BINARY}
)
_VARINT_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)


def decode_tick(datum: Column) -> Column:
    """Decode a datum into a struct of wire fields, ``is_complete`` and an optional ``source_tag``.

    Field values are undefined unless ``is_complete`` is true.
    """
    # Mark the UDF non-deterministic so that filters do not evaluate it a second time.
    return arrow_udf(_decode, _DECODED_SCHEMA).asNondeterministic()(datum)


def encode_tick(fields: Column) -> Column:
    """Encode a struct of wire fields as an Avro datum. All fields must be non-null."""
    return arrow_udf(_encode, BINARY)(fields)


class _BatchReader:
    """Reader with one offset per datum. ``sound`` turns false for truncated or malformed datums."""

    def __init__(self, datums: pa.Array):
        datums = datums.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = datums.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(datums) + 1, 8 * datums.offset
        )
        self.content = np.concatenate(
            [np.frombuffer(data_buffer, np.uint8), np.zeros(8, np.uint8)]
        )
        self.position = offsets[:-1]
        self.end = offsets[1:]
        self.sound = np.ones(len(datums), bool)

    def advance(self, lengths: np.ndarray | int) -> np.ndarray:
        start = self.position
        self.sound = self.sound & (lengths >= 0) & (lengths <= self.end - start)
        self.position = start + np.where(self.sound, lengths, 0)
        return start

    def read_long(self) -> np.ndarray:
        zigzag = np.zeros(len(self.sound), np.uint64)
        has_more = self.sound
        for shift in _VARINT_SHIFTS:
            byte = self.content[self.advance(has_more.astype(np.int64))]
            byte = np.where(has_more & self.sound, byte, 0)
            if shift == _VARINT_SHIFTS[-1]:
                self.sound = self.sound & (byte <= 1)
            zigzag |= (byte & 0x7F).astype(np.uint64) << shift
            has_more = byte >= 0x80
            if not has_more.any():
                break
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def read_double(self) -> np.ndarray:
        return self.content[self.advance(8)[:, None] + np.arange(8)].view("<f8").ravel()

    def read_bytes(self) -> pa.Array:
        start = self.advance(self.read_long())
        return _slice_byte_ranges(self.content, start, self.position)


def _decode(datums: pa.Array) -> pa.Array:
    reader = _BatchReader(datums)
    decoders = {
        BINARY: reader.read_bytes,
        LONG: reader.read_long,
        DOUBLE: reader.read_double,
    }
    fields = [decoders[data_type]() for data_type in WIRE_FIELDS.values()]
    is_complete = reader.sound
    has_tag = reader.read_long() == 1
    tag = reader.read_bytes()
    source_tag = pc.if_else(has_tag & reader.sound, tag, None)
    return pa.StructArray.from_arrays(
        [*fields, is_complete, source_tag], _DECODED_SCHEMA.names
    )


def _encode(ticks: pa.Array) -> pa.Array:
    encoders = {BINARY: _write_bytes, LONG: _write_long, DOUBLE: _write_double}
    encoded_fields = [
        encoders[data_type](ticks.field(name))
        for name, data_type in WIRE_FIELDS.items()
    ]
    return pc.binary_join_element_wise(*encoded_fields, b"")


def _write_long(values: pa.Array) -> pa.Array:
    signed = values.to_numpy().astype(np.int64)
    shifted = ((signed << 1) ^ (signed >> 63)).view(np.uint64)[
        :, None
    ] >> _VARINT_SHIFTS
    has_more = shifted > 0x7F
    varint_bytes = shifted.astype(np.uint8) | (has_more.astype(np.uint8) << 7)
    start = np.arange(len(signed)) * len(_VARINT_SHIFTS)
    return _slice_byte_ranges(
        varint_bytes.ravel(), start, start + has_more.sum(axis=1) + 1
    )


def _write_double(values: pa.Array) -> pa.Array:
    doubles = values.to_numpy()
    nan_normalized = np.where(np.isnan(doubles), np.nan, doubles).astype("<f8")
    start = np.arange(len(doubles)) * 8
    return _slice_byte_ranges(nan_normalized.view(np.uint8), start, start + 8)


def _write_bytes(values: pa.Array) -> pa.Array:
    length_prefixes = _write_long(pc.binary_length(values))
    return pc.binary_join_element_wise(length_prefixes, values.cast(pa.binary()), b"")


def _slice_byte_ranges(
    content: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.Array:
    """Extract ascending, disjoint byte ranges by interleaving offsets and skipping the gaps."""
    offsets = np.append(np.column_stack([start, stop]), len(content))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    slices = pa.Array.from_buffers(pa.large_binary(), 2 * len(start), buffers)
    return slices.take(np.arange(0, len(slices), 2)).cast(pa.binary())
