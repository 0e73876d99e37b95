"""Tests for Avro container decoding. All containers, including corrupt ones, are synthetic."""

import struct

import pyarrow as pa

from candlewick import schemas
from candlewick.functions.avro_files import decode_container_ticks
from candlewick.operators.ticks import with_event_time
from candlewick.schemas import TICK_FIELDS
from candlewick.sources import layouts
from tests.builders import (
    AVRO_FIELDS,
    make_avro_container,
    encode_avro_long,
    avro_text,
    encode_avro_tick,
    make_df,
    tick,
)

TICK = {name: tick(0)[name] for name in TICK_FIELDS}
ENCODED_TICK = encode_avro_tick(TICK)


def decode_containers(spark, *bodies) -> list:
    files_df = spark.createDataFrame(pa.table({"body": pa.array(bodies, pa.binary())}))
    return (
        files_df.select(decode_container_ticks(files_df.body)).toArrow()[0].to_pylist()
    )


def test_resolves_fields_and_enum_symbols_by_name_across_writer_schemas(spark):
    legacy_fields = {
        name: avro_type
        for name, avro_type in AVRO_FIELDS.items()
        if name != "trade_condition"
    }
    condition_enum = {
        "type": "enum",
        "name": "x.Other",
        "symbols": ["PRE_MARKET", "REGULAR"],
    }
    extra_fields = {
        "tag": ["null", "string"],
        "earlier": {"type": "array", "items": "x.Other"},
    }
    evolved_record = (
        encode_avro_long(0)
        + ENCODED_TICK[:-1]
        + encode_avro_long(1)
        + avro_text("tag")
        + b"\x04\x00\x02\x00"
    )
    repriced_tick = TICK | {"price": 7.0}
    bodies = [
        make_avro_container(
            [[ENCODED_TICK, encode_avro_tick(repriced_tick)], [], [ENCODED_TICK]],
            codec="deflate",
        ),
        make_avro_container([[ENCODED_TICK[:-1]]], legacy_fields | {"volume": "int"}),
        make_avro_container(
            [[evolved_record]],
            {"trade_condition": condition_enum} | legacy_fields | extra_fields,
        ),
        make_avro_container([]),
    ]
    pre_market_tick = TICK | {"trade_condition": "PRE_MARKET"}
    assert decode_containers(spark, *bodies) == [
        [TICK, repriced_tick, TICK],
        [TICK],
        [pre_market_tick],
        [],
    ]


def test_decodes_files_written_by_spark(spark, tmp_path):
    ticks_df = with_event_time(
        make_df(spark, schemas.RAW_TICK_SCHEMA, [tick(0), tick(1, bid=None)])
    )
    writer = (
        ticks_df.select(*TICK_FIELDS).coalesce(1).write.format(layouts.AVRO_FILE_FORMAT)
    )
    writer.save(f"{tmp_path}/files", compression="deflate")
    body = next(tmp_path.rglob("*.avro")).read_bytes()
    assert decode_containers(spark, body) == [[TICK, TICK | {"bid": None}]]


def test_any_corruption_returns_null_for_whole_file(spark):
    valid_container = make_avro_container([[ENCODED_TICK], [ENCODED_TICK]])
    block_boundaries = [
        len(make_avro_container(blocks)) for blocks in ([], [[ENCODED_TICK]])
    ]
    corrupt_records = [
        ENCODED_TICK[:-1] + encode_avro_long(4),
        ENCODED_TICK[:-1] + encode_avro_long(-1),
        ENCODED_TICK[:-1] + b"\x80" * 10 + b"\0",
        ENCODED_TICK + b"\0",
        encode_avro_tick(TICK | {"symbol": b"\xff"}),
        encode_avro_tick(TICK | {"event_timestamp": 2**62}),
    ]
    bodies = [
        None,
        b"not a container",
        valid_container[:-1] + b"?",
        *[
            valid_container[:length]
            for length in range(len(valid_container))
            if length not in block_boundaries
        ],
        *[
            make_avro_container([[ENCODED_TICK], [record]])
            for record in corrupt_records
        ],
        make_avro_container([[struct.pack("<d", 1)]], {"price": "double"}),
        make_avro_container([[ENCODED_TICK]], AVRO_FIELDS | {"symbol": "bytes"}),
        make_avro_container([[ENCODED_TICK]], codec="unknown"),
    ]
    assert decode_containers(spark, *bodies) == [None] * len(bodies)
