from random import Random

from pyspark.sql.functions import col

from candlewick import schemas
from candlewick.operators import messages
from candlewick.operators.feed_health import summarize_partition_health
from candlewick.schemas import TICK_FIELDS, TRADE_CONDITIONS
from tests.builders import (
    INF,
    NAN,
    encode_avro_long,
    avro_text,
    encode_avro_tick,
    make_df,
    make_message,
    tick,
)
from tests.support import assert_rows_equal

ENCODED_TICK = encode_avro_tick(tick(0))


def generate_edge_case_ticks() -> list[dict]:
    rng = Random(1)
    return [
        tick(
            arrival_id,
            rng.randrange(-(10**13), 10**13),
            rng.choice([0.0, -1.5, 1e300, NAN, INF]),
            symbol=rng.choice(["", "A", "É/\U0001f4c8", "X" * 200]),
            volume=rng.choice([0, -1, 63, 64, 2**31, 2**63 - 1, -(2**63)]),
            trade_condition=rng.choice(TRADE_CONDITIONS),
        )
        for arrival_id in range(200)
    ]


def decode_payloads(spark, payloads):
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    return messages.decode_messages(make_df(spark, schemas.MESSAGE_SCHEMA, rows))


def test_encoding_matches_reference_encoder(spark):
    ticks = generate_edge_case_ticks()
    encoded_df = messages.encode_messages(
        make_df(spark, schemas.RAW_TICK_SCHEMA, ticks)
    )
    expected = [
        (row["arrival_id"], row["symbol"].encode(), encode_avro_tick(row))
        for row in ticks
    ]
    assert_rows_equal(encoded_df.select("arrival_id", "msg_key", "msg_value"), expected)


def test_encode_decode_round_trip(spark):
    ticks_df = make_df(spark, schemas.RAW_TICK_SCHEMA, generate_edge_case_ticks())
    encoded_df = messages.encode_messages(ticks_df).select(
        "arrival_id", "msg_key", "msg_value"
    )
    decoded_df = messages.decode_messages(encoded_df).filter(
        "status = 'OK' AND key_matches"
    )
    columns = ["arrival_id", *TICK_FIELDS]
    assert_rows_equal(decoded_df.select(columns), ticks_df.select(columns))


def test_truncated_payloads_are_marked_corrupt(spark):
    payloads = [
        None,
        *(ENCODED_TICK[:length] for length in range(len(ENCODED_TICK) + 1)),
    ]
    statuses = ["EMPTY", "EMPTY", *["CORRUPT"] * (len(ENCODED_TICK) - 1), "OK"]
    assert_rows_equal(
        decode_payloads(spark, payloads).select("msg_offset", "status"),
        enumerate(statuses),
    )


def test_malformed_payloads_decode_to_null_fields(spark):
    # These malformed payloads are synthetic test data.
    payloads = [
        encode_avro_long(-1) + ENCODED_TICK[2:],
        encode_avro_long(2**62) + ENCODED_TICK[2:],
        encode_avro_tick(tick(0, symbol=b"\xc3\x28")),
        encode_avro_tick(tick(0, exchange=b"\xed\xa0\x80")),
        encode_avro_tick(tick(0, event_timestamp=253_402_300_800_000)),
        ENCODED_TICK[:-1] + encode_avro_long(4),
        ENCODED_TICK[:-1] + encode_avro_long(-1),
        ENCODED_TICK[:-1] + b"\x80" * 10 + b"\x00",
    ]
    result = decode_payloads(spark, payloads).select(
        "status", "symbol", "price", "key_matches"
    )
    assert_rows_equal(result, [("CORRUPT", None, None, None)] * len(payloads))


def test_source_tag_does_not_affect_status(spark):
    tag_by_suffix = {
        b"": None,
        b"\x00": None,
        b"\x02" + avro_text("feed") + b"more": "feed",
        b"\x02" + avro_text("feed")[:-1]: None,
        b"\x02" + avro_text(b"\xff"): None,
        b"\x04" + avro_text("feed"): None,
    }
    result = decode_payloads(spark, [ENCODED_TICK + suffix for suffix in tag_by_suffix])
    tags_df = result.filter(col("status") == "OK").select("msg_offset", "source_tag")
    assert_rows_equal(tags_df, enumerate(tag_by_suffix.values()))


def test_defaults_are_filled_before_validation(spark):
    watchlist_df = make_df(
        spark, schemas.WATCHLIST_SCHEMA, [{"symbol": "A", "exchange": "HOME"}]
    )
    rows = [
        tick(1, exchange=None, trade_condition=None),
        tick(2, exchange=None, symbol="a"),
        tick(3, bid=None),
        tick(4, trade_condition="regular"),
    ]
    filled_df = messages.fill_defaults(
        make_df(spark, schemas.RAW_TICK_SCHEMA, rows), watchlist_df
    )
    assert_rows_equal(
        filled_df.select(
            "arrival_id", "exchange", "trade_condition", messages.fits_wire_format()
        ),
        [
            (1, "HOME", "REGULAR", True),
            (2, "UNKNOWN", "REGULAR", True),
            (3, "X", "REGULAR", False),
            (4, "X", "regular", False),
        ],
    )


def test_partition_health_counts_each_error_type(spark):
    rows = [
        make_message(10, encode_avro_tick(tick(0, -2500))),
        make_message(11, ENCODED_TICK, msg_key=None),
        make_message(15, b""),
        make_message(0, None, topic_partition=1),
    ]
    health_df = summarize_partition_health(
        messages.decode_messages(make_df(spark, schemas.MESSAGE_SCHEMA, rows))
    )
    assert_rows_equal(
        health_df, [(0, 3, 10, 15, 3, 1, 1, 2500), (1, 1, 0, 0, 0, 1, 0, None)]
    )
