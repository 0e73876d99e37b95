"""Tick feed tests from the topic to Gold. The truncated messages are synthetic test data."""

import json
import shutil
import time
import zlib
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from candlewick.jobs import ticks
from candlewick.lake import Lake
from candlewick.operators.messages import compute_hourly_checksums
from candlewick.schemas import MESSAGE_SCHEMA, TICK_FIELDS, TRADE_CONDITIONS
from candlewick.sources import layouts
from candlewick.sources.readers import read_binary_files, read_landing, read_raw_ticks
from candlewick.sources.table import Table
from candlewick.sources.topics import FolderTopic
from candlewick.streaming import aggregates, feeds, landing, tick_feed
from candlewick.streaming.runner import StreamRun, await_termination
from tests.builders import (
    NAN,
    MARKET_OPEN,
    make_arrow_table,
    encode_avro_tick,
    make_message,
    tick,
)
from tests.support import assert_rows_equal, stopped_at_first_publish


def send(spark, base_dir, *messages):
    """Append messages to the topic under ``base_dir`` and return it as a streaming DataFrame."""
    topic_dir = base_dir / "topic"
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(MESSAGE_SCHEMA, messages),
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet",
    )
    return FolderTopic(str(topic_dir)).stream(spark)


def make_trade_message(
    partition: int, offset: int, delay_seconds: int, price: float
) -> dict:
    """Build a message for a trade at market open that reaches the broker ``delay_seconds`` later."""
    broker_metadata = {
        "topic_partition": partition,
        "broker_time": MARKET_OPEN + timedelta(seconds=delay_seconds),
    }
    return make_message(offset, encode_avro_tick(tick(0, 0, price)), **broker_metadata)


def ingest_to_bronze(spark, base_dir, *messages, avro=False) -> str:
    stream_df = send(spark, base_dir, *messages)
    run = StreamRun(f"{base_dir}/progress")
    await_termination(
        *landing.land_ticks(
            stream_df, run, f"{base_dir}/bronze", f"{base_dir}/dead", avro
        )
    )
    return f"{base_dir}/bronze"


@pytest.mark.parametrize("avro", [False, True], ids=["parquet", "avro"])
def test_ingestion_is_exactly_once_after_restart(spark, tmp_path, avro):
    ticks_by_offset = {
        offset: tick(0, offset % 4 * 1_200_000, NAN, symbol="AB"[offset % 3 == 0])
        for offset in range(20)
        if offset % 5
    }
    messages = [
        make_message(
            n, encode_avro_tick(ticks_by_offset[n]) if n in ticks_by_offset else b"\x02"
        )
        for n in range(20)
    ]
    ingest_to_bronze(spark, tmp_path, *messages[:10], avro=avro)
    # Simulate a crash: leave an orphaned part file and an uncommitted batch in the checkpoint.
    part_file = next((tmp_path / "bronze").rglob("part-*"))
    shutil.copy(part_file, part_file.with_stem("part-unfinished"))
    for commit_file in (tmp_path / "progress").glob("*/commits/*"):
        commit_file.unlink()
    bronze_path = ingest_to_bronze(spark, tmp_path, *messages[10:], avro=avro)

    expected = [
        (*map(row.get, TICK_FIELDS), MARKET_OPEN.date(), 14 + offset % 4 // 2)
        for offset, row in ticks_by_offset.items()
    ]
    bronze_df = read_landing(spark, bronze_path, avro=avro)
    assert_rows_equal(
        bronze_df.select(*TICK_FIELDS, *layouts.HOUR_PARTITION_COLUMNS), expected
    )
    assert read_landing(spark, bronze_path, "B", avro).count() == 5
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/dead").select("msg_offset"), zip([0, 5, 10, 15])
    )

    output_path = f"{tmp_path}/copy"
    if avro:
        import_result = ticks.import_containers(
            read_binary_files(spark, bronze_path), output_path, f"{output_path}-bad"
        )
        assert (import_result.records, import_result.corrupt_files) == (
            len(ticks_by_offset),
            0,
        )
    else:
        feed = feeds.follow_ticks(spark, bronze_path)
        await_termination(
            aggregates.monitor_feed(
                feed, StreamRun(f"{output_path}-progress"), output_path
            )
        )
        assert Table(
            spark, output_path, aggregates.FEED_QUALITY_LAYOUT
        ).read().first().row_count == len(ticks_by_offset)


def test_avro_files_embed_tick_schema_and_hourly_checksum_sums_crcs(spark, tmp_path):
    payload = encode_avro_tick(tick(0, 7, trade_condition="PRE_MARKET"))
    bronze_path = ingest_to_bronze(
        spark,
        tmp_path,
        make_message(0, payload),
        make_message(1, payload + b"\0"),
        avro=True,
    )
    checksums_df = compute_hourly_checksums(read_landing(spark, bronze_path, avro=True))
    assert_rows_equal(
        checksums_df.select("tick_count", "checksum"), [(2, 2 * zlib.crc32(payload))]
    )

    content = next(tmp_path.rglob("*.avro")).read_bytes().decode("latin-1")
    schema, _ = json.JSONDecoder().raw_decode(content, content.index('{"type"'))
    fields = {field.pop("name"): field for field in schema["fields"]}
    assert tuple(fields) == TICK_FIELDS
    assert fields["event_timestamp"]["type"]["logicalType"] == "timestamp-millis"
    assert fields["trade_condition"]["type"]["symbols"] == list(TRADE_CONDITIONS)
    assert fields["trade_condition"]["default"] == "REGULAR"


def test_arrival_time_and_order_come_from_broker_metadata(spark, tmp_path):
    trades = [
        make_trade_message(0, 1, 9, 4.0),
        make_trade_message(1, 70, 1, 1.0),
        make_trade_message(1, 71, 1, 2.0),
        make_trade_message(2, 5, 1, 3.0),
    ]
    raw_ticks = (
        read_raw_ticks(spark, ingest_to_bronze(spark, tmp_path, *trades))
        .toArrow()
        .sort_by("arrival_id")
    )
    assert raw_ticks["price"].to_pylist() == [1.0, 2.0, 3.0, 4.0]
    assert [
        (landed_at - MARKET_OPEN).seconds
        for landed_at in raw_ticks["landed_at"].to_pylist()
    ] == [1, 1, 1, 9]


def test_feed_recovers_from_failures_and_handles_lagging_partition(spark, tmp_path):
    lake_root = f"{tmp_path}/lake"
    initial_messages = [
        make_trade_message(0, 0, 2, 20.0),
        make_trade_message(0, 1, 3, 30.0),
        make_trade_message(0, 2, 4, 10.0),
        make_message(3, b"\x02"),
    ]
    tick_feed.run_feed(send(spark, tmp_path, *initial_messages), lake_root)

    # A lagging partition delivers an earlier duplicate of the closing trade, making it the open.
    lagging_messages = [
        make_trade_message(1, 0, 1, 10.0),
        make_trade_message(1, 1, 2, 25.0),
        make_trade_message(1, 2, 3, NAN),
    ]
    stream_df = send(
        spark, tmp_path, *lagging_messages, make_trade_message(1, 3, 3601, 9.0)
    )
    for after_publish in (False, True):
        with stopped_at_first_publish(after=after_publish):
            tick_feed.run_feed(stream_df, lake_root)
    outcome_counts = tick_feed.run_feed(stream_df, lake_root)

    assert outcome_counts == tick_feed.MessageOutcomeCounts(
        1, bad_price=1, late=1, copies=1, silver_ticks=4
    )
    bars_df = Lake(spark, lake_root).tables()["gold_minute_bars"].read()
    assert_rows_equal(bars_df.select("open", "close", "tick_count"), [(10.0, 30.0, 4)])


def test_stages_run_concurrently_with_trigger_interval(spark, tmp_path):
    stream_df = send(
        spark,
        tmp_path,
        make_trade_message(0, 0, 2, 20.0),
        make_trade_message(1, 0, 1, 30.0),
    )
    bars_table = Lake(spark, f"{tmp_path}/lake").tables()["gold_minute_bars"]
    deadline = time.time() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            tick_feed.run_feed, stream_df, f"{tmp_path}/lake", "1 second"
        )
        while (
            not future.done()
            and bars_table.read_partitions().isEmpty()
            and time.time() < deadline
        ):
            time.sleep(0.5)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert future.result().silver_ticks == 2
    assert_rows_equal(bars_table.read().select("open", "close"), [(30.0, 20.0)])
