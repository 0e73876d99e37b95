"""Test that streaming jobs deduplicate ticks without unnecessary shuffles or scans of a micro-batch."""

from functools import partial

import pytest

from candlewick.schemas import RAW_TICK_SCHEMA
from candlewick.session import session_settings
from candlewick.sources.layouts import SILVER_TICKS_LAYOUT
from candlewick.sources.table import Table
from candlewick.streaming import aggregates
from candlewick.streaming.live_ticks import process_new_ticks
from tests.builders import NAN, make_df, tick, utc_datetime
from tests.streaming.test_restarts import StreamingJobHarness
from tests.support import (
    assert_rows_equal,
    get_input_files,
    recorded_stages,
    stopped_at_first_publish,
)

HOUR_MS = 3_600_000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def seen(spark, tmp_path):
    return Table(spark, f"{tmp_path}/seen", SILVER_TICKS_LAYOUT)


@pytest.fixture
def sessions(spark, tmp_path, seen):
    job = partial(aggregates.keep_sessions, seen=seen.location)
    return StreamingJobHarness(spark, tmp_path, "bronze_ticks", job)


def get_new_arrival_ids(seen: Table, rows: list[dict]) -> list[int]:
    raw_df = make_df(seen.spark, RAW_TICK_SCHEMA, rows)
    new_rows = []
    process_new_ticks(
        raw_df,
        seen,
        lambda new_df: new_rows.extend(new_df.select("arrival_id").collect()),
    )
    return sorted(row.arrival_id for row in new_rows)


def test_new_ticks_are_partitioned_by_hour_for_processing_and_storage(spark, seen):
    def assert_one_task_per_hour(new_df):
        assert (
            new_df.selectExpr("event_hour", "spark_partition_id()").distinct().count()
            == 3
        )

    with session_settings(spark, NO_PARTITION_COALESCING):
        for arrival_ids in (range(300), range(300, 600)):
            batch_df = make_df(
                spark,
                RAW_TICK_SCHEMA,
                [tick(i, i % 3 * HOUR_MS + i) for i in arrival_ids],
            )
            process_new_ticks(batch_df, seen, assert_one_task_per_hour)
    assert (seen.read().count(), len(get_input_files(seen.read()))) == (600, 6)


def test_skewed_hour_of_one_symbol_is_split_across_tasks(spark, seen):
    def assert_multiple_tasks(new_df):
        assert new_df.selectExpr("spark_partition_id()").distinct().count() > 2

    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    with session_settings(spark, NO_PARTITION_COALESCING | small_partition_conf):
        batch_df = make_df(spark, RAW_TICK_SCHEMA, [tick(i, i) for i in range(2000)])
        process_new_ticks(batch_df, seen, assert_multiple_tasks)
    assert seen.read().count() == 2000


def test_deduplication_handles_nulls_duplicate_ids_and_empty_batches(seen):
    null_fields = dict.fromkeys(("bid", "ask", "volume", "exchange", "trade_condition"))
    assert get_new_arrival_ids(seen, []) == []
    assert get_new_arrival_ids(
        seen, [tick(5, **null_fields), tick(5, **null_fields), tick(5, bid=NAN)]
    ) == [5, 5]
    assert get_new_arrival_ids(seen, [tick(9, price=NAN)]) == []
    later_rows = [
        tick(1, **null_fields),
        tick(6, bid=NAN),
        tick(7, symbol=""),
        tick(7, HOUR_MS, **null_fields),
    ]
    assert get_new_arrival_ids(seen, later_rows) == [7, 7]
    stored_df = seen.read().select("arrival_id", "bid")
    assert_rows_equal(stored_df, [(1, None), (5, NAN), (7, 99.0), (7, None)])


def test_ticks_in_new_hour_are_not_shuffled_for_join_with_stored_ticks(
    spark, seen, tmp_path
):
    assert get_new_arrival_ids(seen, [tick(-3)]) == [-3]
    next_hour_rows = [tick(i, HOUR_MS + i) for i in range(2000)]
    with session_settings(spark, NO_BROADCAST), recorded_stages(
        spark, tmp_path / "log"
    ) as stages:
        assert get_new_arrival_ids(
            seen, [tick(-2), tick(-1, 1), *next_hour_rows]
        ) == list(range(-1, 2000))
    # One shuffle deduplicates within the batch, and one repartitions by hour.
    assert sum(stage["shuffled"] >= len(next_hour_rows) for stage in stages) == 2


def test_deduplication_handles_pre_epoch_and_far_future_timestamps(seen):
    timestamps = [-HOUR_MS // 2, 10**15]
    rows = [
        tick(1, event_timestamp=timestamp, landed_at=utc_datetime(1970, 1, 1))
        for timestamp in timestamps
    ]
    assert get_new_arrival_ids(seen, rows) == [1, 1]
    assert get_new_arrival_ids(seen, rows) == []


def test_initial_sessions_are_built_in_a_single_pass(spark, sessions, tmp_path):
    rows = [tick(i, i) for i in range(5000)]
    with recorded_stages(spark, tmp_path / "log") as stages:
        sessions.deliver(rows)
    # One stage reads the file, one builds the sessions and one writes the ticks.
    assert sum(stage["bytes_read"] > 0 for stage in stages) == 3
    assert_rows_equal(
        sessions.table(aggregates.SESSIONS_LAYOUT).select("tick_count"), [(5000,)]
    )


def test_sessions_start_at_first_valid_tick_and_count_it_once_after_restart(
    spark, sessions
):
    sessions.deliver([tick(1, price=0.0)])
    assert not Table(spark, sessions.target, aggregates.SESSIONS_LAYOUT).exists()
    with stopped_at_first_publish(after=True):
        sessions.deliver([tick(2, volume=None)])
    sessions.catch_up()
    assert_rows_equal(
        sessions.table(aggregates.SESSIONS_LAYOUT).select("tick_count", "volume"),
        [(1, 0)],
    )
