"""Test that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

from collections.abc import Callable
from functools import partial
from itertools import batched
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from candlewick.plans import streams_sql
from candlewick.schemas import DATASET_SCHEMAS
from candlewick.sources import layouts
from candlewick.sources.readers import get_dataset_path, stream_files
from candlewick.sources.table import Table
from candlewick.streaming import aggregates, alerts, feeds, landing, silver
from candlewick.streaming.runner import StreamRun, await_termination
from tests import awkward
from tests.builders import (
    make_arrow_table,
    make_profile,
    make_raw_bar,
    tick,
    utc_datetime,
)
from tests.support import (
    assert_rows_equal,
    get_input_files,
    run_sql,
    stopped_at_first_publish,
)

ROWS = awkward.generate_datasets()

# Shuffled so that every batch spans the full range of arrival IDs and landing hours.
SHUFFLED_TICKS = Random(0).sample(ROWS["bronze_ticks"], len(ROWS["bronze_ticks"]))


class StreamingJobHarness:
    """Writes input files for one dataset and restarts the streaming job after each file."""

    def __init__(self, spark: SparkSession, folder: Path, dataset: str, job: Callable):
        self.spark = spark
        self.folder = folder
        self.schema = DATASET_SCHEMAS[dataset]
        self.job = job
        self.target = f"{folder}/target"
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def deliver(self, rows) -> None:
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            make_arrow_table(self.schema, rows), self.inbox / f"{file_index}.parquet"
        )
        self.catch_up()

    def catch_up(self) -> None:
        source = feeds.StreamSource(
            stream_files(self.spark, str(self.inbox), self.schema)
        )
        await_termination(
            self.job(source, StreamRun(f"{self.folder}/progress"), self.target)
        )

    def deliver_with_a_stop(self, rows: list[dict]) -> None:
        """Deliver three batches, interrupting the second after its first commit so it is replayed."""
        first_batch, second_batch, third_batch = batched(rows, len(rows) // 3 + 1)
        self.deliver(first_batch)
        with stopped_at_first_publish(after=True):
            self.deliver(second_batch)
        self.deliver(third_batch)

    def table(self, layout) -> DataFrame:
        return Table(self.spark, self.target, layout).read()


def assert_table_matches_sql(
    actual_df: DataFrame, statement: str, data_dir: str
) -> None:
    expected = run_sql(statement, data_dir)
    assert expected.num_rows > 5
    assert_rows_equal(actual_df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "layout", "statement"),
    [
        (aggregates.keep_bars, layouts.LIVE_BARS_LAYOUT, streams_sql.STREAM_OHLCV_BARS),
        (
            aggregates.keep_moving_vwap,
            aggregates.SLIDING_VWAP_LAYOUT,
            streams_sql.STREAM_SLIDING_VWAP,
        ),
        (
            aggregates.keep_sessions,
            aggregates.SESSIONS_LAYOUT,
            streams_sql.STREAM_TICK_SESSIONS,
        ),
    ],
    ids=["bars", "moving price", "sessions"],
)
def test_tick_aggregates(spark, awkward_dir, tmp_path, job, layout, statement):
    harness = StreamingJobHarness(
        spark, tmp_path, "bronze_ticks", partial(job, seen=f"{tmp_path}/seen")
    )
    harness.deliver_with_a_stop(SHUFFLED_TICKS)
    assert_table_matches_sql(harness.table(layout), statement, awkward_dir)


def test_feed_quality(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "bronze_ticks", aggregates.monitor_feed
    )
    harness.deliver_with_a_stop(SHUFFLED_TICKS)
    assert_table_matches_sql(
        harness.table(aggregates.FEED_QUALITY_LAYOUT),
        streams_sql.STREAM_DQ_MONITOR,
        awkward_dir,
    )


def test_sector_turnover(spark, awkward_dir, tmp_path):
    dimension_path = get_dataset_path(awkward_dir, "company_dim")
    job = partial(
        aggregates.keep_sector_turnover,
        seen=f"{tmp_path}/seen",
        dimension=dimension_path,
    )
    harness = StreamingJobHarness(spark, tmp_path, "bronze_ticks", job)
    harness.deliver_with_a_stop(SHUFFLED_TICKS)
    turnover_df = harness.table(aggregates.SECTOR_TURNOVER_LAYOUT)
    assert_table_matches_sql(
        turnover_df, streams_sql.STREAM_SECTOR_TURNOVER, awkward_dir
    )


def test_silver_ticks_and_rejected_records(spark, awkward_dir, tmp_path):
    rejects_table = Table(spark, f"{tmp_path}/rejects", layouts.REJECTED_TICKS_LAYOUT)
    job = partial(landing.feed_silver_ticks, rejects=rejects_table.location)
    harness = StreamingJobHarness(spark, tmp_path, "bronze_ticks", job)
    harness.deliver_with_a_stop(SHUFFLED_TICKS)
    assert_table_matches_sql(
        harness.table(layouts.SILVER_TICKS_LAYOUT),
        streams_sql.STREAM_TICK_DEDUP,
        awkward_dir,
    )
    rejects_sql = """
        SELECT arrival_id FROM bronze_ticks
        WHERE NOT (isfinite(price) AND price > 0) OR epoch_ms(landed_at) - event_timestamp > 36e5"""
    assert_table_matches_sql(rejects_table.read(), rejects_sql, awkward_dir)


def test_price_jumps(spark, awkward_dir, tmp_path):
    job = partial(alerts.alert_on_price_jumps, latest_prices=f"{tmp_path}/prices")
    harness = StreamingJobHarness(spark, tmp_path, "bronze_ticks", job)
    harness.deliver_with_a_stop(ROWS["bronze_ticks"])
    assert_table_matches_sql(
        harness.table(alerts.PRICE_JUMPS_LAYOUT),
        streams_sql.STREAM_PRICE_JUMP_ALERTS,
        awkward_dir,
    )


def test_crossed_markets(spark, awkward_dir, tmp_path):
    job = partial(alerts.alert_on_crossed_markets, seen=f"{tmp_path}/quotes")
    harness = StreamingJobHarness(spark, tmp_path, "bronze_ticks", job)
    harness.deliver_with_a_stop(ROWS["bronze_ticks"])
    assert_table_matches_sql(
        harness.table(alerts.CROSSED_QUOTES_LAYOUT),
        streams_sql.STREAM_CROSS_VENUE_QUOTES,
        awkward_dir,
    )


def test_silver_prices_from_out_of_order_records(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "bronze_ohlcv", silver.keep_silver_prices
    )
    harness.deliver_with_a_stop(ROWS["bronze_ohlcv"])
    assert_table_matches_sql(
        harness.table(layouts.SILVER_PRICES_LAYOUT),
        streams_sql.STREAM_OHLCV_UPSERT,
        awkward_dir,
    )


def test_company_scd2_from_out_of_order_snapshots(spark, awkward_dir, tmp_path):
    job = partial(silver.keep_company_dimension, archive=f"{tmp_path}/archive")
    harness = StreamingJobHarness(spark, tmp_path, "bronze_company", job)
    harness.deliver_with_a_stop(
        Random(0).sample(ROWS["bronze_company"], len(ROWS["bronze_company"]))
    )
    dimension_df = harness.table(layouts.COMPANY_DIMENSION_LAYOUT)
    assert_table_matches_sql(dimension_df, streams_sql.STREAM_COMPANY_SCD2, awkward_dir)


def test_old_tick_with_low_ingestion_lag_is_not_dropped_as_late(spark, tmp_path):
    job = partial(landing.feed_silver_ticks, rejects=f"{tmp_path}/rejects")
    harness = StreamingJobHarness(spark, tmp_path, "bronze_ticks", job)
    epoch_tick = tick(4, event_timestamp=0, landed_at=utc_datetime(1970, 1, 1, 0, 0, 1))
    harness.deliver([tick(1)])
    harness.deliver([tick(2, 86_400_000)])
    harness.deliver([tick(3, -7_200_000), epoch_tick, tick(5)])
    assert_rows_equal(
        harness.table(layouts.SILVER_TICKS_LAYOUT).select("arrival_id"),
        zip([1, 2, 3, 4]),
    )


def test_bar_upsert_rewrites_only_affected_bucket_and_month(
    spark, tmp_path, four_buckets
):
    harness = StreamingJobHarness(
        spark, tmp_path, "bronze_ohlcv", silver.keep_silver_prices
    )
    harness.deliver(
        [make_raw_bar(), make_raw_bar(symbol="B"), make_raw_bar(date="2024-02-01")]
    )
    files_before = get_input_files(harness.table(layouts.SILVER_PRICES_LAYOUT))
    harness.deliver([make_raw_bar(close="99")])
    prices_df = harness.table(layouts.SILVER_PRICES_LAYOUT)
    assert get_input_files(prices_df) - files_before == get_input_files(
        prices_df.filter("close = 99")
    )
    assert len(get_input_files(prices_df) & files_before) == 2


def test_company_update_rewrites_only_affected_bucket(spark, tmp_path, four_buckets):
    job = partial(silver.keep_company_dimension, archive=f"{tmp_path}/archive")
    harness = StreamingJobHarness(spark, tmp_path, "bronze_company", job)
    harness.deliver([make_profile("A", 0), make_profile("B", 0)])
    files_before = get_input_files(harness.table(layouts.COMPANY_DIMENSION_LAYOUT))
    harness.deliver([make_profile("A", 1, sector="Energy")])
    dimension_df = harness.table(layouts.COMPANY_DIMENSION_LAYOUT)
    assert dimension_df.count() == 3
    assert get_input_files(dimension_df) & files_before == get_input_files(
        dimension_df.filter("symbol = 'B'")
    )
