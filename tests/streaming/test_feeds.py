"""Test that stream sources read the library's stored output exactly once, in bounded micro-batches."""

from itertools import batched
from random import Random

import pyarrow.parquet as pq
import pytest

from candlewick.jobs import compaction, ticks
from candlewick.schemas import RAW_TICK_SCHEMA
from candlewick.session import session_settings
from candlewick.sources import layouts
from candlewick.sources.readers import BATCH_BYTES_SETTING
from candlewick.sources.table import Table
from candlewick.streaming import feeds
from candlewick.streaming.runner import StreamRun, await_termination, start_stream
from tests.builders import make_arrow_table, make_df, tick
from tests.support import stopped_at_first_publish


def write_files(folder, rows: list[dict], num_files: int) -> dict[str, str]:
    """Split rows randomly across Parquet files and return the config that yields `num_files` micro-batches."""
    folder.mkdir()
    shuffled_rows = Random(0).sample(rows, len(rows))
    for file_index, file_rows in enumerate(
        batched(shuffled_rows, -(-len(rows) // num_files))
    ):
        pq.write_table(
            make_arrow_table(RAW_TICK_SCHEMA, file_rows),
            folder / f"{file_index}.parquet",
        )
    total_bytes = sum(path.stat().st_size for path in folder.iterdir())
    return {BATCH_BYTES_SETTING: str(total_bytes // num_files + 1)}


def get_batches(source, checkpoint_dir) -> list[list[int]]:
    batches = []

    def record_batch(batch_df, _):
        batches.append(sorted(row.arrival_id for row in batch_df.collect()))

    await_termination(
        start_stream(source, record_batch, StreamRun(str(checkpoint_dir)))
    )
    return batches


def test_overlapping_files_are_replayed_in_bounded_batches_and_in_order(
    spark, tmp_path
):
    with session_settings(
        spark, write_files(tmp_path / "files", list(map(tick, range(96))), 4)
    ):
        source = feeds.replay_files(
            spark, f"{tmp_path}/files", RAW_TICK_SCHEMA, in_order_of="arrival_id"
        )
    assert get_batches(source, tmp_path / "progress") == list(
        map(list, batched(range(96), 24))
    )


def test_follow_ticks_ignores_uncommitted_writes_and_compaction(spark, tmp_path):
    bronze_table = Table(spark, f"{tmp_path}/bronze", layouts.BRONZE_TICKS_LAYOUT)

    def write_ticks(*arrival_ids):
        ticks.restore_landed_ticks(
            make_df(spark, RAW_TICK_SCHEMA, map(tick, arrival_ids)),
            bronze_table.location,
        )

    def read_new_arrival_ids():
        source = feeds.follow_ticks(spark, bronze_table.location)
        return sum(get_batches(source, tmp_path / "progress"), [])

    with stopped_at_first_publish(after=False):
        write_ticks(1, 2)
    assert read_new_arrival_ids() == []
    write_ticks(1, 2)
    assert read_new_arrival_ids() == [1, 2]
    write_ticks(3)
    assert compaction.compact(bronze_table) == compaction.CompactionResult(2, 1)
    assert read_new_arrival_ids() == [3]


def test_follow_ticks_rejects_catalog_tables(spark):
    with pytest.raises(ValueError, match="can follow a folder"):
        feeds.follow_ticks(spark, "catalog:bronze.ticks")
