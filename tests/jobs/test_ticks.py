from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick import schemas
from candlewick.jobs import compaction, ticks
from candlewick.sources import layouts
from candlewick.sources.readers import read_binary_files
from candlewick.sources.table import Table
from candlewick.sources.topics import FolderTopic
from tests.builders import (
    MARKET_OPEN,
    make_avro_container,
    encode_avro_tick,
    make_df,
    tick,
)
from tests.support import assert_rows_equal, stopped_at_first_publish

HOUR_MS = 3_600_000


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a Bronze table with two hours of events, each split across four files."""
    rows = [
        tick(i, i % 2 * HOUR_MS, landed_at=MARKET_OPEN + timedelta(hours=i // 10))
        for i in range(40)
    ]
    ticks.restore_landed_ticks(
        make_df(spark, schemas.RAW_TICK_SCHEMA, rows), str(tmp_path)
    )
    return Table(spark, str(tmp_path), layouts.BRONZE_TICKS_LAYOUT)


def publish(spark, rows, folder):
    raw_df = make_df(spark, schemas.RAW_TICK_SCHEMA, rows)
    watchlist_df = make_df(spark, schemas.WATCHLIST_SCHEMA, [])
    return ticks.publish_ticks(raw_df, watchlist_df, FolderTopic(str(folder)))


def test_publish_preserves_arrival_order_per_symbol(spark, tmp_path):
    rows = [tick(i, -i, symbol="AAB"[i % 3]) for i in range(60)]
    result = publish(spark, [*reversed(rows), tick(99, volume=None)], tmp_path)
    assert result == ticks.PublishResult(published=60, refused=1)
    files = sorted(tmp_path.glob("*.parquet"))
    messages = pa.concat_tables(map(pq.read_table, files)).to_pylist()
    for symbol in "AB":
        payloads = [
            message["msg_value"]
            for message in messages
            if message["msg_key"] == symbol.encode()
        ]
        assert payloads == [
            encode_avro_tick(row) for row in rows if row["symbol"] == symbol
        ]


def test_rejected_ticks_are_counted_when_nothing_is_published(spark, tmp_path):
    assert publish(spark, [tick(1, ask=None)], tmp_path) == ticks.PublishResult(0, 1)


def test_compaction_preserves_rows_even_if_interrupted(fragmented):
    original_df = fragmented.read()
    with stopped_at_first_publish(after=False):
        compaction.compact(fragmented)
    assert_rows_equal(fragmented.read(), original_df)
    assert compaction.compact(fragmented) == compaction.CompactionResult(8, 2)
    assert_rows_equal(fragmented.read(), original_df)
    assert compaction.compact(fragmented) == compaction.CompactionResult(2, 2)


def test_compaction_aborts_on_row_count_mismatch(fragmented, monkeypatch):
    monkeypatch.setattr(compaction, "deal_into_files", lambda df, *_: df.limit(39))
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented)
    assert fragmented.read().count() == 40


def test_incremental_load_adds_only_new_ticks_since_start_date(spark, tmp_path):
    bronze_path = f"{tmp_path}/bronze"
    silver = Table(spark, f"{tmp_path}/silver", layouts.SILVER_TICKS_LAYOUT)
    day_ms = 24 * HOUR_MS
    ticks.restore_landed_ticks(
        make_df(spark, schemas.RAW_TICK_SCHEMA, [tick(1), tick(2, day_ms)]), bronze_path
    )
    ticks.ticks_to_silver(spark, bronze_path, silver.location)

    new_rows = [tick(3, 1), tick(4, day_ms), tick(5, day_ms + 1)]
    ticks.restore_landed_ticks(
        make_df(spark, schemas.RAW_TICK_SCHEMA, new_rows), bronze_path
    )
    ticks.ticks_to_silver(
        spark, bronze_path, silver.location, since=MARKET_OPEN.date() + timedelta(1)
    )
    assert_rows_equal(silver.read().select("arrival_id"), [(1,), (2,), (5,)])


def test_reimport_adds_only_new_files_and_quarantines_corrupt_files(spark, tmp_path):
    input_dir = tmp_path / "files"
    bronze_path = f"{tmp_path}/bronze"
    quarantine_path = f"{tmp_path}/bad"
    valid_avro = make_avro_container(
        [[encode_avro_tick(tick(0, 0, price)) for price in (3.0, 1.0, 3.0)]]
    )
    input_dir.mkdir()

    def write_and_import(files):
        for name, content in files.items():
            (input_dir / name).write_bytes(content)
        return ticks.import_containers(
            read_binary_files(spark, str(input_dir)), bronze_path, quarantine_path
        )

    # The corrupt files are synthetic.
    first_batch = {
        "a.avro": valid_avro,
        "cut.avro": valid_avro[:-1],
        "empty.avro": b"",
        "left.avro.tmp": valid_avro,
    }
    assert write_and_import(first_batch) == ticks.ImportResult(
        files=3, corrupt_files=2, records=3, new_records=3
    )
    second_batch = {
        "b.avro": make_avro_container([[encode_avro_tick(tick(0, 0, 2.0))]])
    }
    assert write_and_import(second_batch) == ticks.ImportResult(
        files=4, corrupt_files=2, records=4, new_records=1
    )

    quarantined_df = Table(
        spark, quarantine_path, layouts.QUARANTINED_CONTAINERS_LAYOUT
    ).read()
    assert_rows_equal(quarantined_df.select("body"), [(valid_avro[:-1],), (None,)])
    silver = Table(spark, f"{tmp_path}/silver", layouts.SILVER_TICKS_LAYOUT)
    ticks.ticks_to_silver(spark, bronze_path, silver.location)
    assert [row.price for row in silver.read().orderBy("arrival_id").collect()] == [
        3.0,
        1.0,
        2.0,
    ]
