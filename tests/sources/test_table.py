import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from candlewick.schemas import DOUBLE, INT, LONG, STRING, SchemaError, build_schema
from candlewick.session import session_settings
from candlewick.sources.catalog import open_table
from candlewick.sources.store import ALL_PARTITIONS, TableLayout, TableNotFound
from candlewick.sources.table import BUCKETS_SETTING, MicroBatch, Table
from candlewick.workspace import scratch_namespace
from tests.builders import make_df, utc_datetime
from tests.support import assert_rows_equal, get_input_files

SCHEMA = build_schema(
    {"symbol": STRING, "value": LONG, "part": INT}, required=["symbol"]
)
LAYOUT = TableLayout(SCHEMA, partition_by=("part",), sort_by=("symbol",), bucketed=True)
INITIAL_ROWS = [("A", 1, 1), ("B", 2, 1), ("c", 3, 2), ("d", 4, None)]


def rows(spark, *values):
    return make_df(spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in values])


@pytest.fixture(params=["folder", "catalog"])
def absent(spark, request, tmp_path, four_buckets):
    with scratch_namespace(spark, "tests") as namespace:
        locations = {"folder": str(tmp_path), "catalog": f"catalog:{namespace}.stored"}
        yield open_table(spark, locations[request.param], LAYOUT)


@pytest.fixture
def table(spark, absent):
    absent.overwrite(rows(spark, *INITIAL_ROWS))
    return absent


def test_missing_table_raises_but_empty_table_is_readable(spark, absent):
    with pytest.raises(TableNotFound):
        absent.read()
    assert absent.append(rows(spark)) == 0
    assert_rows_equal(absent.read(), [])


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    other_files = get_input_files(table.read().filter("part IS DISTINCT FROM 1"))
    table.overwrite_partitions(
        rows(spark, ("A", 9, 1)).select("part", "value", "symbol")
    )
    table.overwrite_partitions(rows(spark))
    assert_rows_equal(table.read(), [("A", 9, 1), *INITIAL_ROWS[2:]])
    assert other_files < get_input_files(table.read())


def test_single_write_can_truncate_one_partition_and_append_to_another(spark, table):
    table.replace_partitions({("1",)}, rows(spark, ("c", 9, 2)))
    assert_rows_equal(table.read(), [("c", 9, 2), *INITIAL_ROWS[2:]])
    table.replace_partitions({("2",)}, rows(spark, ("z", 8, 2), ("d", 7, None)))
    assert_rows_equal(table.read(), [("z", 8, 2), ("d", 7, None), INITIAL_ROWS[3]])
    table.overwrite(rows(spark))
    assert_rows_equal(table.read(), [])


def test_upsert_replaces_rows_by_key_in_any_partition(spark, table):
    table.upsert(rows(spark, ("A", None, 1), ("d", 9, None), ("e", 5, 3)), ["symbol"])
    assert_rows_equal(
        table.read(), [("A", None, 1), *INITIAL_ROWS[1:3], ("d", 9, None), ("e", 5, 3)]
    )


def test_table_preserves_bucket_count_and_sorts_within_files(spark, tmp_path):
    unsorted_rows = [(f"s{i * 37 % 100}", i, 1) for i in range(100)]
    with session_settings(spark, {BUCKETS_SETTING: "3"}):
        Table(spark, str(tmp_path), LAYOUT).append(rows(spark, *unsorted_rows))
    table = Table(spark, str(tmp_path), LAYOUT)
    table.upsert(rows(spark, ("s1", -1, 1)), ["symbol"])
    assert_rows_equal(table.read_symbol("s1"), [("s1", -1, 1)])
    assert (table.read().count(), table.files().count()) == (100, 3)
    for path in tmp_path.rglob("*.parquet"):
        symbols = pq.ParquetFile(path).read()["symbol"].to_pylist()
        assert symbols == sorted(symbols)


def test_version_manifest_lists_only_folders_written_by_that_version(spark, tmp_path):
    for part in range(3):
        Table(spark, str(tmp_path), LAYOUT).append(rows(spark, ("A", 1, part)))
    assert [len(path.read_text().split()) for path in tmp_path.glob("versions/2*")] == [
        1,
        1,
        1,
    ]


def test_time_travel_reads_version_as_of_timestamp(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    table.write_draft(
        rows(spark, *INITIAL_ROWS), ALL_PARTITIONS, utc_datetime(2024, 1, 1)
    ).publish()
    table.write_draft(
        rows(spark, ("z", 9, 1)), ALL_PARTITIONS, utc_datetime(2024, 2, 1)
    ).publish()
    assert_rows_equal(table.read_as_of(utc_datetime(2024, 1, 31)), INITIAL_ROWS)
    assert_rows_equal(table.read_as_of(utc_datetime(2024, 2, 1)), [("z", 9, 1)])
    assert table.versions() == [utc_datetime(2024, 1, 1), utc_datetime(2024, 2, 1)]
    with pytest.raises(TableNotFound):
        table.read_as_of(utc_datetime(2023, 12, 31))
    with pytest.raises(ValueError, match="cannot follow"):
        table.write_draft(rows(spark), ALL_PARTITIONS, utc_datetime(2024, 1, 15))


def test_schema_violations_leave_table_unchanged(spark, table):
    valid_df = rows(spark, ("z", 9, 1))
    invalid_cases = {
        "null in required columns: symbol": rows(spark, ("z", 9, 1), (None, 9, 1)),
        "missing column symbol": valid_df.drop("symbol"),
        "unknown column extra": valid_df.withColumn("extra", lit(1)),
        "value is double, not bigint": valid_df.withColumn("value", lit(1.5)),
    }
    for expected_error, invalid_df in invalid_cases.items():
        with pytest.raises(SchemaError, match=expected_error):
            table.overwrite(invalid_df)
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_write_is_visible_only_after_publish(spark, table):
    draft = table.write_draft(rows(spark, ("z", 9, 1)), ALL_PARTITIONS)
    assert_rows_equal(table.read(), INITIAL_ROWS)
    draft.publish()
    assert_rows_equal(table.read(), [("z", 9, 1)])


def test_add_column_is_metadata_only_and_backward_compatible(spark, table):
    files_before = get_input_files(table.read())
    table.add_column("extra", DOUBLE)
    assert get_input_files(table.read()) == files_before
    table.append(rows(spark, ("z", 9, 1)).withColumn("extra", lit(0.5)))
    assert_rows_equal(
        table.read(), [*[(*row, None) for row in INITIAL_ROWS], ("z", 9, 1, 0.5)]
    )
    assert_rows_equal(table.read().select(SCHEMA.names), [*INITIAL_ROWS, ("z", 9, 1)])
    with pytest.raises(SchemaError, match="another type"):
        table.add_column("extra", STRING)


def test_micro_batch_append_is_idempotent_per_stream(spark, tmp_path):
    batches = [MicroBatch(name) for name in ("s-0", "s-0", "t-0", "s-1")]
    tables = [Table(spark, str(tmp_path), LAYOUT, batch) for batch in batches]
    assert [table.append(rows(spark, ("a", 1, 1))) for table in tables] == [1, 0, 1, 1]
    assert tables[0].read().count() == 3
