"""Test helpers for comparing results, collecting stage metrics, and injecting job failures."""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from candlewick.sources.table import Table


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return _sort_rows(zip(*columns))


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result has exactly the expected rows, in any order, within float tolerance."""
    actual = rows_of(result)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected = rows_of(expected) if is_table else _sort_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _rows_match(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_column_mapping(
    spark: SparkSession, column_fn: Callable[[Column], Column], cases: dict
) -> None:
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    input_df = spark.createDataFrame(pa.table({"given": list(cases)}))
    assert_rows_equal(
        input_df.select("given", column_fn(input_df["given"])), cases.items()
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def get_input_files(df: DataFrame) -> set[str]:
    """Return the paths of the files that the DataFrame's rows are read from."""
    return {name for (name,) in df.select(input_file_name()).distinct().collect()}


@contextmanager
def recorded_stages(spark: SparkSession, folder: Path) -> Iterator[list[Counter]]:
    """Yield a list that is filled on exit with metrics for each Spark stage run in the block.

    Each entry holds ``shuffled`` (shuffle records written) and ``bytes_read``, which includes
    reads of cached data. Metrics come from an event log in ``folder``, which must not exist yet.
    """
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    stage_metrics = []
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield stage_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()

    metrics_by_stage = defaultdict(Counter)
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics_by_stage[event["Stage ID"]].update(
                shuffled=task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ],
                bytes_read=task_metrics["Input Metrics"]["Bytes Read"],
            )
    stage_metrics.extend(metrics_by_stage.values())


@contextmanager
def stopped_at_first_publish(*, after: bool) -> Iterator[None]:
    """Inject a failure just before, or just ``after``, the first publish and expect it to raise."""
    original_publish = Table.publish

    def failing_publish(*args, **kwargs) -> None:
        if after:
            original_publish(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with patch.object(Table, "publish", failing_publish), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows) -> list[tuple]:
    """Sort by non-float columns first, so that rounding error cannot reorder rows."""
    rows = [tuple(row) for row in rows]
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)

    def sort_key(value):
        if value is None or value != value:
            return (0, repr(value))
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(map(_values_match, actual, expected))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
