"""Small-file compaction for tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, ceil, col, pmod, xxhash64

from candlewick.session import run_concurrently, session_settings
from candlewick.sources.store import Partition, TableNotFound, partition_value
from candlewick.sources.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20

# Spark's default open cost of 4 MB per file skews the scan: tiny files are spread over many nearly
# empty tasks, while the few large files are packed into a single task.
_FILE_PACKING_CONF = {"spark.sql.files.openCostInBytes": "128k"}


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted files do not match the originals."""


@dataclass(frozen=True)
class CompactionResult:
    """The table's file count before and after compaction."""

    files_before: int
    files_after: int


def compact(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite each partition that would fit in fewer files of the target size.

    The new files are committed atomically, and only after their per-partition row counts are
    validated against the originals. A failure before the commit leaves the table unchanged.
    """
    if not table.exists():
        raise TableNotFound(table.location)
    target_count = ceil(F.sum("length") / target_file_bytes)
    file_stats = (
        table.files().groupBy("partition").agg(F.count("*"), target_count).collect()
    )
    target_counts = {
        tuple(partition): target
        for partition, count, target in file_stats
        if target < count
    }
    files_before = files_after = sum(count for _, count, _ in file_stats)

    if target_counts:
        partition_by = table.layout.partition_by
        source_df = table.read_partitions(target_counts)
        repartitioned_df = deal_into_files(
            source_df, list(table.partition_columns().values()), target_counts
        )
        with session_settings(table.spark, _FILE_PACKING_CONF):
            staged = table.as_given().write_draft(
                repartitioned_df, replacing=target_counts, is_news=False
            )
        _validate_row_counts(source_df, staged.read(), partition_by)
        staged.publish()
        files_after = table.files().count()
    log.info(
        "Compacted %s from %d files to %d", table.location, files_before, files_after
    )
    return CompactionResult(files_before, files_after)


def deal_into_files(
    df: DataFrame, group: Sequence[Column], file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Repartition so that each group gets the number of tasks, and thus files, in ``file_counts``.

    Rows are assigned by a hash of their content, so task retries are deterministic.
    """
    counts = list(file_counts.values())
    task_ranges = {
        "_group": pa.array(map(list, file_counts), pa.list_(pa.string())),
        "_files": counts,
        "_first_task": list(accumulate(counts, initial=0))[:-1],
    }
    task_ranges_df = broadcast(df.sparkSession.createDataFrame(pa.table(task_ranges)))
    task_id = col("_first_task") + pmod(xxhash64(*df.columns), "_files")
    return (
        df.withColumn(
            "_group", array(*map(partition_value, group)).cast("array<string>")
        )
        .join(task_ranges_df, "_group")
        .repartitionById(sum(counts), task_id.cast("int"))
        .select(df.columns)
    )


def _validate_row_counts(
    old_df: DataFrame, new_df: DataFrame, partition_by: Sequence[str]
) -> None:
    count_actions = [
        df.groupBy(*partition_by).count().collect for df in (old_df, new_df)
    ]
    old_counts, new_counts = map(
        set, run_concurrently(old_df.sparkSession, *count_actions)
    )
    if old_counts != new_counts:
        raise CompactionError(
            f"row counts differ in {len(old_counts ^ new_counts)} places"
        )
