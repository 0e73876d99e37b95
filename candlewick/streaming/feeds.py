"""Streaming sources: tables, landing zones, plain directories and file replays.

All sources expose only completed writes and split a backlog into multiple micro-batches.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.types import StructType

from candlewick.operators.ticks import with_broker_order
from candlewick.schemas import LANDED_TICK_SCHEMA
from candlewick.sources import layouts
from candlewick.sources.filesystem import StoragePath
from candlewick.sources.readers import (
    get_batch_bytes,
    is_file_sink_output,
    stream_files,
)
from candlewick.sources.store import CATALOG_PREFIX, TableLayout
from candlewick.sources.table import Table, is_table_directory
from candlewick.workspace import create_scratch_dir

WRITES_PER_BATCH = 16

_IDS_PER_BATCH = 2**36


class StreamSource(NamedTuple):
    """A ``stream`` and a ``rows_of`` function that maps a micro-batch and its ID to data rows."""

    stream: DataFrame
    rows_of: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df


def follow(spark: SparkSession, location: str, layout: TableLayout) -> StreamSource:
    """Stream the files arriving in a directory, or the writes published to a table.

    A write that replaces partitions re-emits all their rows. Compaction emits none.
    """
    if location.startswith(CATALOG_PREFIX):
        raise ValueError(f"a stream can follow a folder, but not {location}")
    if not is_table_directory(spark, location):
        return StreamSource(
            stream_files(spark, location, layout.schema, layout.file_format)
        )

    def read_batch(manifest_df: DataFrame, _: int) -> DataFrame:
        return Table(manifest_df.sparkSession, location, layout).read_news(manifest_df)

    reader = spark.readStream.option("maxFilesPerTrigger", WRITES_PER_BATCH)
    # Use a glob because a plain path must exist, and only the first commit creates this directory.
    return StreamSource(reader.text(f"{location}/{{versions}}"), read_batch)


def follow_ticks(spark: SparkSession, location: str) -> StreamSource:
    """Stream Bronze ticks. Ticks from a landing zone are numbered per batch in broker order."""
    if not is_file_sink_output(spark, location):
        return follow(spark, location, layouts.BRONZE_TICKS_LAYOUT)
    landed_df = stream_files(spark, location, LANDED_TICK_SCHEMA)
    return StreamSource(
        landed_df,
        lambda ticks_df, batch_id: with_broker_order(
            ticks_df, batch_id * _IDS_PER_BATCH
        ),
    )


def replay_files(
    spark: SparkSession,
    location: str,
    schema: StructType,
    in_order_of: str | None = None,
) -> StreamSource:
    """Replay Parquet files, e.g. for a backfill, in batches ordered by the ``in_order_of`` column.

    Files may overlap on that column, so data spanning several batches is first range-partitioned
    into the shared scratch directory. The stream then carries only one trigger record per range.
    """
    num_batches = math.ceil(
        StoragePath(spark, location).size() / get_batch_bytes(spark)
    )
    if not in_order_of or num_batches <= 1:
        return StreamSource(stream_files(spark, location, schema))

    scratch_dir = create_scratch_dir(spark, "replay")
    parallelism = spark.sparkContext.defaultParallelism
    source_df = spark.read.schema(schema).parquet(location)
    partitioned_df = source_df.repartitionByRange(
        num_batches * parallelism, in_order_of
    )
    partitioned_df = partitioned_df.withColumn(
        "batch", floor(spark_partition_id() / parallelism)
    )
    partitioned_df.write.partitionBy("batch").parquet(f"{scratch_dir}/rows")
    spark.range(num_batches, numPartitions=num_batches).write.json(
        f"{scratch_dir}/tickets"
    )

    def read_batch(trigger_df: DataFrame, batch_id: int) -> DataFrame:
        batch_path = StoragePath(
            trigger_df.sparkSession, f"{scratch_dir}/rows/batch={batch_id}"
        )
        batch_path.make_folder()
        return trigger_df.sparkSession.read.schema(schema).parquet(str(batch_path))

    return StreamSource(
        spark.readStream.option("maxFilesPerTrigger", 1).text(f"{scratch_dir}/tickets"),
        read_batch,
    )
