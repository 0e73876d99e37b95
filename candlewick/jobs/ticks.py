"""Batch jobs that publish ticks to the topic, restore Bronze and build Silver."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    floor,
    pmod,
    posexplode,
    timestamp_millis,
    unix_seconds,
    when,
)

from candlewick.functions.avro_files import decode_container_ticks
from candlewick.functions.numbers import sum_or_zero
from candlewick.functions.times import HOUR
from candlewick.jobs.compaction import deal_into_files
from candlewick.jobs.reporting import count_by
from candlewick.operators import messages
from candlewick.operators.ticks import (
    clean_ticks,
    generate_arrival_id_base,
    with_arrival_ids,
)
from candlewick.schemas import BINARY_FILE_SCHEMA, BRONZE_TICK_SCHEMA
from candlewick.session import cached
from candlewick.sources import layouts
from candlewick.sources.catalog import open_table
from candlewick.sources.readers import read_raw_ticks
from candlewick.sources.store import partition_value
from candlewick.sources.table import Table
from candlewick.sources.topics import Topic
from candlewick.workspace import materialize

log = logging.getLogger(__name__)

_MIN_ROWS_PER_FLUSH = 250_000
_MAX_FLUSHES = 200_000


@dataclass(frozen=True)
class PublishResult:
    """The number of ticks published, and the number rejected for violating the tick schema."""

    published: int = 0
    refused: int = 0


@dataclass(frozen=True)
class ImportResult:
    """File and record counts for an import, including how many records were new to Bronze."""

    files: int
    corrupt_files: int
    records: int
    new_records: int


def publish_ticks(
    raw_df: DataFrame, watchlist_df: DataFrame, topic: Topic
) -> PublishResult:
    """Publish ticks that conform to the wire format as binary messages keyed by symbol.

    Each symbol maps to one partition, where messages are ordered by ``arrival_id``, so per-symbol
    ordering is preserved. A file-based topic also preserves the landing timestamps.
    """
    position_cols = {
        "topic_partition": pmod(F.hash("symbol"), topic.partitions),
        "msg_offset": col("arrival_id"),
    }
    ordered_df = topic.in_sending_order(
        messages.fill_defaults(raw_df, watchlist_df).withColumns(position_cols)
    )
    observation = Observation()
    is_valid = messages.fits_wire_format()
    count_exprs = count_if(is_valid).alias("published"), count_if(~is_valid).alias(
        "refused"
    )
    encoded_df = messages.encode_messages(
        ordered_df.observe(observation, *count_exprs).filter(is_valid)
    )
    topic.send(encoded_df.withColumnRenamed("landed_at", "broker_time"))
    result = PublishResult(**observation.get)
    log.info("Published %d ticks and refused %d", result.published, result.refused)
    return result


def restore_landed_ticks(raw_df: DataFrame, bronze: str) -> int:
    """Append archived ticks to Bronze as originally landed, split into files by landing hour."""
    landing_hour = floor(unix_seconds("landed_at") / HOUR)
    hourly_counts = count_by(raw_df, partition_value(landing_hour))
    rows_per_flush = max(_MIN_ROWS_PER_FLUSH, hourly_counts.total() / _MAX_FLUSHES)
    file_counts = {
        (hour,): math.ceil(count / rows_per_flush)
        for hour, count in hourly_counts.items()
    }
    repartitioned_df = (
        deal_into_files(raw_df, [landing_hour], file_counts) if file_counts else raw_df
    )
    table = Table(raw_df.sparkSession, bronze, layouts.BRONZE_TICKS_LAYOUT).as_given()
    return table.append(
        layouts.with_hour_columns(repartitioned_df, timestamp_millis("event_timestamp"))
    )


def import_containers(
    files_df: DataFrame, bronze: str, quarantine: str, prefix: str = ""
) -> ImportResult:
    """Import ticks from ``.avro`` files into Bronze, and quarantine corrupt files in full.

    ``files_df`` is the output of ``read_binary_files``. A tick's ``landed_at`` is the modification
    time of its file. Repeated imports are deduplicated on ``object_key`` and ``record_no``.
    """
    spark = files_df.sparkSession
    object_key = col("object_key")
    ticks = col("ticks")
    avro_files_df = files_df.filter(
        object_key.startswith(prefix) & object_key.endswith(".avro")
    )
    decoded_df = avro_files_df.withColumn("ticks", decode_container_ticks(col("body")))
    decoded_df = materialize(
        decoded_df.withColumn("body", when(ticks.isNull(), col("body"))), "avro"
    )
    corrupt_df = decoded_df.filter(ticks.isNull()).select(BINARY_FILE_SCHEMA.names)
    open_table(spark, quarantine, layouts.QUARANTINED_CONTAINERS_LAYOUT).upsert(
        corrupt_df, ["object_key"]
    )

    landed_at = col("modified_at").alias("landed_at")
    dedup_keys = ["object_key", "record_no"]
    records_df = decoded_df.select(
        object_key, landed_at, posexplode(ticks).alias("index", "tick")
    )
    records_df = records_df.select(
        object_key, (col("index") + 1).alias("record_no"), "landed_at", "tick.*"
    )
    records_df = layouts.with_hour_columns(
        records_df, timestamp_millis("event_timestamp")
    )
    table = open_table(spark, bronze, layouts.BRONZE_TICKS_LAYOUT)
    existing_df = table.read_partitions(table.partitions_of(records_df))
    with cached(records_df.join(existing_df, dedup_keys, "anti")) as new_df:
        numbered_df = with_arrival_ids(
            new_df, ["landed_at", *dedup_keys], generate_arrival_id_base()
        )
        appended_count = table.append(numbered_df.select(BRONZE_TICK_SCHEMA.names))

    count_exprs = F.count("*"), count_if(ticks.isNull()), sum_or_zero(array_size(ticks))
    result = ImportResult(*decoded_df.select(*count_exprs).first(), appended_count)
    log.info("Finished %s", result)
    return result


def ticks_to_silver(
    spark: SparkSession, bronze: str, silver: str, since: date | None = None
) -> int:
    """Clean the Bronze ticks and overwrite the corresponding days in Silver.

    Duplicates of a tick fall on the same day, so days before ``since`` can safely be skipped.
    """
    ticks_df = clean_ticks(read_raw_ticks(spark, bronze, since))
    silver_df = layouts.with_current_timestamp(
        layouts.with_hour_columns(ticks_df, "event_timestamp")
    )
    written_count = open_table(
        spark, silver, layouts.SILVER_TICKS_LAYOUT
    ).overwrite_partitions(silver_df)
    log.info("Stored %d Silver ticks", written_count)
    return written_count
