"""Tick ingestion from the topic to Bronze, and from Bronze to Silver.

Landing is append-only, so it uses Spark's file sink, whose readers see only committed batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.avro_files import TICK_SCHEMA
from candlewick.functions.numbers import is_positive
from candlewick.functions.times import utc_date
from candlewick.operators.messages import decode_messages
from candlewick.operators.ticks import is_late, with_event_time
from candlewick.schemas import DEAD_LETTER_SCHEMA, RAW_TICK_SCHEMA, REJECTED_TICK_SCHEMA
from candlewick.sources import layouts
from candlewick.sources.filesystem import StoragePath
from candlewick.sources.table import MicroBatch, Table, get_bucket_count, symbol_bucket
from candlewick.streaming.feeds import StreamSource
from candlewick.streaming.live_ticks import process_new_ticks
from candlewick.streaming.runner import StreamRun, start_stream

_AVRO_OPTIONS = {"avroSchema": TICK_SCHEMA, "compression": "deflate"}


def land_ticks(
    messages_df: DataFrame,
    run: StreamRun,
    bronze: str,
    dead_letters: str,
    avro: bool = False,
) -> list[StreamingQuery]:
    """Append decoded ticks to Bronze by event hour and symbol, and dead-letter other messages.

    ``landed_at`` is set to the message's ``broker_time``, so consumer lag never makes a tick late.
    With ``avro``, the output is Avro container files holding only the tick fields, for use by
    external tools and the import job.
    """
    bronze_dir = StoragePath(messages_df.sparkSession, bronze)
    setting_path = bronze_dir / layouts.LANDING_BUCKETS_FILE
    num_buckets = get_bucket_count(messages_df.sparkSession, setting_path)
    if not setting_path.exists():
        setting_path.create_whole(str(num_buckets), drafts=bronze_dir)

    decoded_df = decode_messages(messages_df)
    is_tick = col("status") == "OK"
    layout, options = (
        (layouts.AVRO_LANDING_LAYOUT, _AVRO_OPTIONS)
        if avro
        else (layouts.LANDING_LAYOUT, {})
    )
    ticks_df = (
        layouts.with_hour_columns(
            decoded_df.filter(is_tick), timestamp_millis("event_timestamp")
        )
        .withColumns(
            {
                "landed_at": col("broker_time"),
                "symbol_bucket": symbol_bucket(num_buckets),
            }
        )
        .select(layout.schema.names)
        .hint("rebalance", *layout.partition_by)
    )
    tick_writer = ticks_df.writeStream.format(layout.file_format).partitionBy(
        *layout.partition_by
    )
    dead_letter_writer = (
        decoded_df.filter(~is_tick)
        .select(DEAD_LETTER_SCHEMA.names)
        .writeStream.format("parquet")
    )
    return [
        run.part("ticks").start(tick_writer.options(path=bronze, **options)),
        run.part("dead-letters").start(dead_letter_writer.option("path", dead_letters)),
    ]


def archive_ticks(raw: StreamSource, run: StreamRun, archive: str) -> StreamingQuery:
    """Copy landed ticks into a Bronze table, which unlike a landing zone can be compacted."""

    def process_batch(ticks_df: DataFrame, batch: MicroBatch) -> None:
        event_time = timestamp_millis("event_timestamp")
        bronze_df = layouts.with_hour_columns(
            ticks_df.select(RAW_TICK_SCHEMA.names), event_time
        )
        Table(
            ticks_df.sparkSession, archive, layouts.BRONZE_TICKS_LAYOUT, batch
        ).append(bronze_df)

    return start_stream(raw, process_batch, run)


def feed_silver_ticks(
    raw: StreamSource, run: StreamRun, silver: str, rejects: str
) -> StreamingQuery:
    """Append deduplicated on-time ticks to Silver, and late or bad-price rows to ``rejects``."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        spark = batch_df.sparkSession
        process_new_ticks(
            batch_df, Table(spark, silver, layouts.SILVER_TICKS_LAYOUT, batch)
        )
        reject_reason = when(~is_positive(col("price")), "bad_price").when(
            is_late(), "late"
        )
        reject_columns = {"reason": reject_reason, "landed_date": utc_date("landed_at")}
        flagged_df = (
            with_event_time(batch_df)
            .withColumns(reject_columns)
            .select(REJECTED_TICK_SCHEMA.names)
        )
        rejected_df = flagged_df.dropna(subset="reason")
        Table(spark, rejects, layouts.REJECTED_TICKS_LAYOUT, batch).append(rejected_df)

    return start_stream(raw, process_batch, run)
