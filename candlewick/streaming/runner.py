"""Helpers for running streaming queries.

No query uses keyed state or a watermark, so late rows are never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick.session import session_settings
from candlewick.sources.table import MicroBatch
from candlewick.streaming.feeds import StreamSource

_POLL_INTERVAL_SECONDS = 5

_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # A micro-batch is only cached for seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming query.

    ``progress`` is the checkpoint location on shared storage; a query restarted with the same
    location resumes from its offsets. With an ``interval`` such as ``"30 seconds"`` the query runs
    until stopped. Without one it processes the available data and terminates.
    """

    progress: str
    interval: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return the configuration for one of a job's queries, with its own checkpoint location."""
        return StreamRun(f"{self.progress}/{name}", self.interval)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.progress)
            .start()
        )


def start_stream(
    source: StreamSource,
    write_batch: Callable[[DataFrame, MicroBatch], object],
    run: StreamRun,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    Spark commits a batch only after ``write_batch`` returns, and replays an uncommitted batch first
    on restart. A table that is given the ``MicroBatch`` ignores the replay, which provides
    exactly-once semantics.
    """
    first_batch_flags = chain([True], repeat(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with session_settings(spark, _BATCH_SETTINGS):
            write_batch(
                source.rows_of(batch_df, batch_id),
                MicroBatch(f"{query_id}-{batch_id}", next(first_batch_flags)),
            )

    return run.start(source.stream.writeStream.foreachBatch(process_batch))


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all(
            [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
        ):
            continue
    finally:
        for query in queries:
            query.stop()
