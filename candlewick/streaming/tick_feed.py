"""End-to-end tick pipeline from topic to Gold bars. Each stage streams the previous one's output."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.jobs.reporting import count_by
from candlewick.lake import Lake
from candlewick.schemas import DEAD_LETTER_SCHEMA, create_empty_df
from candlewick.sources import layouts
from candlewick.sources.readers import read_landing
from candlewick.sources.table import Table
from candlewick.streaming import aggregates, feeds, landing
from candlewick.streaming.runner import StreamRun, await_termination

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MessageOutcomeCounts:
    """Message counts by processing outcome."""

    undecodable: int
    bad_price: int
    late: int
    copies: int
    silver_ticks: int


def run_feed(
    messages: DataFrame, root: str, interval: str | None = None
) -> MessageOutcomeCounts:
    """Stream messages through Bronze, Silver and Gold. Every stage resumes from its checkpoint.

    With an ``interval`` the stages run concurrently until stopped. Without one they run
    sequentially, each processing the available data.
    """
    spark = messages.sparkSession
    lake = Lake(spark, root)
    run = StreamRun(f"{root}/progress", interval)
    silver_path = lake.silver_ticks
    started_queries = []
    silver_table = Table(spark, silver_path, layouts.SILVER_TICKS_LAYOUT)
    if not silver_table.exists():
        # The Gold query may start reading Silver before the first tick is written.
        silver_table.append(create_empty_df(spark, silver_table.layout.schema))

    def run_stage(*queries: StreamingQuery) -> None:
        started_queries.extend(queries)
        if not interval:
            await_termination(*queries)

    run_stage(
        *landing.land_ticks(
            messages, run.part("bronze"), lake.tick_landing, lake.dead_letters
        )
    )
    bronze_source = feeds.follow_ticks(spark, lake.tick_landing)
    run_stage(
        landing.feed_silver_ticks(
            bronze_source, run.part("silver"), silver_path, lake.rejected_ticks
        )
    )
    run_stage(
        aggregates.stream_bars_from_silver(
            spark, silver_path, run.part("gold"), lake.minute_bars
        )
    )
    await_termination(*started_queries)

    outcome_counts = count_message_outcomes(spark, root)
    log.info("The messages so far ended as %s", outcome_counts)
    return outcome_counts


def count_message_outcomes(spark: SparkSession, root: str) -> MessageOutcomeCounts:
    """Count messages by outcome from the stored layers. Silver must have caught up with Bronze."""
    lake = Lake(spark, root)
    rejected_df = Table(
        spark, lake.rejected_ticks, layouts.REJECTED_TICKS_LAYOUT
    ).read_partitions()
    reason_counts = count_by(rejected_df, "reason")
    silver_count = (
        Table(spark, lake.silver_ticks, layouts.SILVER_TICKS_LAYOUT).read().count()
    )
    return MessageOutcomeCounts(
        undecodable=spark.read.schema(DEAD_LETTER_SCHEMA)
        .parquet(lake.dead_letters)
        .count(),
        bad_price=reason_counts["bad_price"],
        late=reason_counts["late"],
        copies=read_landing(spark, lake.tick_landing).count()
        - reason_counts.total()
        - silver_count,
        silver_ticks=silver_count,
    )
