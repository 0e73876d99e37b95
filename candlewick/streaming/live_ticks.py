"""Streaming tick deduplication with no limit on how long after the original a duplicate arrives.

Processed ticks are stored in a table partitioned by event hour. Duplicates share that hour, so each
batch is compared only with the matching partitions, and ticks in a new hour skip the comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct

from candlewick.operators.ticks import is_late, filter_priced_ticks
from candlewick.schemas import SILVER_TICK_SCHEMA, TICK_FIELDS, conform_to_schema
from candlewick.session import cached
from candlewick.sources import layouts
from candlewick.sources.store import partition_value
from candlewick.sources.table import Table

# Order by broker position for ticks from the topic, otherwise by arrival ID.
ARRIVAL_ORDER_COLUMNS = ("position", "arrival_id")


def filter_on_time_ticks(raw_df: DataFrame) -> DataFrame:
    """Return priced ticks that landed within an hour of their event time, with hour columns added.

    Duplicates are not removed.
    """
    return layouts.with_hour_columns(
        filter_priced_ticks(raw_df).filter(~is_late()), "event_timestamp"
    )


def process_new_ticks(
    raw_df: DataFrame,
    seen: Table,
    on_new_ticks: Callable[[DataFrame], object] = lambda _: None,
) -> None:
    """Pass on-time ticks that are not yet in ``seen`` to ``on_new_ticks``, then add them to it.

    This order ensures that a batch retried after a failure identifies the same ticks as new. If a
    duplicate arrived before the stored tick, the stored tick is updated with the earlier arrival.
    """
    min_arrival_aggs = [
        F.min(name).alias(name)
        for name in ARRIVAL_ORDER_COLUMNS
        if name in raw_df.columns
    ]
    deduplicated_df = (
        filter_on_time_ticks(raw_df)
        .groupBy(*TICK_FIELDS, *layouts.HOUR_PARTITION_COLUMNS)
        .agg(*min_arrival_aggs)
    )
    ticks_df = conform_to_schema(
        layouts.with_current_timestamp(deduplicated_df), SILVER_TICK_SCHEMA
    )
    if not seen.exists():
        with cached(_rebalance_by_hour(ticks_df)) as new_df:
            on_new_ticks(new_df)
            seen.as_given().append(new_df)
        return

    with cached(ticks_df), cached(
        _rebalance_by_hour(_find_new_or_earlier_ticks(ticks_df, seen))
    ) as changes_df:
        on_new_ticks(changes_df.filter("is_new").drop("is_new"))
        earlier_duplicates_df = changes_df.filter(~col("is_new"))
        affected_partitions = seen.partitions_of(earlier_duplicates_df)
        unchanged_df = seen.read_partitions(affected_partitions).select(
            "*", _dedup_key()
        )
        unchanged_df = unchanged_df.join(
            earlier_duplicates_df.select(_dedup_key()), "tick", "left_anti"
        ).drop("tick")
        merged_df = _rebalance_by_hour(unchanged_df).unionByName(
            changes_df.drop("is_new")
        )
        seen.as_given().replace_partitions(affected_partitions, merged_df)


def _find_new_or_earlier_ticks(ticks_df: DataFrame, seen: Table) -> DataFrame:
    """Return ticks missing from ``seen`` (flagged ``is_new``) or stored with a later arrival."""
    existing_partitions = seen.held_partitions(seen.partitions_of(ticks_df))
    partition_key = concat_ws(
        "/", *map(partition_value, seen.partition_columns().values())
    )
    may_be_duplicate = partition_key.isin(
        ["/".join(partition) for partition in existing_partitions]
    )

    arrival = struct(*ARRIVAL_ORDER_COLUMNS)
    existing_arrival = col("known")
    existing_df = seen.read_partitions(existing_partitions).select(
        _dedup_key(), arrival.alias("known")
    )
    joined_df = (
        ticks_df.filter(may_be_duplicate)
        .select("*", _dedup_key())
        .join(existing_df, "tick", "left")
    )
    changes_df = joined_df.filter(
        existing_arrival.isNull() | (arrival < existing_arrival)
    )
    changes_df = changes_df.select(
        *ticks_df.columns, existing_arrival.isNull().alias("is_new")
    )
    return changes_df.unionByName(
        ticks_df.filter(~may_be_duplicate).withColumn("is_new", lit(True))
    )


def _rebalance_by_hour(ticks_df: DataFrame) -> DataFrame:
    """Rebalance ticks by event hour for writing, splitting large hours across tasks.

    Shuffling before the ticks are processed also makes partial aggregation by symbol and time
    more effective within each task.
    """
    return ticks_df.hint("rebalance", *layouts.HOUR_PARTITION_COLUMNS)


def _dedup_key() -> Column:
    """Build the deduplication key: a struct of all tick fields, so comparisons are null-safe."""
    return struct(*TICK_FIELDS).alias("tick")
