"""Incrementally update Silver prices and the company dimension from streamed Bronze records.

The target tables serve as the state, so late records are never dropped. Each micro-batch reads and
rewrites only the buckets that contain its symbols.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.streaming import StreamingQuery

from candlewick.jobs.silver_prices import add_silver_columns
from candlewick.operators import dimension as versions
from candlewick.operators.cleaning import DEDUP_ORDER, clean_bars
from candlewick.operators.ordering import deduplicate_by_key
from candlewick.schemas import BAR_KEY, BRONZE_PROFILE_SCHEMA
from candlewick.session import cached
from candlewick.sources import layouts
from candlewick.sources.store import TableLayout
from candlewick.sources.table import MicroBatch, Table
from candlewick.streaming.feeds import StreamSource
from candlewick.streaming.runner import StreamRun, start_stream

PROFILE_ARCHIVE_LAYOUT = TableLayout(
    BRONZE_PROFILE_SCHEMA, sort_by=("symbol",), bucketed=True
)


def keep_silver_prices(
    raw: StreamSource, run: StreamRun, silver: str
) -> StreamingQuery:
    """Upsert raw bars into Silver, using the same deduplication order as the batch load."""

    def merge_bars(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        matched_df, unmatched_df = (
            existing_df.join(updates_df, list(BAR_KEY), how) for how in ("semi", "anti")
        )
        candidates_df = matched_df.unionByName(updates_df, allowMissingColumns=True)
        return unmatched_df.unionByName(
            deduplicate_by_key(candidates_df, BAR_KEY, DEDUP_ORDER)
        )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = Table(
            batch_df.sparkSession, silver, layouts.SILVER_PRICES_LAYOUT, batch
        )
        table.merge(add_silver_columns(clean_bars(batch_df)), merge_bars)

    return start_stream(raw, write_batch, run)


def keep_company_dimension(
    raw: StreamSource, run: StreamRun, dimension: str, archive: str
) -> StreamingQuery:
    """Rebuild the SCD Type 2 history of each symbol in a batch from its profiles in ``archive``.

    A late profile can turn a previously unchanged profile into the start of a new version, so the
    history cannot be repaired from the existing versions alone.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        archive_table = Table(
            batch_df.sparkSession, archive, PROFILE_ARCHIVE_LAYOUT, batch
        )
        dimension_table = Table(
            batch_df.sparkSession, dimension, layouts.COMPANY_DIMENSION_LAYOUT, batch
        )
        profiles_df = batch_df.dropna(subset="symbol")
        archive_table.append(profiles_df)
        with cached(profiles_df.select("symbol").distinct()) as symbols_df:
            archived_df = archive_table.read_partitions(
                archive_table.partitions_of(symbols_df)
            )
            history_df = versions.standardize_profiles(
                archived_df.join(symbols_df, "symbol", "semi")
            )
            rebuilt_df = layouts.with_current_timestamp(
                versions.rebuild_versions(history_df)
            )
            partition_keys_df = symbols_df.withColumn(
                "is_current", explode(lit([True, False]))
            )
            affected_partitions = dimension_table.partitions_of(partition_keys_df)
            unaffected_df = dimension_table.read_partitions(affected_partitions).join(
                symbols_df, "symbol", "anti"
            )
            dimension_table.replace_partitions(
                affected_partitions, unaffected_df.unionByName(rebuilt_df)
            )

    return start_stream(raw, write_batch, run)
