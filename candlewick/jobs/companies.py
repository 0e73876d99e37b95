"""Jobs that maintain the SCD Type 2 company dimension."""

import logging
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs.reporting import count_by
from candlewick.operators import dimension as versions
from candlewick.session import cached
from candlewick.sources import layouts
from candlewick.sources.catalog import open_table
from candlewick.sources.readers import read_raw_profiles
from candlewick.workspace import materialize

log = logging.getLogger(__name__)

_CURRENT_PARTITION = {("true",)}


def merge_profiles(
    spark: SparkSession,
    bronze: str,
    dimension: str,
    run_date: date,
    multi_line: bool = False,
) -> Counter:
    """Merge the latest Bronze profiles into the dimension and return counts by change type.

    Expiring a version and inserting its successor are committed atomically, so a failure cannot
    leave a partial update. Previously expired versions are neither read nor rewritten.
    """
    table = open_table(spark, dimension, layouts.COMPANY_DIMENSION_LAYOUT)
    current_df = table.read_partitions(_CURRENT_PARTITION)
    raw_df = read_raw_profiles(spark, bronze, multi_line).dropna(subset="symbol")
    incoming_df = versions.get_latest_profiles(versions.standardize_profiles(raw_df))
    with cached(
        versions.find_new_or_changed_profiles(current_df, incoming_df)
    ) as changes_df:
        counts = count_by(changes_df, "change")
        if counts or not table.exists():
            merged_df = versions.apply_version_changes(
                current_df, layouts.with_current_timestamp(changes_df), run_date
            )
            table.replace_partitions(_CURRENT_PARTITION, merged_df)
    log.info("%d companies are new and %d changed", counts["NEW"], counts["CHANGED"])
    return counts


def rebuild_dimension(raw_profiles_df: DataFrame, dimension: str) -> int:
    """Rebuild and overwrite the dimension from an archive of profiles."""
    rebuilt_df = versions.rebuild_versions(
        versions.standardize_profiles(raw_profiles_df)
    )
    table = open_table(
        raw_profiles_df.sparkSession, dimension, layouts.COMPANY_DIMENSION_LAYOUT
    )
    return table.overwrite(layouts.with_current_timestamp(rebuilt_df))


def refresh_attributes(raw_profiles_df: DataFrame, dimension: str) -> DataFrame:
    """Update untracked attributes in place and return all versions, with ``was_refreshed``."""
    table = open_table(
        raw_profiles_df.sparkSession, dimension, layouts.COMPANY_DIMENSION_LAYOUT
    )
    profiles_df = versions.standardize_profiles(raw_profiles_df)
    refreshed_df = materialize(
        versions.refresh_untracked_attributes(table.read(), profiles_df), "versions"
    )
    table.replace_partitions(
        _CURRENT_PARTITION, refreshed_df.filter("is_current").drop("was_refreshed")
    )
    return refreshed_df
