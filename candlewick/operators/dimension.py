"""Operators for the company dimension, a type 2 slowly changing dimension (SCD2).

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive), which is
null for the current version. Only a change to a tracked attribute creates a new version.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    md5,
    struct,
    to_json,
    when,
)

from candlewick.functions.times import parse_date
from candlewick.operators.as_of import version_end_day, version_start_day
from candlewick.operators.ordering import deduplicate_by_key
from candlewick.schemas import COMPANY_ATTRIBUTES, PROFILE_FIELDS

TRACKED_ATTRIBUTES = (
    "short_name",
    "sector",
    "industry",
    "exchange",
    "currency",
    "country",
)
UNTRACKED_ATTRIBUTES = tuple(
    name for name in COMPANY_ATTRIBUTES if name not in TRACKED_ATTRIBUTES
)


def record_hash(
    attributes: Sequence[str] = TRACKED_ATTRIBUTES, *, strict: bool = False
) -> Column:
    """Return the MD5 hash of the tracked attributes, joined by ``|`` with nulls as empty strings.

    Stored dimensions use this default format. ``strict`` produces a different hash that
    distinguishes nulls from empty strings and avoids collisions when a value contains ``|``.
    """
    string_cols = [col(name).cast("string") for name in attributes]
    if strict:
        return md5(to_json(array(*string_cols)))
    return md5(array_join(array(*string_cols), "|", null_replacement=""))


def standardize_profiles(
    raw: DataFrame, fingerprint: Column | None = None
) -> DataFrame:
    """Map Bronze profiles to the dimension's column names and add ``record_hash``."""
    attribute_cols = [
        col(field).alias(name)
        for field, (name, _) in PROFILE_FIELDS.items()
        if name in COMPANY_ATTRIBUTES
    ]
    snapshot_date = parse_date(col("snapshot_date")).alias("snapshot_date")
    profiles_df = raw.select("symbol", *attribute_cols, snapshot_date, "ingested_at")
    return profiles_df.withColumn(
        "record_hash", record_hash() if fingerprint is None else fingerprint
    )


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the most recently ingested profile for each symbol."""
    return deduplicate_by_key(profiles, ["symbol"], ["ingested_at"])


def get_daily_snapshots(profiles: DataFrame) -> DataFrame:
    """Return the most recently ingested profile for each symbol and non-null snapshot date."""
    dated_df = profiles.filter(col("snapshot_date").isNotNull())
    return deduplicate_by_key(dated_df, ["symbol", "snapshot_date"], ["ingested_at"])


def get_latest_snapshot(profiles: DataFrame) -> DataFrame:
    """Return the deduplicated profiles for the latest snapshot date across all symbols."""
    latest_date = profiles.select(F.max("snapshot_date")).scalar()
    return get_daily_snapshots(profiles.filter(col("snapshot_date") == latest_date))


def classify_changes(dimension: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each symbol as NEW, CHANGED, UNCHANGED or MISSING from ``incoming``.

    ``incoming`` must have one row per symbol. A corrupt dimension may have several current rows
    for a symbol, in which case the symbol is unchanged if any of them matches the incoming hash.
    """
    old_hash = col("old_hash")
    new_hash = col("new_hash")
    incoming_hashes_df = incoming.select("symbol", col("record_hash").alias("new_hash"))
    current_hashes_df = (
        dimension.filter("is_current")
        .select("symbol", "effective_from", col("record_hash").alias("old_hash"))
        .join(incoming_hashes_df, "symbol", "left")
    )
    candidates_df = current_hashes_df.unionByName(
        incoming_hashes_df, allowMissingColumns=True
    )
    change_type = (
        when(old_hash.isNull(), "NEW")
        .when(new_hash.isNull(), "MISSING")
        .when(old_hash == new_hash, "UNCHANGED")
        .otherwise("CHANGED")
    )
    return deduplicate_by_key(
        candidates_df.withColumn("matches", old_hash == new_hash),
        key=["symbol"],
        order=["matches", "effective_from", "old_hash"],
    ).select("symbol", change_type.alias("change"), "old_hash", "new_hash")


def merge_versions(
    dimension: DataFrame, incoming: DataFrame, run_date: date
) -> DataFrame:
    """Merge new and changed profiles into the dimension as versions effective from ``run_date``."""
    return apply_version_changes(
        dimension, find_new_or_changed_profiles(dimension, incoming), run_date
    )


def find_new_or_changed_profiles(
    dimension: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return incoming rows that match no current version, with ``change`` set to NEW or CHANGED."""
    current_df = dimension.filter("is_current")
    existing_symbols_df = (
        current_df.select("symbol").distinct().withColumn("change", lit("CHANGED"))
    )
    unmatched_df = incoming.join(current_df, ["symbol", "record_hash"], "left_anti")
    return unmatched_df.join(existing_symbols_df, "symbol", "left").fillna(
        {"change": "NEW"}
    )


def apply_version_changes(
    dimension: DataFrame, updates: DataFrame, run_date: date
) -> DataFrame:
    """Insert a version for each profile in ``updates`` and expire the versions it supersedes.

    A superseded version that started on ``run_date`` would have an empty validity interval, so it
    is deleted rather than expired.
    """
    new_versions_df = updates.withColumns(
        {"effective_from": lit(run_date), "is_current": lit(True)}
    )
    is_superseded = col("is_current") & col("change").isNotNull()
    existing_df = (
        dimension.join(updates.select("symbol", "change"), "symbol", "left")
        .filter(~(is_superseded & (col("effective_from") == run_date)))
        .withColumns(
            {
                "effective_to": when(is_superseded, lit(run_date)).otherwise(
                    col("effective_to")
                ),
                "is_current": col("is_current") & ~is_superseded,
            }
        )
    )
    return existing_df.unionByName(new_versions_df, allowMissingColumns=True).select(
        dimension.columns
    )


def rebuild_versions(profiles: DataFrame) -> DataFrame:
    """Rebuild the full dimension from the profile history, regardless of arrival order."""
    snapshot_window = Window.partitionBy("symbol").orderBy("snapshot_date")
    is_unchanged = col("record_hash").eqNullSafe(
        lag("record_hash").over(snapshot_window)
    )
    return (
        get_daily_snapshots(profiles)
        .withColumn("is_repeat", is_unchanged)
        .filter(~col("is_repeat"))
        .withColumn("effective_from", col("snapshot_date"))
        .withColumn("effective_to", lead("snapshot_date").over(snapshot_window))
        .withColumn("is_current", col("effective_to").isNull())
        .drop("is_repeat", "ingested_at")
    )


def refresh_untracked_attributes(
    dimension: DataFrame,
    profiles: DataFrame,
    attributes: Sequence[str] = UNTRACKED_ATTRIBUTES,
) -> DataFrame:
    """Overwrite each attribute of the current versions with its latest non-null value (SCD1).

    No new versions are created. ``was_refreshed`` flags the rows in which a value changed.
    """
    latest_values = [
        max_by(name, when(col(name).isNotNull(), col("ingested_at"))).alias(name)
        for name in attributes
    ]
    latest_df = profiles.groupBy("symbol").agg(struct(*latest_values).alias("newest"))
    updates = when(col("is_current"), col("newest"))
    refreshed_cols = {name: coalesce(updates[name], col(name)) for name in attributes}
    new_values = struct(*[value.alias(name) for name, value in refreshed_cols.items()])
    return (
        dimension.join(latest_df, "symbol", "left")
        .withColumns(
            {**refreshed_cols, "was_refreshed": new_values != struct(*attributes)}
        )
        .drop("newest")
    )


def build_change_log(
    profiles: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return one row for each attribute that changed since the symbol's previous snapshot."""
    snapshot_window = Window.partitionBy("symbol").orderBy("snapshot_date")
    previous_snapshot = lag(struct("snapshot_date", *attributes)).over(snapshot_window)
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col("previous.snapshot_date").alias("previous_date"),
            col("previous")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in attributes
    ]
    return (
        get_daily_snapshots(
            profiles.select("symbol", "snapshot_date", "ingested_at", *attributes)
        )
        .withColumn("previous", previous_snapshot)
        .filter(col("previous").isNotNull())
        .select("symbol", "snapshot_date", inline(array(comparisons)))
        .withColumnRenamed("snapshot_date", "change_date")
        .filter(coalesce("old_value", lit("")) != coalesce("new_value", lit("")))
    )


def audit_versions(dimension: DataFrame) -> DataFrame:
    """Run the SCD2 integrity checks and return one row per symbol and failed check."""
    has_valid_interval = version_end_day() > version_start_day()
    row_checks = {
        "FLAG_MISMATCH": col("is_current") != col("effective_to").isNull(),
        "EMPTY_INTERVAL": ~has_valid_interval,
        "STALE_HASH": col("record_hash") != record_hash(),
    }
    # Pre-aggregate by start day to bound the window size, however many versions a symbol has.
    start_days_df = dimension.groupBy("symbol", version_start_day().alias("start")).agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current"),
        count_if(has_valid_interval).alias("covering"),
        F.max(when(has_valid_interval, version_end_day())).alias("end"),
        *[
            bool_or(is_violated).alias(issue)
            for issue, is_violated in row_checks.items()
        ],
    )
    start_window = Window.partitionBy("symbol").orderBy("start")
    max_previous_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = when(col("covering") > 0, col("start").cast("long") - max_previous_end)
    checks = {
        "NO_CURRENT": F.sum("current") == 0,
        "MANY_CURRENT": F.sum("current") > 1,
        "OVERLAP": (F.max("covering") > 1) | (F.min("slack") < 0),
        "GAP": F.max("slack") > 0,
        **{issue: bool_or(issue) for issue in row_checks},
    }
    issues = array_compact(
        array(*[when(is_violated, issue) for issue, is_violated in checks.items()])
    )
    return (
        start_days_df.withColumn("slack", gap_days)
        .groupBy("symbol")
        .agg(issues.alias("issues"), F.sum("versions").alias("version_count"))
        .select("symbol", explode("issues").alias("issue"), "version_count")
    )
