"""Jobs that publish the Gold tables: daily prices, rolling metrics and the portfolio table.

After the initial build, an incremental refresh rewrites only the affected partitions. Changes are
detected by ``processed_at``, so a refresh is idempotent and loses no data if interrupted. Silver
loads must not run concurrently with Gold jobs.
"""

import logging
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, collect_set, count_if, lit

from candlewick.functions.times import month_index
from candlewick.lake import GoldTables
from candlewick.operators import daily, sectors
from candlewick.operators.as_of import get_current_attributes
from candlewick.schemas import BAR_KEY
from candlewick.session import run_concurrently
from candlewick.sources import layouts
from candlewick.sources.readers import read_stored
from candlewick.sources.store import ALL_PARTITIONS, BaseTable
from candlewick.sources.table import Table
from candlewick.workspace import materialize

log = logging.getLogger(__name__)

# This many months almost always contain enough bars to fill the long rolling window.
_NEIGHBOUR_MONTHS = 2
_EPOCH = datetime.fromtimestamp(0, UTC)


def silver_to_gold(
    spark: SparkSession, prices: str, dimension: str, gold: str
) -> GoldTables:
    """Publish all three Gold tables in a single pass over the Silver prices.

    All tables are staged before any is published, so a failed write changes none of them. Each is
    fully overwritten, so a company that changed sector leaves no stale rows in its old partition.
    """
    tables = GoldTables(spark, gold)
    bars_df = daily.filter_priced_bars(
        read_stored(spark, prices, layouts.SILVER_PRICES_LAYOUT)
    )
    daily_df = daily.with_daily_measures(bars_df).select(*daily.DAILY_COLUMNS)
    metrics_df, companies_draft = run_concurrently(
        spark,
        lambda: materialize(daily.with_rolling_metrics(daily_df), "measured-bars"),
        lambda: tables.companies.write_draft(
            _read_company_attributes(spark, dimension), ALL_PARTITIONS
        ),
    )
    outputs = [
        (tables.daily, metrics_df),
        (tables.metrics, metrics_df),
        (tables.portfolio, metrics_df.join(companies_draft.read(), "symbol", "left")),
    ]
    writes = [
        partial(table.write_draft, _to_table_schema(table, df), ALL_PARTITIONS)
        for table, df in outputs
    ]
    drafts = run_concurrently(spark, *writes)
    for draft in (*drafts, companies_draft):
        draft.publish()
    log.info("Published %d bars to %s", drafts[0].row_count, gold)
    return tables


def publish_daily(
    prices: DataFrame, gold: str, version_time: datetime | None = None
) -> Table:
    """Publish only the daily table, to a directory, versioned at ``version_time`` (default: now)."""
    location = GoldTables(prices.sparkSession, gold).daily.location
    table = Table(prices.sparkSession, location, layouts.GOLD_DAILY_LAYOUT)
    daily_df = _to_table_schema(
        table, daily.with_daily_measures(daily.filter_priced_bars(prices))
    )
    table.write_draft(daily_df, ALL_PARTITIONS, version_time).publish()
    return table


def publish_metrics(prices: DataFrame, gold: str) -> BaseTable:
    """Publish only the rolling metrics table."""
    table = GoldTables(prices.sparkSession, gold).metrics
    table.overwrite(
        _to_table_schema(
            table, daily.compute_rolling_metrics(daily.filter_priced_bars(prices))
        )
    )
    return table


def refresh_metrics(spark: SparkSession, prices: str, gold: str) -> DataFrame:
    """Recompute, store and return the metrics affected by Silver changes since the last write."""
    table = GoldTables(spark, gold).metrics
    changes = _compute_changes(
        read_stored(spark, prices, layouts.SILVER_PRICES_LAYOUT), table
    )
    _apply_changes(changes, table)
    return daily.filter_priced_bars(changes).select(*daily.METRIC_COLUMNS)


def refresh_gold(
    spark: SparkSession, prices: str, dimension: str, gold: str
) -> GoldTables:
    """Incrementally refresh all three Gold tables from Silver, or build them if they do not exist."""
    tables = GoldTables(spark, gold)
    if not tables.companies.exists():
        return silver_to_gold(spark, prices, dimension, gold)

    # The portfolio table is written last, so its pending changes cover those of all three tables.
    changes = _compute_changes(
        read_stored(spark, prices, layouts.SILVER_PRICES_LAYOUT), tables.portfolio
    )
    run_concurrently(
        spark,
        *[
            partial(_apply_changes, changes, table)
            for table in (tables.daily, tables.metrics)
        ]
    )

    companies_draft = tables.companies.write_draft(
        _read_company_attributes(spark, dimension), ALL_PARTITIONS
    )
    current_df = companies_draft.read()
    previous_df = tables.companies.read()
    changed_symbols_df = (
        current_df.subtract(previous_df)
        .union(previous_df.subtract(current_df))
        .select("symbol")
        .distinct()
    )
    _refresh_portfolio(
        tables.portfolio,
        changes,
        current_df,
        materialize(changed_symbols_df, "moved-companies"),
    )
    companies_draft.publish()
    return tables


def _compute_changes(prices: DataFrame, target_table: BaseTable) -> DataFrame:
    """Recompute the bars affected since the table's last write. Deleted bars have a null close."""
    join_keys = list(BAR_KEY)
    month_idx = col("year") * 12 + col("month")
    is_new = col("processed_at") > lit(target_table.last_written() or _EPOCH)
    changed_months = (
        prices.filter(is_new).select(collect_set(month_index("trade_date"))).first()[0]
    )

    bars_df, existing_df = daily.filter_priced_bars(prices), target_table.read()
    if "month" not in existing_df.columns:
        changed_years = {(idx - 1) // 12 for idx in changed_months}
        existing_df = layouts.with_month_columns(
            existing_df.filter(col("year").isin(changed_years))
        )
    old_keys_df, new_keys_df = (
        df.filter(month_idx.isin(changed_months)).select(join_keys)
        for df in (existing_df, bars_df)
    )
    deleted_df = materialize(
        layouts.with_month_columns(old_keys_df.join(new_keys_df, join_keys, "anti")),
        "removed-bars",
    )
    combined_df = bars_df.unionByName(deleted_df, allowMissingColumns=True)
    is_changed = is_new | col("close").isNull()
    context_df = (
        _select_context_bars(combined_df, is_changed, month_idx, changed_months)
        if changed_months
        else combined_df.limit(0)
    )
    recomputed_df = daily.recompute_affected_bars(context_df, is_changed)
    return materialize(
        recomputed_df.unionByName(deleted_df, allowMissingColumns=True), "reworked-bars"
    )


def _select_context_bars(
    bars_df: DataFrame, is_changed: Column, month_idx: Column, changed_months: list
) -> DataFrame:
    """Select bars in and around the changed months, widening the range for symbols with too few."""
    min_month = min(changed_months)
    max_month = max(changed_months)
    nearby_df = bars_df.filter(
        month_idx.between(min_month - _NEIGHBOUR_MONTHS, max_month + _NEIGHBOUR_MONTHS)
    )
    counts_df = nearby_df.groupBy("symbol").agg(
        count_if(month_idx < min_month).alias("before"),
        count_if(month_idx > max_month).alias("after"),
        bool_or(is_changed).alias("has_changed"),
    )
    counts_df = materialize(counts_df.filter("has_changed"), "margins")
    outer_ranges = {
        "before": month_idx < min_month - _NEIGHBOUR_MONTHS,
        "after": month_idx > max_month + _NEIGHBOUR_MONTHS,
    }
    extra_dfs = [
        bars_df.filter(predicate).join(
            counts_df.filter(col(side) < daily.LONG_WINDOW), "symbol", "semi"
        )
        for side, predicate in outer_ranges.items()
    ]
    return reduce(DataFrame.unionByName, extra_dfs, nearby_df)


def _apply_changes(changes: DataFrame, table: BaseTable) -> None:
    def merge_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(updates_df, list(BAR_KEY), "anti")
        return unchanged_df.unionByName(
            daily.filter_priced_bars(updates_df), allowMissingColumns=True
        )

    rewritten_count = table.merge(_to_table_schema(table, changes), merge_rows)
    log.info("Rewrote %d rows of %s", rewritten_count, table.location)


def _refresh_portfolio(
    table: BaseTable,
    changes: DataFrame,
    companies_df: DataFrame,
    changed_symbols_df: DataFrame,
) -> None:
    """Replace the changed bars, and all bars of symbols whose company attributes changed."""
    join_keys = list(BAR_KEY)
    existing_df = table.read()
    changed_years = changes.select(collect_set("year")).first()[0]
    changed_symbol_bars_df = existing_df.join(changed_symbols_df, "symbol", "semi")
    stale_df = changed_symbol_bars_df.union(
        existing_df.filter(col("year").isin(changed_years)).join(
            changes, join_keys, "semi"
        )
    )

    bars_df = changed_symbol_bars_df.join(changes, join_keys, "anti").drop(
        *sectors.PORTFOLIO_ATTRIBUTES
    )
    bars_df = bars_df.unionByName(
        daily.filter_priced_bars(changes), allowMissingColumns=True
    )
    updated_df = materialize(
        _to_table_schema(table, bars_df.join(companies_df, "symbol", "left")),
        "portfolio",
    )

    affected_partitions = table.partitions_of(
        stale_df.unionByName(updated_df, allowMissingColumns=True)
    )
    unchanged_df = (
        table.read_partitions(affected_partitions)
        .join(changed_symbols_df, "symbol", "anti")
        .join(changes, join_keys, "anti")
    )
    table.replace_partitions(
        affected_partitions,
        unchanged_df.unionByName(updated_df, allowMissingColumns=True),
    )


def _read_company_attributes(spark: SparkSession, dimension: str) -> DataFrame:
    dimension_df = read_stored(spark, dimension, layouts.COMPANY_DIMENSION_LAYOUT)
    return get_current_attributes(dimension_df, sectors.PORTFOLIO_ATTRIBUTES)


def _to_table_schema(table: BaseTable, df: DataFrame) -> DataFrame:
    if "sector_folder" in table.layout.partition_by:
        df = df.withColumn("sector_folder", layouts.sector_partition_value())
    return layouts.with_current_timestamp(layouts.with_month_columns(df)).select(
        table.layout.schema.names
    )
