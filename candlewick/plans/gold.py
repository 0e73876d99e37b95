"""Queries that publish the Gold tables, including the end-to-end daily pipeline."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlewick.functions.times import parse_timestamp
from candlewick.jobs import daily_run, gold, silver_prices
from candlewick.lake import Lake
from candlewick.operators.cleaning import get_latest_bars
from candlewick.operators.daily import DAILY_COLUMNS, METRIC_COLUMNS
from candlewick.operators.sectors import PORTFOLIO_COLUMNS
from candlewick.plans.companies import MERGE_DATE
from candlewick.plans.inputs import (
    read_clean_bronze_bars,
    export_json,
    create_dimension_table,
    create_history_table,
    read_typed_bronze_bars,
)
from candlewick.schemas import BAR_KEY
from candlewick.session import cached
from candlewick.sources.layouts import MONTH_PARTITION_COLUMNS
from candlewick.sources.readers import get_dataset_path, read_dataset, read_for_parsing
from candlewick.sources.store import CATALOG_PREFIX
from candlewick.workspace import materialize, create_scratch_dir, scratch_namespace

RUN_DATE = date(2025, 2, 20)
VERSION_TIMES = (
    datetime(2024, 12, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 2, 4, tzinfo=UTC),
)
READ_TIMES = (datetime(2024, 12, 15, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC))
FIRST_CATALOG_RUN = datetime(2024, 12, 1, tzinfo=UTC)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three Gold tables and return the portfolio table."""
    prices_path = get_dataset_path(data_dir, "ohlcv_history")
    dimension_path = get_dataset_path(data_dir, "company_dim")
    tables = gold.silver_to_gold(
        spark, prices_path, dimension_path, create_scratch_dir(spark, "gold")
    )
    return tables.portfolio.read().select(*PORTFOLIO_COLUMNS)


def gold_daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily prices with return, range and typical price, and return the table."""
    prices = read_dataset(spark, data_dir, "ohlcv_history")
    table = gold.publish_daily(prices, create_scratch_dir(spark, "gold"))
    return table.read().select(*DAILY_COLUMNS, *MONTH_PARTITION_COLUMNS)


def gold_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rolling volatility, average volume and RSI, and return the table."""
    prices = read_dataset(spark, data_dir, "ohlcv_history")
    return (
        gold.publish_metrics(prices, create_scratch_dir(spark, "gold"))
        .read()
        .select(*METRIC_COLUMNS)
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new bars into Silver, refresh the Gold metrics and return the recomputed rows."""
    silver_table = create_history_table(spark, data_dir)
    gold_root = create_scratch_dir(spark, "gold")
    gold.publish_metrics(silver_table.read(), gold_root)
    silver_prices.upsert_bars(
        read_clean_bronze_bars(spark, data_dir), silver_table.location
    )
    return gold.refresh_metrics(spark, silver_table.location, gold_root)


def gold_time_travel(
    spark: SparkSession,
    data_dir: str,
    version_times: Sequence[datetime] = VERSION_TIMES,
    read_times: Sequence[datetime] = READ_TIMES,
) -> DataFrame:
    """Publish daily table versions at ``version_times`` and return snapshots at ``read_times``."""
    gold_root = create_scratch_dir(spark, "gold")
    with cached(read_typed_bronze_bars(spark, data_dir)) as typed_bars:
        for timestamp in version_times:
            table = gold.publish_daily(
                get_latest_bars(typed_bars, as_of=timestamp),
                gold_root,
                version_time=timestamp,
            )

    def read_snapshot(read_time: datetime) -> DataFrame:
        return table.read_as_of(read_time).select(
            lit(read_time).alias("as_of"),
            *BAR_KEY,
            lit(table.version_at(read_time)).alias("version_time"),
            "close",
            "volume",
            "daily_return",
        )

    return reduce(DataFrame.unionByName, map(read_snapshot, read_times))


def daily_batch_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline on a lake seeded with earlier Bronze bars and the company dimension.

    Returns the portfolio table.
    """
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    export_json(spark, data_dir, "bronze_ohlcv", lake.bronze_price_archive)
    create_dimension_table(spark, data_dir, lake.company_dimension)
    feed = daily_run.VendorFeed.read(spark, data_dir)
    result = daily_run.run_daily_pipeline(feed, lake, run_date, retry_delay_seconds=1)
    return result.gold.portfolio.read().select(*PORTFOLIO_COLUMNS)


def catalog_table_publish(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_CATALOG_RUN
) -> DataFrame:
    """Publish Silver and Gold as catalog tables twice and return a SQL summary of each run.

    The first run loads prices ingested up to ``first_run``; the second sees all prices and profiles.
    """
    raw_bars = read_for_parsing(spark, data_dir, "bronze_ohlcv")
    in_first_run = (parse_timestamp(col("ingested_at")) <= lit(first_run)).eqNullSafe(
        True
    )
    with scratch_namespace(spark, "silver") as silver_db, scratch_namespace(
        spark, "gold"
    ) as gold_db:
        lake_root = create_scratch_dir(spark, "lake")
        lake = Lake(
            spark, lake_root, CATALOG_PREFIX + silver_db, CATALOG_PREFIX + gold_db
        )

        def publish(run_number: int, prices: DataFrame, run_date: date) -> DataFrame:
            prices.write.json(lake.bronze_price_archive, mode="append")
            daily_run.run_daily_pipeline(None, lake, run_date, retry_delay_seconds=1)
            summary = _summarize_catalog_tables(
                spark, {"silver": silver_db, "gold": gold_db}
            )
            return materialize(
                summary.select(lit(run_number).alias("run_no"), "*"), "census"
            )

        create_dimension_table(spark, data_dir, lake.company_dimension)
        first_summary = publish(1, raw_bars.filter(in_first_run), first_run.date())
        export_json(spark, data_dir, "bronze_company", lake.bronze_profiles)
        return first_summary.unionByName(
            publish(2, raw_bars.filter(~in_first_run), MERGE_DATE)
        )


def _summarize_catalog_tables(
    spark: SparkSession, namespaces: dict[str, str]
) -> DataFrame:
    def summarize_table(
        table: str, date_expr="trade_date", close_expr="close", sector_expr="NULL"
    ) -> DataFrame:
        layer, name = table.split(".")
        return spark.sql(
            f"""SELECT '{table}' AS table_name, symbol, count(*) AS row_count,
                       max({date_expr}) AS last_date, sum(CAST({close_expr} AS DOUBLE)) AS close_sum,
                       max(CAST({sector_expr} AS STRING)) AS sector
                FROM {namespaces[layer]}.{name} GROUP BY symbol"""
        )

    summaries = [
        summarize_table(
            "silver.company_dim", date_expr="effective_from", close_expr="NULL"
        ),
        summarize_table("silver.ohlcv"),
        summarize_table("gold.daily_ohlcv"),
        summarize_table("gold.rolling_metrics"),
        summarize_table("gold.portfolio_analytics", sector_expr="sector"),
    ]
    return reduce(DataFrame.unionByName, summaries)
