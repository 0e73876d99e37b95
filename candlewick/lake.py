"""Data lake table locations and SQL view registration."""

from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from candlewick.sources import layouts
from candlewick.sources.catalog import open_table, join_location
from candlewick.sources.filesystem import StoragePath
from candlewick.sources.readers import is_file_sink_output, read_landing
from candlewick.sources.store import BaseTable, TableNotFound
from candlewick.sources.table import Table


@dataclass(frozen=True)
class GoldTables:
    """The price tables in a Gold directory or catalog namespace."""

    spark: SparkSession
    root: str

    @property
    def daily(self) -> BaseTable:
        """Daily prices with return, range and typical price."""
        return open_table(
            self.spark,
            join_location(self.root, "daily_ohlcv"),
            layouts.GOLD_DAILY_LAYOUT,
        )

    @property
    def metrics(self) -> BaseTable:
        """Rolling volatility, average volume and RSI."""
        return open_table(
            self.spark,
            join_location(self.root, "rolling_metrics"),
            layouts.GOLD_METRICS_LAYOUT,
        )

    @property
    def portfolio(self) -> BaseTable:
        """Prices and risk metrics with current company attributes."""
        location = join_location(self.root, "portfolio_analytics")
        return open_table(self.spark, location, layouts.GOLD_PORTFOLIO_LAYOUT)

    @property
    def companies(self) -> BaseTable:
        """Snapshot of the portfolio table's company attributes, used to detect changes on refresh."""
        location = join_location(self.root, "portfolio_companies")
        return open_table(self.spark, location, layouts.GOLD_COMPANIES_LAYOUT)


def get_outcomes_location(bronze: str) -> str:
    """Return the location of a Bronze table's ingestion outcomes, recorded per run and symbol."""
    return f"{bronze.rstrip('/')}_outcomes"


class Lake:
    """The table locations of a data lake.

    ``silver`` and ``gold`` override those layers' locations, e.g. with the namespace ``catalog:gold``.
    ``bronze_price_archive`` holds JSON price records from other sources. If it exists, its records
    are cleaned together with the vendor's.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silver: str | None = None,
        gold: str | None = None,
    ):
        silver = silver or f"{root}/silver"
        self.gold = gold or f"{root}/gold"
        self.spark = spark
        self.bronze_prices = f"{root}/bronze/ohlcv"
        self.bronze_price_archive = f"{root}/bronze/ohlcv_archive"
        self.bronze_profiles = f"{root}/bronze/company"
        self.bronze_ticks = f"{root}/bronze/ticks"
        self.tick_landing = f"{root}/bronze/tick_landing"
        self.dead_letters = f"{root}/bronze/dead_letters"
        self.silver_prices = join_location(silver, "ohlcv")
        self.silver_ticks = join_location(silver, "ticks")
        self.rejected_ticks = join_location(silver, "ticks_rejected")
        self.company_dimension = join_location(silver, "company_dim")
        self.check_results = join_location(silver, "dq_results")
        self.minute_bars = join_location(self.gold, "minute_bars")
        self.reconciliation_results = join_location(self.gold, "reconciliation_summary")

    def price_sources(self) -> list[str]:
        """Return the Bronze source paths for the Silver price table."""
        paths = (self.bronze_prices, self.bronze_price_archive)
        existing_paths = [
            path for path in paths if StoragePath(self.spark, path).exists()
        ]
        return existing_paths or [self.bronze_prices]

    def tables(self) -> dict[str, BaseTable]:
        """Return the lake's tables keyed by view name, whether or not they exist yet."""
        table_specs = {
            "bronze_ohlcv": (self.bronze_prices, layouts.BRONZE_PRICES_LAYOUT),
            "bronze_ohlcv_outcomes": (
                get_outcomes_location(self.bronze_prices),
                layouts.PULL_OUTCOMES_LAYOUT,
            ),
            "bronze_company": (self.bronze_profiles, layouts.BRONZE_PROFILES_LAYOUT),
            "bronze_company_outcomes": (
                get_outcomes_location(self.bronze_profiles),
                layouts.PULL_OUTCOMES_LAYOUT,
            ),
            "bronze_ticks": (self.bronze_ticks, layouts.BRONZE_TICKS_LAYOUT),
            "silver_ohlcv": (self.silver_prices, layouts.SILVER_PRICES_LAYOUT),
            "silver_ticks": (self.silver_ticks, layouts.SILVER_TICKS_LAYOUT),
            "silver_ticks_rejected": (
                self.rejected_ticks,
                layouts.REJECTED_TICKS_LAYOUT,
            ),
            "silver_company_dim": (
                self.company_dimension,
                layouts.COMPANY_DIMENSION_LAYOUT,
            ),
            "silver_dq_results": (self.check_results, layouts.CHECK_RESULTS_LAYOUT),
            "gold_minute_bars": (self.minute_bars, layouts.LIVE_BARS_LAYOUT),
            "gold_reconciliation_summary": (
                self.reconciliation_results,
                layouts.RECONCILIATION_RESULTS_LAYOUT,
            ),
        }
        gold = GoldTables(self.spark, self.gold)
        return {
            name: open_table(self.spark, *spec) for name, spec in table_specs.items()
        } | {
            "gold_daily_ohlcv": gold.daily,
            "gold_rolling_metrics": gold.metrics,
            "gold_portfolio_analytics": gold.portfolio,
        }

    def register_views(
        self, as_of: datetime | None = None, suffix: str = ""
    ) -> list[str]:
        """Register the published tables as temporary views, optionally time traveling to ``as_of``.

        Use ``suffix`` to register several points in time side by side. Return the view names.
        """
        views = {}
        for name, table in self.tables().items():
            with suppress(TableNotFound):
                if as_of:
                    views[name] = Table(
                        self.spark, table.location, table.layout
                    ).read_as_of(as_of)
                else:
                    views[name] = table.read()
        if not as_of and is_file_sink_output(self.spark, self.tick_landing):
            views["bronze_tick_landing"] = read_landing(self.spark, self.tick_landing)
        for name, df in views.items():
            df.createOrReplaceTempView(name + suffix)
        return [name + suffix for name in views]
