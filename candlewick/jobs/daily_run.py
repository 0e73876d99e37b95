"""The whole day's batch: ingestion, Silver, quality checks, Gold and reconciliation.

Every stage publishes atomically and can be repeated, so a run that stopped is completed by running
it again.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs import companies, controls, gold, ingestion, silver_prices
from candlewick.lake import GoldTables, Lake
from candlewick.session import run_concurrently
from candlewick.sources.filesystem import StoragePath
from candlewick.sources.readers import read_dataset, read_for_parsing

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 60.0


class StageError(RuntimeError):
    """A stage failed on every attempt."""


@dataclass(frozen=True)
class VendorFeed:
    """The logs of the day's calls to the vendor, and the symbols that are tracked."""

    price_pulls: DataFrame
    profile_pulls: DataFrame
    watchlist: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """The feed in a folder of datasets."""
        return cls(
            price_pulls=read_for_parsing(spark, data_dir, "vendor_history"),
            profile_pulls=read_for_parsing(spark, data_dir, "vendor_profiles"),
            watchlist=read_dataset(spark, data_dir, "watchlist"),
        )


@dataclass(frozen=True)
class DayResult:
    """What a finished run published and found."""

    gold: GoldTables
    checks: controls.ControlRun
    reconciliation: controls.ControlRun


def run_daily_pipeline(
    feed: VendorFeed | None,
    lake: Lake,
    run_date: date,
    gate: bool = False,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    since: date | None = None,
) -> DayResult:
    """Run all stages in dependency order. Without a ``feed``, start from what Bronze holds.

    With ``gate``, a failed check stops the run before Gold. With ``since``, Silver prices are
    reloaded only from that day's month on, and Gold is refreshed instead of rebuilt.
    """
    spark = lake.spark
    silver = lake.silver_prices
    dimension = lake.company_dimension

    def stage[Result](
        job: Callable[..., Result], *arguments: object, **options: object
    ) -> Result:
        return _run_with_retries(
            job.__name__, lambda: job(*arguments, **options), retry_delay_seconds
        )

    def load_prices() -> None:
        if feed:
            stage(
                ingestion.ingest_prices,
                feed.price_pulls,
                feed.watchlist,
                lake.bronze_prices,
            )
        stage(
            silver_prices.bronze_to_silver,
            spark,
            lake.price_sources(),
            silver,
            since=since,
        )

    def load_companies() -> None:
        profiles = lake.bronze_profiles
        if feed:
            stage(
                ingestion.ingest_profiles, feed.profile_pulls, feed.watchlist, profiles
            )
        if StoragePath(spark, profiles).exists():
            stage(companies.merge_profiles, spark, profiles, dimension, run_date)

    run_concurrently(spark, load_prices, load_companies)
    checks = stage(controls.check_prices, spark, silver, lake.check_results, run_date)
    if gate:
        checks.require_pass()
    publish = gold.refresh_gold if since else gold.silver_to_gold
    tables = stage(publish, spark, silver, dimension, lake.gold)
    layers = lake.price_sources(), silver, tables.daily.location
    reconciled = stage(
        controls.reconcile_layers, spark, *layers, lake.reconciliation_results
    )
    return DayResult(tables, checks, reconciled)


def _run_with_retries[Result](
    name: str, attempt: Callable[[], Result], delay_seconds: float
) -> Result:
    for _ in range(MAX_RETRIES):
        try:
            return attempt()
        except Exception:
            log.exception("Stage %s failed and is tried again", name)
            time.sleep(delay_seconds)
    try:
        return attempt()
    except Exception as error:
        raise StageError(f"stage {name} failed {MAX_RETRIES + 1} times") from error
