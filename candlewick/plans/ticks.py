"""Tick analytics queries: bars, quotes, running metrics and feed health."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import feed_health, microstructure, tick_bars
from candlewick.operators.ticks import filter_priced_ticks, impute_quotes
from candlewick.plans.inputs import BENCHMARK, silver_ticks
from candlewick.sources.readers import read_dataset


def tick_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into daily bars with an exact VWAP."""
    return tick_bars.build_daily_bars(silver_ticks(spark, data_dir))


def tick_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled five-minute bars for each symbol and day."""
    return tick_bars.build_gap_filled_bars(silver_ticks(spark, data_dir))


def tick_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's annualised realized volatility from five-minute returns."""
    return tick_bars.compute_realized_volatility(silver_ticks(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's average share of daily volume per half-hour slot."""
    return tick_bars.compute_volume_profile(silver_ticks(spark, data_dir))


def quote_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ticks, imputing missing or invalid quotes from the trade price."""
    return impute_quotes(silver_ticks(spark, data_dir))


def tick_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spread, volume share and buy/sell volume by venue."""
    return microstructure.summarize_liquidity_by_venue(silver_ticks(spark, data_dir))


def tick_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with the day's running VWAP, volume, high and low."""
    return microstructure.compute_running_vwap(
        silver_ticks(spark, data_dir), _read_priced_ticks(spark, data_dir)
    )


def tick_asof_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to the benchmark fund's latest price."""
    ticks = silver_ticks(spark, data_dir)
    return microstructure.with_benchmark_price(
        ticks, BENCHMARK, _read_priced_ticks(spark, data_dir)
    )


def tick_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price is an outlier relative to neighbouring trades."""
    return microstructure.find_price_outliers(
        silver_ticks(spark, data_dir), _read_priced_ticks(spark, data_dir)
    )


def tick_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a minute in each venue's feed during regular trading."""
    return feed_health.find_feed_gaps(_read_bronze_ticks(spark, data_dir))


def tick_arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order tick arrivals per venue and day."""
    return feed_health.measure_event_lateness(_read_bronze_ticks(spark, data_dir))


def approx_tick_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value quantiles per symbol and day."""
    return feed_health.estimate_trade_value_quantiles(silver_ticks(spark, data_dir))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tick and symbol counts per venue and day, with totals."""
    return feed_health.estimate_distinct_counts(_read_bronze_ticks(spark, data_dir))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols that account for at least 1% of a day's ticks."""
    return feed_health.find_heavy_hitters(_read_bronze_ticks(spark, data_dir))


def _read_bronze_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bronze_ticks")


def _read_priced_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_priced_ticks(_read_bronze_ticks(spark, data_dir))
