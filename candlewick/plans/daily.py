"""Analytics on daily bars: signals, calendars, sectors, risk and studies."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import daily, risk, sectors, smoothing, studies, trading_days
from candlewick.plans.inputs import BENCHMARK, read_history_bars
from candlewick.sources.readers import read_dataset


def momentum_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overbought and oversold signals, and volume relative to its moving average."""
    return daily.compute_momentum_signals(read_history_bars(spark, data_dir))


def ohlcv_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and yearly bars with their returns."""
    return daily.resample_bars(read_history_bars(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, exponentially weighted volatility and Wilder's RSI."""
    return smoothing.compute_smoothed_indicators(read_history_bars(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing trading days to backfill for each symbol."""
    return trading_days.find_missing_date_ranges(read_history_bars(spark, data_dir))


def ohlcv_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily series with gaps forward-filled."""
    return trading_days.fill_gaps(read_history_bars(spark, data_dir))


def portfolio_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the company attributes in effect on its trade date."""
    return sectors.build_point_in_time_portfolio(
        *_read_bars_and_dimension(spark, data_dir)
    )


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's share of daily traded value."""
    return sectors.compute_sector_exposure(*_read_bars_and_dimension(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each sector, with advancers and decliners."""
    return sectors.compute_sector_index(*_read_bars_and_dimension(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return sectors.find_top_movers(*_read_bars_and_dimension(spark, data_dir))


def rolling_benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 60-day beta and correlation against the benchmark fund."""
    return risk.compute_rolling_beta(read_history_bars(spark, data_dir), BENCHMARK)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery."""
    return risk.compute_max_drawdown(read_history_bars(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 95% value at risk (VaR) and expected shortfall, and flag VaR breaches."""
    return risk.compute_value_at_risk(read_history_bars(spark, data_dir))


def rsi_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an RSI strategy (buy when oversold, sell when overbought) and return its trades."""
    return studies.backtest_rsi_strategy(read_history_bars(spark, data_dir))


def reclassification_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess returns over the benchmark around each sector reclassification."""
    return studies.compute_reclassification_returns(
        *_read_bars_and_dimension(spark, data_dir), BENCHMARK
    )


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols into quintiles by past return and compute each quintile's monthly return."""
    return studies.compute_momentum_quintiles(read_history_bars(spark, data_dir))


def _read_bars_and_dimension(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_history_bars(spark, data_dir), read_dataset(
        spark, data_dir, "company_dim"
    )
