"""Returns and rolling metrics for daily bars.

A symbol has at most one bar per day, so its row count is bounded and windows partitioned by symbol
cannot skew. All windows here share a partitioning and ordering, so they need one shuffle and sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from candlewick.functions.numbers import (
    annualise,
    finite_or_null,
    is_positive,
    positive_or_null,
    relative_change,
)
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS

SHORT_WINDOW = 7
LONG_WINDOW = 30
RSI_WINDOW = 14
OVERSOLD = 30
OVERBOUGHT = 70

DAILY_COLUMNS = (
    *BAR_KEY,
    *BAR_VALUE_COLUMNS,
    "daily_return",
    "price_range",
    "vwap_approx",
    "ingested_at",
)
METRIC_COLUMNS = (
    *BAR_KEY,
    "close",
    "daily_return",
    "vol_7d",
    "vol_30d",
    "avg_vol_7d",
    "avg_vol_30d",
    "rsi_14",
)


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def trailing_window(window_size: int) -> WindowSpec:
    """Return a window over the current bar and up to ``window_size - 1`` preceding bars."""
    return symbol_window().rowsBetween(1 - window_size, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over the current bar and all preceding bars."""
    return symbol_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window() -> WindowSpec:
    """Return a window over all of a symbol's bars."""
    return symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def filter_priced_bars(prices: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive close."""
    return prices.filter(is_positive(col("close")))


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``, the relative change from the previous close, regardless of date gaps."""
    previous_close = lag("close").over(symbol_window())
    return bars.withColumn(
        "daily_return", relative_change(col("close"), previous_close)
    )


def select_returns(bars: DataFrame) -> DataFrame:
    """Select the symbol, date and daily return of each bar, dropping null returns."""
    returns_df = with_returns(bars).select(*BAR_KEY, "daily_return")
    return returns_df.filter(col("daily_return").isNotNull())


def collect_return_series(bars: DataFrame) -> DataFrame:
    """Collect each symbol's ``returns`` and ``days`` (since the epoch) into date-ordered arrays."""
    point = struct(unix_date("trade_date").alias("day"), "daily_return")
    points = sort_array(collect_list(point)).alias("points")
    series_df = select_returns(bars).groupBy("symbol").agg(points)
    return series_df.select(
        "symbol",
        col("points.day").alias("days"),
        col("points.daily_return").alias("returns"),
    )


def volatility(window_size: int) -> Column:
    """Return the annualised sample standard deviation of the last ``window_size`` bars' returns."""
    return annualise(stddev_samp("daily_return").over(trailing_window(window_size)))


def average_volume(window_size: int) -> Column:
    """Return the mean volume of the last ``window_size`` bars, rounded to an integer."""
    return F.round(avg("volume").over(trailing_window(window_size))).try_cast("long")


def relative_strength_index(window_size: int = RSI_WINDOW, min_bars: int = 1) -> Column:
    """Return the relative strength index (RSI), using unsmoothed sums of gains and losses.

    The RSI is 100 if the window has no losses, and null until the symbol has ``min_bars`` bars.
    """
    daily_return = col("daily_return")
    gains = F.sum(greatest(daily_return, lit(0.0))).over(trailing_window(window_size))
    losses = F.sum(greatest(-daily_return, lit(0.0))).over(trailing_window(window_size))
    rsi = coalesce(F.round(100 - 100 / (1 + try_divide(gains, losses)), 2), lit(100.0))
    if min_bars > 1:
        return when(row_number().over(symbol_window()) >= min_bars, rsi)
    return rsi


def with_daily_measures(bars: DataFrame) -> DataFrame:
    """Add the daily return, the high-low range and the typical price (as ``vwap_approx``)."""
    high = col("high")
    low = col("low")
    close = col("close")
    finite_prices = {
        name: finite_or_null(col(name)) for name in ("open", "high", "low")
    }
    return with_returns(bars.withColumns(finite_prices)).withColumns(
        {"price_range": high - low, "vwap_approx": F.round((high + low + close) / 3, 4)}
    )


def with_rolling_metrics(bars_with_returns: DataFrame) -> DataFrame:
    """Add volatility and average volume over the short and long windows, plus the RSI."""
    return bars_with_returns.withColumns(
        {
            "vol_7d": F.round(volatility(SHORT_WINDOW), 6),
            "vol_30d": F.round(volatility(LONG_WINDOW), 6),
            "avg_vol_7d": average_volume(SHORT_WINDOW),
            "avg_vol_30d": average_volume(LONG_WINDOW),
            "rsi_14": relative_strength_index(),
        }
    )


def compute_rolling_metrics(bars: DataFrame) -> DataFrame:
    """Compute the Gold-layer metrics for every bar."""
    return with_rolling_metrics(with_returns(bars)).select(*METRIC_COLUMNS)


def recompute_affected_bars(prices: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute daily measures and metrics for the bars whose windows include a changed row.

    A changed row without a close marks a deleted bar. Unchanged symbols are skipped, and metrics
    are only computed from one long window before each change to one long window after it.
    """
    window = symbol_window()
    change_count = col("changes")
    changed_symbols_df = prices.filter(is_changed).select("symbol").distinct()
    change_counts_df = prices.join(
        changed_symbols_df, "symbol", "left_semi"
    ).withColumn("changes", count_if(is_changed).over(expanding_window()))
    count_before_window = lag(change_count, LONG_WINDOW + 1, 0).over(window)
    count_through_next_window = coalesce(
        lead(change_count, LONG_WINDOW).over(window),
        F.max(change_count).over(full_history_window()),
    )
    flags = {
        "is_affected": change_count > count_before_window,
        "is_needed": count_through_next_window > count_before_window,
    }
    required_bars_df = (
        filter_priced_bars(change_counts_df).withColumns(flags).filter("is_needed")
    )
    metrics_df = with_rolling_metrics(with_daily_measures(required_bars_df))
    return metrics_df.filter("is_affected").drop("changes", *flags)


def compute_momentum_signals(bars: DataFrame) -> DataFrame:
    """Compute overbought/oversold signals and the ratio of volume to its rolling average."""
    rsi = col("rsi_14")
    signal = when(rsi > OVERBOUGHT, "OVERBOUGHT").when(rsi < OVERSOLD, "OVERSOLD")
    return with_rolling_metrics(with_returns(bars)).select(
        *BAR_KEY,
        "rsi_14",
        signal.otherwise("NEUTRAL").alias("signal"),
        "avg_vol_30d",
        try_divide("volume", "avg_vol_30d").alias("volume_ratio"),
    )


def resample_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("WEEK", "MONTH", "YEAR")
) -> DataFrame:
    """Resample daily bars to calendar periods and add the period-over-period return."""
    period_keys = [
        struct(
            lit(period).alias("period"),
            trunc("trade_date", period).alias("period_start"),
        )
        for period in periods
    ]
    resampled_df = (
        bars.select("*", inline(array(period_keys)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            min_by("open", when(is_positive(col("open")), col("trade_date"))).alias(
                "open"
            ),
            F.max(positive_or_null(col("high"))).alias("high"),
            F.min(positive_or_null(col("low"))).alias("low"),
            max_by("close", "trade_date").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("trading_days"),
        )
    )
    previous_close = lag("close").over(
        Window.partitionBy("symbol", "period").orderBy("period_start")
    )
    return resampled_df.withColumn(
        "period_return", relative_change(col("close"), previous_close)
    )
