"""Per-symbol risk measures: beta, drawdown and value at risk."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    broadcast,
    col,
    covar_pop,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from candlewick.operators.daily import (
    expanding_window,
    trailing_window,
    collect_return_series,
    select_returns,
    symbol_window,
    full_history_window,
)
from candlewick.schemas import BAR_KEY


def get_benchmark_returns(bars: DataFrame, benchmark: str) -> DataFrame:
    """Return the benchmark's daily returns. One symbol's series is small enough to broadcast."""
    returns = select_returns(bars.filter(col("symbol") == benchmark))
    return broadcast(
        returns.drop("symbol").withColumnRenamed("daily_return", "benchmark_return")
    )


def compute_rolling_beta(bars: DataFrame, benchmark: str, days: int = 60) -> DataFrame:
    """Compute beta and correlation over the last ``days`` dates shared with the benchmark."""
    window = trailing_window(days)
    moments = (
        select_returns(bars.filter(col("symbol") != benchmark))
        .join(get_benchmark_returns(bars, benchmark), "trade_date")
        .select(
            *BAR_KEY,
            row_number().over(symbol_window()).alias("common_days"),
            covar_pop("daily_return", "benchmark_return")
            .over(window)
            .alias("covariance"),
            var_pop("daily_return").over(window).alias("variance"),
            var_pop("benchmark_return").over(window).alias("benchmark_variance"),
        )
    )
    stddev_product = sqrt("variance") * sqrt("benchmark_variance")
    return moments.filter(col("common_days") >= days).select(
        *BAR_KEY,
        try_divide("covariance", "benchmark_variance").alias("beta"),
        try_divide("covariance", stddev_product).alias("correlation"),
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    peak, trough = col("peak"), col("worst")
    # The minimum of this struct is the largest drawdown, with ties broken by earliest date.
    drawdown_sort_key = struct((-col("drawdown")).alias("depth"), "trade_date", "peak")
    has_recovered = (col("trade_date") > trough["trade_date"]) & (
        col("close") >= trough["peak"]["close"]
    )
    return (
        bars.withColumn(
            "peak", F.max(struct("close", "trade_date")).over(expanding_window())
        )
        .withColumn("drawdown", (peak["close"] - col("close")) / peak["close"])
        .withColumn(
            "worst",
            F.min(when(col("drawdown") > 0, drawdown_sort_key)).over(
                full_history_window()
            ),
        )
        .groupBy("symbol")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.max(trough["peak"]["trade_date"]).alias("peak_date"),
            F.max(trough["trade_date"]).alias("trough_date"),
            F.min(when(has_recovered, col("trade_date"))).alias("recovery_date"),
            max_by("drawdown", "trade_date").alias("current_drawdown"),
        )
    )


def compute_value_at_risk(
    bars: DataFrame, days: int = 252, tail_share: float = 0.05
) -> DataFrame:
    """Compute historical VaR and expected shortfall from the ``days`` returns before each bar."""
    tail_size = math.ceil(round(days * tail_share, 9))
    position = col("position")
    lookback_returns = F.slice("returns", position - days + 1, days)
    threshold = col("tail")[tail_size - 1]
    tail_sum = aggregate("tail", lit(0.0), lambda acc, x: acc + x)
    return (
        collect_return_series(bars)
        .filter(size("returns") > days)
        .withColumn("returns", array_compact("returns"))
        .withColumn("position", explode(sequence(lit(days), size("returns") - 1)))
        .select(
            "symbol",
            date_from_unix_date(get("days", position)).alias("trade_date"),
            get("returns", position).alias("daily_return"),
            F.slice(sort_array(lookback_returns), 1, tail_size).alias("tail"),
        )
        .select(
            *BAR_KEY,
            "daily_return",
            (0 - threshold).alias("var_95"),
            greatest(0 - tail_sum / tail_size, 0 - threshold).alias(
                "expected_shortfall"
            ),
            (col("daily_return") < threshold).alias("is_breach"),
        )
    )
