"""Signal performance studies: an RSI backtest, an event study and momentum quintiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    trunc,
)

from candlewick.functions.numbers import relative_change
from candlewick.functions.times import month_index
from candlewick.operators.as_of import with_point_in_time_attributes
from candlewick.operators.daily import (
    OVERBOUGHT,
    OVERSOLD,
    RSI_WINDOW,
    relative_strength_index,
    symbol_window,
    with_returns,
)
from candlewick.operators.ordering import (
    compute_range_blocks,
    running_sum,
    with_running_aggregates,
)
from candlewick.operators.risk import get_benchmark_returns
from candlewick.schemas import BAR_KEY
from candlewick.workspace import materialize


def backtest_rsi_strategy(
    bars: DataFrame, buy_below: float = OVERSOLD, sell_above: float = OVERBOUGHT
) -> DataFrame:
    """Return the trades made by buying when oversold and selling when overbought.

    The position depends only on the latest signal, so a trade occurs wherever a signal differs
    from the previous one and no sequential simulation is needed.
    """
    window, rsi = symbol_window(), col("rsi")
    signals = with_returns(bars).withColumns(
        {
            "rsi": relative_strength_index(min_bars=RSI_WINDOW + 1),
            "bar_number": row_number().over(window),
        }
    )
    position_changes = (
        signals.filter((rsi < buy_below) | (rsi > sell_above))
        .withColumn("is_buy", rsi < buy_below)
        .withColumn("was_holding", lag("is_buy", default=False).over(window))
        .filter(col("is_buy") != col("was_holding"))
        .withColumn(
            "sale", lead(struct("trade_date", "close", "bar_number")).over(window)
        )
    )
    exit_bar = col("sale")
    return position_changes.filter("is_buy").select(
        "symbol",
        col("trade_date").alias("entry_date"),
        col("close").alias("entry_price"),
        exit_bar["trade_date"].alias("exit_date"),
        exit_bar["close"].alias("exit_price"),
        (exit_bar["bar_number"] - col("bar_number")).alias("bars_held"),
        relative_change(exit_bar["close"], col("close")).alias("trade_return"),
    )


def compute_reclassification_returns(
    bars: DataFrame, dimension: DataFrame, benchmark: str, window_bars: int = 5
) -> DataFrame:
    """Sum benchmark-excess returns over ``window_bars`` bars on either side of a sector change."""
    reclassified = (
        dimension.groupBy("symbol")
        .agg((F.min("sector") != F.max("sector")).alias("has_moved"))
        .filter("has_moved")
    )
    candidates = with_returns(bars.join(reclassified, "symbol", "left_semi"))
    window = symbol_window()
    excess_return = col("daily_return") - col("benchmark_return")
    return (
        with_point_in_time_attributes(
            candidates.select(*BAR_KEY, "daily_return"), dimension, ["sector"]
        )
        .join(get_benchmark_returns(bars, benchmark), "trade_date", "left")
        .select(
            "symbol",
            col("trade_date").alias("event_date"),
            lag("sector").over(window).alias("old_sector"),
            col("sector").alias("new_sector"),
            F.sum(excess_return)
            .over(window.rowsBetween(-window_bars, -1))
            .alias("excess_before"),
            F.sum(excess_return)
            .over(window.rowsBetween(0, window_bars - 1))
            .alias("excess_after"),
        )
        .filter(col("old_sector") != col("new_sector"))
    )


def compute_momentum_quintiles(bars: DataFrame, formation_months: int = 6) -> DataFrame:
    """Rank symbols monthly into quintiles by past return, and average their next-month returns."""
    monthly_window = Window.partitionBy("symbol").orderBy(month_index("month_start"))

    def lagged_close(months: int) -> Column:
        return F.max("close").over(monthly_window.rangeBetween(-months, -months))

    monthly_closes = bars.groupBy(
        "symbol", trunc("trade_date", "month").alias("month_start")
    ).agg(max_by("close", "trade_date").alias("close"))
    scores = monthly_closes.select(
        "month_start",
        "symbol",
        (lagged_close(1) / lagged_close(1 + formation_months) - 1).alias("momentum"),
        (col("close") / lagged_close(1) - 1).alias("outcome"),
    )
    scores = materialize(scores.filter(col("momentum").isNotNull()), "momentum")

    # Each month contains every symbol, so rank in range blocks to avoid one large window partition.
    ranked = with_running_aggregates(
        scores,
        {"rank": running_sum(lit(1))},
        group=["month_start"],
        order=["momentum", "symbol"],
        blocks=compute_range_blocks(scores, ["month_start", "momentum", "symbol"]),
    )
    monthly_counts = scores.groupBy("month_start").agg(count("*").alias("size"))
    quintile = floor(5 * (col("rank") - 1) / col("size")).cast("int") + 1
    return (
        ranked.join(monthly_counts, "month_start")
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            count("*").alias("members"),
            avg("momentum").alias("mean_momentum"),
            avg("outcome").alias("mean_return"),
        )
    )
