"""Aggregation of ticks into bars, sessions and volume profiles.

Ticks are first aggregated per symbol and interval, which reduces skew from high-volume symbols
before the shuffle. Window functions then run over intervals, so partition size is bounded by the
time range rather than the tick count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from candlewick.functions.numbers import annualise
from candlewick.functions.times import (
    MINUTE,
    floor_time,
    millis_between,
    slot_of_day,
    utc_date,
)
from candlewick.operators.ticks import TICK_ORDER, is_regular_session, trade_aggregates
from candlewick.schemas import BAR_KEY, PRICE_COLUMNS

BAR_MEASURES = (*PRICE_COLUMNS, "volume", "vwap", "tick_count")
SESSION_GAP_SECONDS = 5 * MINUTE


def build_bars(
    ticks: DataFrame, interval: Column, order: Sequence[str] = TICK_ORDER
) -> DataFrame:
    """Build one bar per symbol and ``interval``, using ``order`` to pick the open and close."""
    trade = struct(*order, "price")
    bars = ticks.groupBy("symbol", interval).agg(
        F.min(trade)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade)["price"].alias("close"),
        *trade_aggregates(),
    )
    return bars.withColumn("vwap", try_divide("traded_value", "volume"))


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC day, with VWAP computed from individual trades."""
    bars = build_bars(ticks, utc_date("event_timestamp").alias("trade_date"))
    return bars.select(*BAR_KEY, *BAR_MEASURES)


def build_gap_filled_bars(ticks: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Build bars from each day's first trade to its last, forward-filling gaps with the close."""
    start_seconds = unix_seconds("bar_start")
    intraday_window = Window.partitionBy("symbol", utc_date("bar_start")).orderBy(
        "bar_start"
    )
    gap_seconds = coalesce(
        lead(start_seconds).over(intraday_window) - start_seconds - seconds, lit(0)
    )
    has_trades = col("offset") == 0

    def fill_gap(name: str, fill_value: Column) -> Column:
        return when(has_trades, col(name)).otherwise(fill_value).alias(name)

    return (
        build_bars(ticks, floor_time("event_timestamp", seconds).alias("bar_start"))
        .withColumn("quiet_seconds", gap_seconds)
        .withColumn("offset", explode(sequence(lit(0), "quiet_seconds", lit(seconds))))
        .select(
            "symbol",
            timestamp_seconds(start_seconds + col("offset")).alias("bar_start"),
            *[fill_gap(name, col("close")) for name in PRICE_COLUMNS],
            *[fill_gap(name, lit(0)) for name in ("volume", "tick_count")],
        )
    )


def compute_realized_volatility(
    ticks: DataFrame, seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute annualised volatility per symbol and day from regular-session bar log returns."""
    intraday_window = Window.partitionBy(*BAR_KEY).orderBy("bar_start")
    log_return = log(col("close") / lag("close").over(intraday_window))
    interval = floor_time("event_timestamp", seconds).alias("bar_start")
    return (
        build_bars(ticks.filter(is_regular_session()), interval)
        .withColumn("trade_date", utc_date("bar_start"))
        .withColumn("squared_return", log_return**2)
        .groupBy(*BAR_KEY)
        .agg(
            count("squared_return").alias("return_count"),
            annualise(sqrt(F.sum("squared_return"))).alias("realized_vol"),
        )
    )


def compute_volume_profile(ticks: DataFrame, seconds: int = 30 * MINUTE) -> DataFrame:
    """Compute each time slot's share of a symbol's daily volume, averaged over its trading days."""
    slot_volumes = (
        ticks.filter(col("volume") > 0)
        .groupBy(
            "symbol",
            utc_date("event_timestamp").alias("trade_date"),
            slot_of_day("event_timestamp", seconds).alias("slot"),
        )
        .agg(F.sum("volume").alias("volume"))
        .repartition("symbol")
    )
    symbol_window = Window.partitionBy("symbol")
    volume_share = col("volume") / F.sum("volume").over(Window.partitionBy(*BAR_KEY))
    # Each day's volume shares sum to 1, so their total per symbol is its number of trading days.
    day_count = F.round(F.sum("shares").over(symbol_window))
    return (
        slot_volumes.withColumn("share", volume_share)
        .groupBy("symbol", "slot")
        .agg(F.sum("volume").alias("volume"), F.sum("share").alias("shares"))
        .withColumn("mean_share", col("shares") / day_count)
        .withColumn(
            "cumulative_share", F.sum("mean_share").over(symbol_window.orderBy("slot"))
        )
        .drop("shares")
    )


def build_partial_sessions(
    ticks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate ticks into partial sessions, one per symbol and ``gap_seconds`` interval.

    Ticks in the same interval are within the gap of each other, so they always share a session.
    """
    interval = floor_time("event_timestamp", gap_seconds).alias("interval")
    partial_sessions = ticks.groupBy("symbol", interval).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        *trade_aggregates(),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    )
    return partial_sessions.drop("interval", "traded_value")


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each symbol's partial or existing sessions that are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("symbol").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        millis_between(previous_end, "session_start") <= gap_seconds * 1000
    )
    return (
        sessions.withColumn(
            "opening", when(is_continuation, None).otherwise(col("session_start"))
        )
        .withColumn("opening", F.max("opening").over(window))
        .groupBy("symbol", col("opening").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("tick_count").alias("tick_count"),
            F.sum("volume").alias("volume"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
    )
