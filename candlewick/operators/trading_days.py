"""Gap detection and filling for daily series. A trading day is a date on which any symbol has a bar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from candlewick.functions.numbers import positive_or_null
from candlewick.operators.daily import symbol_window


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each trading day with its ``day_number`` and the previous and next trading days.

    The calendar has one row per date, so it is small enough to broadcast regardless of bar count.
    """
    trade_dates = bars.select("trade_date").distinct()
    calendar = (
        trade_dates.agg(sort_array(collect_list("trade_date")).alias("days"))
        .select("days", posexplode("days").alias("day_number", "trade_date"))
        .withColumn("day_before", get("days", col("day_number") - 1))
        .withColumn("day_after", get("days", col("day_number") + 1))
    )
    return broadcast(calendar.drop("days"))


def find_missing_date_ranges(bars: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between each symbol's consecutive bars."""
    next_bar = lead(struct("day_number", "day_before")).over(symbol_window())
    days_to_next_bar = col("following.day_number") - col("day_number")
    return (
        bars.join(build_trading_calendar(bars), "trade_date")
        .withColumn("following", next_bar)
        .select(
            "symbol",
            col("day_after").alias("gap_start"),
            col("following.day_before").alias("gap_end"),
            (days_to_next_bar - 1).cast("long").alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill each symbol's series between its first and last bar, without look-ahead.

    Missing days use the previous close and zero volume. A missing or invalid open, high or low
    falls back to that day's close.
    """
    calendar = build_trading_calendar(bars)
    missing_days = lead("day_number").over(symbol_window()) - col("day_number") - 1
    is_observed = col("days_stale") == 0
    price_columns = [
        coalesce(when(is_observed, positive_or_null(col(name))), "close").alias(name)
        for name in ("open", "high", "low")
    ]
    return (
        bars.join(calendar, "trade_date")
        .withColumn("missed", coalesce(missing_days, lit(0)))
        .withColumn("days_stale", explode(sequence(lit(0), "missed")))
        .withColumn("day_number", col("day_number") + col("days_stale"))
        .drop("trade_date")
        .join(calendar, "day_number")
        .select(
            "symbol",
            "trade_date",
            *price_columns,
            "close",
            when(is_observed, col("volume")).otherwise(0).alias("volume"),
            "days_stale",
        )
    )
