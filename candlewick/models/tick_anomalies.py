"""Detect anomalous minutes of trading by scoring them against per-symbol baselines.

Fixed rules catch a price of zero. They miss a plausible price that is far from its neighbours, or a
spread, trade size or tick rate that would be normal for another symbol. Baselines are estimated
from the median and an upper quantile, which are robust to the anomalies themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from candlewick.functions.times import MINUTE, floor_time, utc_date
from candlewick.operators.ticks import has_valid_quote, traded_volume

# Signals are log-transformed. Their scale has a floor so that tiny changes in a low-variance symbol
# are not flagged as anomalies.
SIGNALS = ("price", "spread", "size", "pace")
_MIN_SCALE = 0.4
_BASELINE_STATS = ("centre", "scale")

# Scale is estimated from the distance between the median and this quantile, which is 1.2816
# standard deviations for a normal distribution.
_UPPER_QUANTILE = 0.9
_UPPER_QUANTILE_Z_SCORE = 1.2816

# With this many minutes of data, a symbol's own statistics and the market prior have equal weight.
_PRIOR_MINUTES = 5

_BASIS_POINTS = 10_000


def aggregate_ticks_by_minute(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and the maximum price move, spread and volume per symbol and minute.

    The move is the absolute deviation from the rolling median price of the surrounding minutes.
    """
    bid, ask = col("bid"), col("ask")
    spread_bps = when(has_valid_quote(), 2 * _BASIS_POINTS * (ask - bid) / (ask + bid))
    minute_start = floor_time("event_timestamp", MINUTE).alias("minute_start")
    minute_stats = ticks.groupBy("symbol", minute_start).agg(
        count("*").alias("tick_count"),
        F.max(spread_bps).alias("max_spread_bps"),
        F.max(traded_volume()).alias("max_volume"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        avg(log("price")).alias("level"),
    )
    day_window = Window.partitionBy("symbol", utc_date("minute_start")).orderBy(
        "minute_start"
    )
    sorted_levels = sort_array(
        collect_list("level").over(day_window.rowsBetween(-2, 2))
    )
    median_level = get("levels", shiftright(size("levels"), 1))
    move_bps = _BASIS_POINTS * greatest(
        log("high") - median_level, median_level - log("low"), lit(0.0)
    )
    with_move = minute_stats.withColumn("levels", sorted_levels).withColumn(
        "max_move_bps", move_bps
    )
    return with_move.drop("low", "high", "level", "levels")


def fit_baselines(minute_stats: DataFrame) -> DataFrame:
    """Estimate the ``centre`` and ``scale`` of each signal per symbol.

    Estimates are shrunk towards the market average, more strongly for symbols with little data.
    """
    symbol_stats = minute_stats.groupBy("symbol").agg(
        *[
            _signal_stats(signal).alias(name)
            for name, signal in _signal_columns().items()
        ]
    )
    averages = [
        struct(*[avg(col(name)[stat]).alias(stat) for stat in _BASELINE_STATS]).alias(
            name
        )
        for name in SIGNALS
    ]
    market_stats = symbol_stats.select(struct(*averages)).scalar()

    def build_baseline(name: str) -> Column:
        observed = col(name)
        prior = col("market")[name]
        weight = observed["minutes"] / (observed["minutes"] + _PRIOR_MINUTES)
        centre, scale = (
            coalesce(weight * observed[stat] + (1 - weight) * prior[stat], prior[stat])
            for stat in _BASELINE_STATS
        )
        return struct(
            centre.alias("centre"), greatest(scale, lit(_MIN_SCALE)).alias("scale")
        )

    baseline_columns = [build_baseline(name).alias(f"{name}_habit") for name in SIGNALS]
    return symbol_stats.withColumn("market", market_stats).select(
        "symbol", *baseline_columns
    )


def score_minutes(
    minute_stats: DataFrame, baselines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Add each signal's robust z-score and flag minutes whose highest score exceeds ``threshold``.

    For flagged minutes, ``reason`` names the highest-scoring signal.
    """
    z_scores = {
        f"{name}_score": (signal - col(f"{name}_habit.centre"))
        / col(f"{name}_habit.scale")
        for name, signal in _signal_columns().items()
    }
    top_signal = greatest(
        *[
            struct(col(f"{n}_score").alias("score"), lit(n).alias("signal"))
            for n in SIGNALS
        ]
    )
    anomaly_score = greatest(top_signal["score"], lit(0.0))
    return (
        minute_stats.join(baselines, "symbol", "left")
        .withColumns(z_scores)
        .select(
            *minute_stats.columns,
            *z_scores,
            anomaly_score.alias("anomaly_score"),
            (anomaly_score > threshold).alias("is_anomaly"),
            when(anomaly_score > threshold, top_signal["signal"]).alias("reason"),
        )
    )


def _signal_columns() -> dict[str, Column]:
    source_columns = ("max_move_bps", "max_spread_bps", "max_volume", "tick_count")
    return {name: log1p(column) for name, column in zip(SIGNALS, source_columns)}


def _signal_stats(signal: Column) -> Column:
    quantiles = percentile_approx(signal, [0.5, _UPPER_QUANTILE], 1000)
    return struct(
        count(signal).alias("minutes"),
        quantiles[0].alias("centre"),
        ((quantiles[1] - quantiles[0]) / _UPPER_QUANTILE_Z_SCORE).alias("scale"),
    )
