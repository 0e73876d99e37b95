"""Detect calm and stressed market regimes with a two-state hidden Markov model.

Spark aggregates all symbols into a few market-wide features per trading day. The model is fitted to
that single time series, whose length is bounded by the number of trading days.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from candlewick.functions.numbers import annualise
from candlewick.operators.daily import select_returns, full_history_window

_FEATURE_COLUMNS = ("market_return", "volatility_ratio", "mean_correlation")
_MAX_ITERATIONS = 20_000
_CONVERGENCE_TOLERANCE = 1e-6

# Keeps a state from collapsing onto a few identical days.
_VARIANCE_FLOOR = 0.05

# Returns are clipped to this many of their symbol's standard deviations.
_MAX_Z_SCORE = 6.0


def compute_market_conditions(bars: DataFrame, window_days: int = 10) -> DataFrame:
    """Compute market-wide features for each trading day.

    ``market_return`` is the day's mean return. The other features use a rolling window of
    ``window_days``. ``market_volatility`` is the annualised root mean square of the market return.
    ``volatility_ratio`` is how much symbols moved relative to their own full-history volatility.
    ``mean_correlation`` is the average over all pairs of symbols. It needs no self-join, because
    the pairwise products add up to the squared sum minus the sum of squares.
    """
    symbol_stddev = stddev_samp("daily_return").over(full_history_window())
    z_score = greatest(least("surprise", lit(_MAX_Z_SCORE)), lit(-_MAX_Z_SCORE))
    z_score = when(col("surprise").isNotNull(), z_score)
    count = F.count(z_score)
    total = F.sum(z_score)
    sum_of_squares = F.sum(z_score**2)
    daily_stats = (
        select_returns(bars)
        .withColumn("surprise", try_divide("daily_return", symbol_stddev))
        .groupBy("trade_date")
        .agg(
            avg("daily_return").alias("market_return"),
            try_divide(sum_of_squares, count).alias("mean_square"),
            try_divide(total**2 - sum_of_squares, count * (count - 1)).alias(
                "mean_product"
            ),
        )
    )
    calendar = bars.groupBy("trade_date").agg(F.count("*").alias("symbols"))
    rolling_window = Window.orderBy("trade_date").rowsBetween(
        1 - window_days, Window.currentRow
    )
    mean_square = avg("mean_square").over(rolling_window)
    market_variance = avg(col("market_return") ** 2).over(rolling_window)
    return calendar.join(daily_stats, "trade_date", "left").select(
        "trade_date",
        "symbols",
        "market_return",
        annualise(sqrt(market_variance)).alias("market_volatility"),
        sqrt(mean_square).alias("volatility_ratio"),
        try_divide(avg("mean_product").over(rolling_window), mean_square).alias(
            "mean_correlation"
        ),
    )


def label_regimes(conditions: DataFrame) -> DataFrame:
    """Add each day's ``stress_probability`` and ``regime``.

    Both are estimated from the full history, including later days, so they are not point-in-time.
    """

    def add_stress_probability(table: pa.Table) -> pa.Table:
        table = table.drop_columns("market").sort_by("trade_date")
        features = np.column_stack(
            [table[name].to_numpy() for name in _FEATURE_COLUMNS]
        )
        return table.append_column(
            "stress_probability", pa.array(estimate_stress_probabilities(features))
        )

    schema_fields = [f"{name} {dtype}" for name, dtype in conditions.dtypes]
    labelled = (
        conditions.withColumn("market", lit(True))
        .groupBy("market")
        .applyInArrow(
            add_stress_probability,
            ", ".join([*schema_fields, "stress_probability double"]),
        )
    )
    regime = when(col("stress_probability") > 0.5, "STRESSED").otherwise("CALM")
    return labelled.withColumn("regime", regime)


def estimate_stress_probabilities(features: np.ndarray) -> np.ndarray:
    """Fit the model with Baum-Welch and return each day's probability of the stressed state.

    ``features`` has one row per day, with columns for return, volatility and correlation.
    """
    masked = np.ma.masked_invalid(features)
    z_scores = ((masked - masked.mean(axis=0)) / masked.std(axis=0)).filled(0.0)
    stress_score = z_scores[:, 1:].sum(axis=1)
    is_stressed = stress_score > np.quantile(stress_score, 0.75)
    if not is_stressed.any():
        return np.zeros(len(z_scores))

    posteriors = np.column_stack([~is_stressed, is_stressed]).astype(float)
    transitions = np.array([[0.95, 0.05], [0.05, 0.95]])
    for _ in range(_MAX_ITERATIONS):
        previous_posteriors = posteriors
        posteriors, transitions = _forward_backward(
            _emission_likelihoods(z_scores, posteriors), transitions
        )
        if np.abs(posteriors - previous_posteriors).max() < _CONVERGENCE_TOLERANCE:
            return posteriors[:, (stress_score @ posteriors).argmax()]
    raise ArithmeticError(f"the regimes did not settle in {_MAX_ITERATIONS} passes")


def _emission_likelihoods(z_scores: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    """Fit a Gaussian per state, weighted by ``posteriors``; return daily relative likelihoods."""
    weights = (
        posteriors / np.maximum(posteriors.sum(axis=0), _CONVERGENCE_TOLERANCE)
    ).T
    means = weights @ z_scores
    variances = weights @ z_scores**2 - means**2 + _VARIANCE_FLOOR
    log_likelihoods = (
        -((z_scores[:, None] - means) ** 2 / variances + np.log(variances)).sum(axis=2)
        / 2
    )
    return np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's smoothed state probabilities and the re-estimated transition matrix."""
    forward = _normalize(likelihoods)
    backward = np.ones_like(likelihoods)
    for day in range(1, len(likelihoods)):
        forward[day] = _normalize(forward[day - 1] @ transitions * likelihoods[day])
        backward[-day - 1] = _normalize(
            transitions @ (likelihoods[-day] * backward[-day])
        )
    joint_probs = (
        forward[:-1, :, None] * transitions * (likelihoods * backward)[1:, None, :]
    )
    # Add-one smoothing keeps every transition probability above zero.
    transition_counts = 1 + (
        joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
    return _normalize(forward * backward), _normalize(transition_counts)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
