"""GARCH(1,1) with variance targeting, fitted per symbol by maximum likelihood.

The likelihood can have several local maxima, so the fit uses an exhaustive grid search. This is
cheap because, for a fixed beta, the conditional variance is linear in alpha: h = V (1 + alpha * S),
where S is the sum of past innovations, r**2 / V - 1, exponentially discounted by beta.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, size

from candlewick.functions.numbers import TRADING_DAYS_PER_YEAR
from candlewick.operators.daily import collect_return_series

# Alpha and beta are searched in steps of 0.01, subject to alpha + beta <= 0.99.
_PARAMETER_GRID = np.arange(100) / 100


class GarchFit(NamedTuple):
    """Fitted parameters for one series and its next-day annualised volatility forecast."""

    long_run_variance: float
    alpha: float
    beta: float
    log_likelihood: float
    next_vol: float


def fit_garch(bars: DataFrame, min_returns: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Fit a model for each symbol that has at least ``min_returns`` returns, not all zero."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.array(
                [fit_series(series.values.to_numpy()) for series in batch["returns"]]
            )
            passthrough_cols = {
                name: batch[name] for name in ("symbol", "return_count")
            }
            yield pa.record_batch(
                passthrough_cols | dict(zip(GarchFit._fields, fits.T))
            )

    fit_fields = ", ".join(f"{name} double" for name in GarchFit._fields)
    schema = f"symbol string, return_count long, {fit_fields}"
    has_nonzero_return = exists("returns", lambda value: value != 0)
    return (
        collect_return_series(bars)
        .select("symbol", size("returns").cast("long").alias("return_count"), "returns")
        .filter((col("return_count") >= min_returns) & has_nonzero_return)
        # Fitting is CPU-bound, so partition by core count rather than by data size.
        .repartition(bars.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(fit_batches, schema)
    )


def fit_series(returns: np.ndarray) -> GarchFit:
    """Fit GARCH(1,1) to a single return series."""
    variance = np.mean(returns**2)
    shocks = returns**2 / variance
    discounted_sums = np.zeros((len(shocks) + 1, len(_PARAMETER_GRID)))
    for day, shock in enumerate(shocks):
        discounted_sums[day + 1] = _PARAMETER_GRID * discounted_sums[day] + (shock - 1)

    # Find the best alpha for each beta in float32, then compare those candidates in float64.
    grid_f32 = _PARAMETER_GRID.astype(np.float32)
    shocks_f32 = shocks.astype(np.float32)
    alphas = np.zeros(len(_PARAMETER_GRID))
    for beta_index, sums in enumerate(
        np.ascontiguousarray(discounted_sums[:-1].T, np.float32)
    ):
        relative_variances = 1 + np.outer(
            grid_f32[: len(_PARAMETER_GRID) - beta_index], sums
        )
        alphas[beta_index] = _PARAMETER_GRID[
            _negative_log_likelihood(relative_variances, shocks_f32).argmin()
        ]
    losses = _negative_log_likelihood(1 + (alphas * discounted_sums[:-1]).T, shocks)
    best = losses.argmin()

    next_variance = variance * (1 + alphas[best] * discounted_sums[-1, best])
    return GarchFit(
        long_run_variance=variance,
        alpha=alphas[best],
        beta=min(_PARAMETER_GRID[best], _PARAMETER_GRID[-1] - alphas[best]),
        log_likelihood=-(losses[best] + len(shocks) * np.log(variance)) / 2,
        next_vol=np.sqrt(TRADING_DAYS_PER_YEAR * next_variance),
    )


def _negative_log_likelihood(
    relative_variances: np.ndarray, shocks: np.ndarray
) -> np.ndarray:
    return (np.log(relative_variances) + shocks / relative_variances).sum(axis=1)
