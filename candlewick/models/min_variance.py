"""Long-only minimum-variance portfolio.

For standardised returns Z and volatilities s, the shrunk covariance is C = s (k ZZ' + (1 - k) I) s.
The optimal weights are proportional to the v >= 0 that minimises v'Cv / 2 - sum(v). Given the
portfolio return series f = Z'u, where u = sv, each symbol's exposure is computed independently::

    u = max(0, 1/s - k Zf) / (1 - k)

The only remaining unknown is f, which has one entry per day. It minimises a convex, piecewise
quadratic function, for which Newton's method terminates in a few steps (Mangasarian, "A finite
Newton method for classification", 2002). Each step is solved by block conjugate gradients.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from candlewick.models.panel import Panel, project_onto

OFF_DIAGONAL_SHARE = 0.9

_TOLERANCE = 1e-7
# Fallback tolerance for when rounding error stops the objective from decreasing.
_COARSE_TOLERANCE = 1e-3
_STEP_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
_MAX_HALVINGS = 30


class _Candidate(NamedTuple):
    """An estimate of f and the quantities evaluated at it in one pass over the panel."""

    guess: np.ndarray
    objective: float
    position_sum: float
    realised: np.ndarray


def min_variance_weights(panel: Panel, share: float = OFF_DIAGONAL_SHARE) -> DataFrame:
    """Return each symbol's ``weight`` and ``marginal_variance``.

    Off-diagonal covariances are shrunk by multiplying them by ``share``.
    """
    volatility = col("volatility")
    if not panel.symbol_count:
        placeholder_cols = [
            lit(0.0).alias(name) for name in ("weight", "marginal_variance")
        ]
        return panel.series.select("symbol", volatility, *placeholder_cols)

    solution = _solve(panel, share)
    projections = col("along")
    exposure = greatest(1 / volatility - share * projections[0], lit(0.0)) / (1 - share)
    marginal = volatility * (share * projections[1] + (1 - share) * exposure)
    directions = np.column_stack([solution.guess, solution.realised])
    return panel.series.withColumn("along", project_onto(directions)).select(
        "symbol",
        volatility,
        (exposure / volatility / solution.position_sum).alias("weight"),
        (marginal / solution.position_sum).alias("marginal_variance"),
    )


def _solve(panel: Panel, share: float) -> _Candidate:
    # The error in any marginal variance is at most this factor times the residual norm.
    sensitivity = panel.series.select(F.max("volatility")).first()[0]
    current = _evaluate_candidate(panel, np.zeros(panel.width), share)
    for _ in range(_MAX_ITERATIONS):
        residual = current.realised - current.guess
        error = np.linalg.norm(residual) * sensitivity
        if error <= _TOLERANCE:
            return current
        step = _newton_step(panel, current.guess, residual, share)
        trials = (
            _evaluate_candidate(panel, current.guess + step / 2**n, share)
            for n in range(_MAX_HALVINGS)
        )
        accepted = next(
            (trial for trial in trials if trial.objective < current.objective), None
        )
        if accepted is None:
            if error > _COARSE_TOLERANCE:
                raise ArithmeticError(
                    f"the weights stopped improving at an error of {error:.2g}"
                )
            return current
        current = accepted
    raise ArithmeticError(f"the weights did not settle in {_MAX_ITERATIONS} steps")


def _newton_step(
    panel: Panel, estimate: np.ndarray, residual: np.ndarray, share: float
) -> np.ndarray:
    """Solve (I + k / (1 - k) Z'Z) step = residual over the symbols with positive exposure."""

    def is_active(std_returns: np.ndarray, volatilities: np.ndarray) -> np.ndarray:
        return 1 / volatilities > share * (std_returns @ estimate)

    for basis, products in panel.krylov_spaces(residual, is_active):
        hessian_products = basis + share / (1 - share) * products
        coeffs = np.linalg.solve(basis.T @ hessian_products, basis.T @ residual)
        if np.linalg.norm(
            hessian_products @ coeffs - residual
        ) <= _STEP_TOLERANCE * np.linalg.norm(residual):
            break
    return basis @ coeffs


def _evaluate_candidate(panel: Panel, estimate: np.ndarray, share: float) -> _Candidate:
    def compute_partial_sums(
        std_returns: np.ndarray, volatilities: np.ndarray
    ) -> np.ndarray:
        exposures = np.maximum(
            1 / volatilities - share * (std_returns @ estimate), 0
        ) / (1 - share)
        scalars = [exposures @ exposures, (exposures / volatilities).sum()]
        return np.concatenate([scalars, exposures @ std_returns])

    (sum_of_squares, position_sum), realised = np.split(
        panel.total(compute_partial_sums), [2]
    )
    objective = share * (estimate @ estimate) + (1 - share) * sum_of_squares
    return _Candidate(estimate, objective, float(position_sum), realised)
