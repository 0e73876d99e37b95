"""Principal component analysis of the panel's correlation matrix.

For standardised returns Z, the correlation matrix ZZ' has the same non-zero eigenvalues as the
day-by-day Gram matrix Z'Z. The block Lanczos method finds the largest of these in a few passes over
the panel, and one more pass converts their eigenvectors into per-symbol loadings.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit, posexplode, when

from candlewick.models.panel import Panel, project_onto

_MIN_VARIANCE_SHARE = 1e-12
_TOLERANCE = 1e-9


def compute_principal_factors(panel: Panel, num_factors: int = 5) -> DataFrame:
    """Return each symbol's ``loading`` on the top factors and each factor's ``variance_share``."""
    num_factors = min(num_factors, panel.symbol_count)
    if not num_factors:
        placeholder_cols = [
            lit(0.0).alias(name) for name in ("loading", "variance_share")
        ]
        return panel.series.select(lit(1).alias("factor"), "symbol", *placeholder_cols)

    eigenvalues, eigenvectors = _compute_top_eigenpairs(panel, num_factors)
    signs = np.where(
        panel.total(lambda std_returns, _: std_returns.sum(axis=0)) @ eigenvectors < 0,
        -1,
        1,
    )

    loadings = project_onto(eigenvectors * signs / eigenvalues**0.5)
    loadings_df = panel.series.select("symbol", loadings.alias("loadings"))
    if len(eigenvalues) < num_factors:
        loadings_df = loadings_df.withColumn(
            "loadings",
            concat("loadings", _null_space_loadings(loadings_df, num_factors)),
        )
    variance_shares = np.pad(
        eigenvalues / panel.symbol_count, (0, num_factors - len(eigenvalues))
    )
    return loadings_df.select(
        "symbol", posexplode("loadings").alias("index", "loading")
    ).select(
        (col("index") + 1).alias("factor"),
        "symbol",
        "loading",
        get(lit(variance_shares.tolist()), "index").alias("variance_share"),
    )


def _compute_top_eigenpairs(
    panel: Panel, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_factors`` non-zero eigenvalues of Z'Z, descending, with eigenvectors."""
    for basis, products in panel.krylov_spaces():
        eigenvalues, coeffs = np.linalg.eigh(basis.T @ products)
        top_indices = np.flatnonzero(
            eigenvalues > _MIN_VARIANCE_SHARE * panel.symbol_count
        )[::-1][:num_factors]
        eigenvalues = eigenvalues[top_indices]
        eigenvectors = basis @ coeffs[:, top_indices]
        residuals = np.linalg.norm(
            products @ coeffs[:, top_indices] - eigenvectors * eigenvalues, axis=0
        )
        if residuals.max() <= _TOLERANCE * eigenvalues[0]:
            return eigenvalues, eigenvectors
    raise ArithmeticError("the factors did not settle")


def _null_space_loadings(loadings_df: DataFrame, num_factors: int) -> Column:
    """Build loadings for the remaining factors when the panel's rank is below ``num_factors``.

    Any directions orthogonal to the fitted factors are valid, and ``num_factors`` symbols provide
    enough dimensions to construct them.
    """
    first_rows = loadings_df.orderBy("symbol").take(num_factors)
    fitted_loadings = np.array([row.loadings for row in first_rows])
    null_basis = np.linalg.svd(fitted_loadings)[0][:, fitted_loadings.shape[1] :]
    null_basis *= np.where(null_basis.sum(axis=0) < 0, -1, 1)
    cases = [
        when(col("symbol") == row.symbol, lit(symbol_loadings.tolist()))
        for row, symbol_loadings in zip(first_rows, null_basis)
    ]
    return coalesce(*cases, lit([0.0] * null_basis.shape[1]))
