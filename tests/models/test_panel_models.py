"""Check the panel models against the dense symbol-by-symbol matrices they avoid materializing."""

import numpy as np
import pytest

from candlewick.models import min_variance
from candlewick.models.factors import compute_principal_factors
from candlewick.models.min_variance import min_variance_weights
from candlewick.models.panel import lists_to_matrix, build_panel
from candlewick.models.similar_pairs import (
    choose_cheapest_banding,
    find_correlated_pairs,
)
from tests.builders import make_bars_df
from tests.models.markets import (
    returns_to_closes,
    generate_factor_returns,
    make_market_df,
    symbol,
)
from tests.support import rows_of

NUM_DAYS = 50


@pytest.fixture(scope="module")
def returns():
    """Returns with more symbols than days. The first symbol just meets the panel's minimum coverage."""
    values = generate_factor_returns(80, NUM_DAYS)
    values[0, -5:] = 0
    return values


@pytest.fixture(scope="module")
def panel(spark, returns):
    closes = returns_to_closes(returns)
    excluded = {
        "FLAT": [3.0] * (NUM_DAYS + 1),
        "SHORT": closes[symbol(1)][:-6],
        "ONCE": [1.0],
    }
    return build_panel(
        make_bars_df(spark, closes | excluded | {symbol(0): closes[symbol(0)][:-5]})
    )


def collect_matrix(df, *columns):
    return np.array(df.orderBy(df.columns[:2]).select(*columns).collect()).T


def test_panel_excludes_low_coverage_and_constant_symbols(panel, returns):
    series = panel.series.toArrow().sort_by("symbol")
    normalized_returns = lists_to_matrix(series["shape"])
    assert series["symbol"].to_pylist() == [symbol(i) for i in range(len(returns))]
    np.testing.assert_allclose(
        normalized_returns @ normalized_returns.T, np.corrcoef(returns), atol=1e-9
    )


@pytest.mark.parametrize(("symbols", "days"), [(6, 9000), (30, 40)])
def test_factors_and_weights_are_exact_with_small_vector_batches(
    spark, monkeypatch, symbols, days
):
    monkeypatch.setattr("candlewick.models.panel._MOST_VECTORS", 16)
    returns = generate_factor_returns(symbols, days)
    panel = build_panel(make_market_df(spark, returns))
    (variance_shares,) = collect_matrix(
        compute_principal_factors(panel), "variance_share"
    )
    eigenvalues = np.linalg.eigvalsh(np.corrcoef(returns))[::-1][:5]
    np.testing.assert_allclose(variance_shares[::symbols], eigenvalues / symbols)

    (weights,) = collect_matrix(min_variance_weights(panel), "weight")
    marginals = (
        0.9 * np.cov(returns) + 0.1 * np.diag(returns.var(axis=1, ddof=1))
    ) @ weights
    assert marginals.min() >= (1 - 1e-6) * weights @ marginals


def test_min_variance_raises_when_solver_does_not_converge(panel, monkeypatch):
    monkeypatch.setattr(min_variance, "_MAX_HALVINGS", 0)
    with pytest.raises(ArithmeticError, match="stopped improving"):
        min_variance_weights(panel)


def test_factors_match_leading_eigenvectors(panel, returns):
    loadings, variance_shares = collect_matrix(
        compute_principal_factors(panel), "loading", "variance_share"
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(returns))
    leading = eigenvectors.T[::-1][:5]
    sign_normalized = leading * np.sign(leading.sum(axis=1, keepdims=True))
    np.testing.assert_allclose(loadings.reshape(5, -1), sign_normalized, atol=1e-8)
    np.testing.assert_allclose(
        variance_shares[:: len(returns)], eigenvalues[::-1][:5] / len(returns)
    )


def test_factors_stay_orthonormal_for_perfectly_correlated_symbols(spark):
    identical_returns = np.repeat(generate_factor_returns(1, 20), 3, axis=0)
    factors = compute_principal_factors(
        build_panel(make_market_df(spark, identical_returns))
    )
    loadings, variance_shares = collect_matrix(
        factors, "loading", "variance_share"
    ).reshape(2, 3, 3)
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(variance_shares[:, 0], [1, 0, 0], atol=1e-9)


def test_min_variance_weights_satisfy_optimality_conditions(panel, returns):
    result = min_variance_weights(panel)
    volatilities, weights, marginals = collect_matrix(result, *result.columns[1:])
    sample_covariance = np.cov(returns)
    shrunk_covariance = 0.9 * sample_covariance + 0.1 * np.diag(
        sample_covariance.diagonal()
    )
    np.testing.assert_allclose(volatilities**2, sample_covariance.diagonal())
    np.testing.assert_allclose(marginals, shrunk_covariance @ weights)
    assert weights.min() == 0
    assert weights.sum() == pytest.approx(1, abs=1e-9)
    assert marginals.min() >= (1 - 1e-6) * weights @ shrunk_covariance @ weights


def test_correlated_pairs_have_no_false_positives_and_high_recall(panel, returns):
    correlations = np.corrcoef(returns)
    expected = {
        (symbol(a), symbol(b)): correlations[a, b]
        for a, b in np.argwhere(np.triu(correlations, 1) >= 0.8)
    }
    rows = rows_of(find_correlated_pairs(panel))
    actual = {(first, second): value for first, second, value in rows}
    assert len(actual) == len(rows) >= 0.9 * len(expected) > 100
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert {pair for pair, value in expected.items() if value >= 0.95} <= set(actual)


def test_lsh_banding_always_hashes_and_uses_more_planes_for_large_universes():
    assert choose_cheapest_banding(5, 0.8).planes >= 6
    assert choose_cheapest_banding(50_000_000, 0.8).planes > 10
