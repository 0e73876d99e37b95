"""Synthetic market data with a known structure for model tests."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_bars_df


def symbol(number: int) -> str:
    return f"S{number:03d}"


def returns_to_closes(returns: np.ndarray) -> dict[str, list[float]]:
    """Compound each row of ``returns`` into a symbol's closing prices, with a first close of 100."""
    growth = np.cumprod(np.column_stack([np.ones(len(returns)), 1 + returns]), axis=1)
    return {symbol(i): (100 * series).tolist() for i, series in enumerate(growth)}


def make_market_df(
    spark: SparkSession, returns: np.ndarray, **extra_closes: list
) -> DataFrame:
    return make_bars_df(spark, returns_to_closes(returns) | extra_closes)


def generate_factor_returns(
    num_symbols: int, num_days: int, seed: int = 0
) -> np.ndarray:
    """Generate returns driven by one of four factors, with per-symbol levels of idiosyncratic noise."""
    rng = np.random.default_rng(seed)
    factor_returns = rng.normal(size=(4, num_days))[np.arange(num_symbols) % 4]
    noise = rng.uniform(0.1, 1, (num_symbols, 1)) * rng.normal(
        size=(num_symbols, num_days)
    )
    return rng.uniform(0.005, 0.02, (num_symbols, 1)) * (factor_returns + noise)
