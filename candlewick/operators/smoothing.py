"""Exponentially smoothed indicators. These are recursive, so window functions cannot be used."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from candlewick.functions.numbers import TRADING_DAYS_PER_YEAR
from candlewick.operators.daily import RSI_WINDOW

EWMA_VARIANCE_ALPHA = 0.06

_OUTPUT_SCHEMA = (
    "symbol string, trade_date date, ema_12 double, ema_26 double, ewma_vol double, "
    "rsi_wilder double"
)


def compute_smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages, EWMA volatility and Wilder's RSI for each bar.

    Each symbol's bars are collected into one row so that a single call can process a batch of many
    symbols. The row size is bounded by the number of trading days.
    """
    history = sort_array(collect_list(struct("trade_date", "close")))
    histories = bars.repartition("symbol").groupBy("symbol").agg(history.alias("bars"))
    return histories.mapInArrow(_smooth_batches, _OUTPUT_SCHEMA)


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_smooth_histories, batches)


def _smooth_histories(histories: pa.RecordBatch) -> pa.RecordBatch:
    bars = pc.list_flatten(histories["bars"])
    symbol_indices = pc.list_parent_indices(histories["bars"]).to_numpy()

    def ewma(values: pd.Series, alpha: float) -> pd.Series:
        return (
            values.groupby(symbol_indices)
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .droplevel(0)
        )

    close = bars.field("close").to_pandas()
    previous_close = close.groupby(symbol_indices).shift()
    returns = (close - previous_close) / previous_close
    avg_gain = ewma(returns.clip(lower=0), 1 / RSI_WINDOW)
    avg_loss = ewma((-returns).clip(lower=0), 1 / RSI_WINDOW)
    return pa.record_batch(
        {
            "symbol": histories["symbol"].take(symbol_indices),
            "trade_date": bars.field("trade_date"),
            "ema_12": ewma(close, 2 / (12 + 1)),
            "ema_26": ewma(close, 2 / (26 + 1)),
            "ewma_vol": np.sqrt(
                TRADING_DAYS_PER_YEAR * ewma(returns**2, EWMA_VARIANCE_ALPHA)
            ),
            "rsi_wilder": (100 * avg_gain / (avg_gain + avg_loss)).where(
                avg_loss != 0, 100.0
            ),
        }
    )
