"""Volatility and direction forecasts from models pooled across all symbols.

Features use only trailing data, and a bar is used for training only if its outcome was known before
the cutoff. This prevents look-ahead bias in both features and labels.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log,
    row_number,
    try_divide,
    when,
)

from candlewick.functions.numbers import annualise, finite_or_null, positive_or_null
from candlewick.operators.daily import (
    LONG_WINDOW,
    SHORT_WINDOW,
    expanding_window,
    trailing_window,
    relative_strength_index,
    symbol_window,
    volatility,
    with_returns,
)
from candlewick.schemas import BAR_KEY
from candlewick.workspace import materialize

# Larger daily moves are more likely bad prices than news, so clip them to protect the fit.
_MAX_MOVE = 0.5
_RIDGE_PENALTY = 1e-4


def forecast_volatility(bars: DataFrame, cutoff: date) -> DataFrame:
    """Predict the volatility of each symbol's next seven returns, from ``cutoff`` onwards.

    The model is linear in past absolute returns and ranges over several horizons (Corsi, 2009).
    ``baseline_vol`` is the volatility of the last seven returns, ``actual_vol`` of the next seven.
    """
    label = _clip(col("actual_vol"), annualise(lit(_MAX_MOVE)))
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    fallback_score = annualise(col("features")[1])
    scored_df = _train_and_score(
        _build_volatility_examples(bars), cutoff, label, estimator, fallback_score
    )
    predicted_vol = greatest("score", lit(0.0)).alias("predicted_vol")
    return scored_df.select(*BAR_KEY, "baseline_vol", "actual_vol", predicted_vol)


def forecast_direction(bars: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each symbol's next close is higher, from ``cutoff`` onwards."""
    label = col("went_up").cast("double")
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, maxIter=50
    )
    scored_df = _train_and_score(
        _build_direction_examples(bars), cutoff, label, estimator, lit(0.0)
    )
    probability = (1 / (1 + exp(-col("score")))).alias("up_probability")
    return scored_df.select(*BAR_KEY, "went_up", probability)


def _build_volatility_examples(bars: DataFrame) -> DataFrame:
    day_range = (positive_or_null(col("high")) - positive_or_null(col("low"))) / col(
        "close"
    )
    returns_df = with_returns(bars).withColumns(
        {
            "move": F.abs(_clip(col("daily_return"), lit(_MAX_MOVE))),
            "range": F.abs(_clip(day_range, lit(_MAX_MOVE))),
            "baseline_vol": volatility(SHORT_WINDOW),
        }
    )
    windows = [
        trailing_window(SHORT_WINDOW),
        trailing_window(LONG_WINDOW),
        expanding_window(),
    ]
    avg_moves = [avg("move").over(window) for window in windows]
    # Impute a missing daily range as twice the absolute return, which is the typical ratio.
    avg_ranges = [
        avg(coalesce("range", 2 * col("move"))).over(window) for window in windows
    ]
    outcome_cols = {
        "baseline_vol": col("baseline_vol"),
        "actual_vol": lead("baseline_vol", SHORT_WINDOW).over(symbol_window()),
    }
    return _build_examples(
        returns_df,
        [*avg_moves, *avg_ranges, col("move")],
        outcome_cols,
        horizon=SHORT_WINDOW,
    )


def _build_direction_examples(bars: DataFrame) -> DataFrame:
    window = symbol_window()
    daily_return = col("daily_return")
    typical_move = avg(F.abs(_clip(daily_return, lit(_MAX_MOVE)))).over(
        trailing_window(LONG_WINDOW)
    )
    scaled_df = (
        with_returns(bars)
        .withColumn("typical_move", typical_move)
        .withColumn(
            "surprise", _clip(try_divide(daily_return, "typical_move"), lit(5.0))
        )
    )
    volume_ratio = try_divide(
        "volume", avg("volume").over(trailing_window(LONG_WINDOW))
    )
    features = [
        col("surprise"),
        lag("surprise").over(window),
        avg("surprise").over(trailing_window(SHORT_WINDOW)),
        avg((daily_return > 0).cast("double")).over(expanding_window()),
        avg((daily_return == 0).cast("double")).over(expanding_window()),
        col("typical_move"),
        relative_strength_index() / 100,
        _clip(log(volume_ratio), lit(5.0)),
    ]
    outcome_cols = {"went_up": lead("close").over(window) > col("close")}
    return _build_examples(scaled_df, features, outcome_cols, horizon=1)


def _build_examples(
    bars: DataFrame,
    features: list[Column],
    outcome_cols: Mapping[str, Column],
    horizon: int,
) -> DataFrame:
    """Return ``features`` and outcome columns for bars with a full long window of history.

    ``known_on`` is the date the outcome becomes available, ``horizon`` bars later.
    """
    window = symbol_window()
    imputed_features = array(
        *[coalesce(finite_or_null(feature), lit(0.0)) for feature in features]
    )
    examples_df = bars.select(
        *BAR_KEY,
        imputed_features.alias("features"),
        *[value.alias(name) for name, value in outcome_cols.items()],
        lead("trade_date", horizon).over(window).alias("known_on"),
        (row_number().over(window) > LONG_WINDOW).alias("is_seasoned"),
    )
    return materialize(
        examples_df.filter("is_seasoned").drop("is_seasoned"), "examples"
    )


def _train_and_score(
    examples: DataFrame,
    cutoff: date,
    label: Column,
    estimator: LinearRegression | LogisticRegression,
    fallback_score: Column,
) -> DataFrame:
    """Train on outcomes known before ``cutoff`` and add a linear ``score`` to rows from then on.

    Uses ``fallback_score`` if the training set is empty or its labels are constant.
    """
    train_df = (
        examples.filter(col("known_on") < cutoff)
        .select(
            array_to_vector(col("features")).alias("features"), label.alias("label")
        )
        .dropna(subset="label")
    )
    score = fallback_score
    if train_df.select(F.min("label") < F.max("label")).first()[0]:
        model = estimator.fit(train_df)
        weights = enumerate(model.coefficients.toArray().tolist())
        terms = (weight * col("features")[index] for index, weight in weights)
        score = sum(terms, lit(model.intercept))
    return examples.filter(col("trade_date") >= cutoff).withColumn("score", score)


def _clip(value: Column, limit: Column) -> Column:
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
