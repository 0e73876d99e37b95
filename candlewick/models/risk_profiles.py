"""Cluster symbols into risk profiles with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from candlewick.operators.daily import with_returns
from candlewick.session import cached, run_concurrently
from candlewick.workspace import materialize

RISK_FEATURES = ("mean_return", "volatility", "log_turnover")


def compute_risk_features(bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute the mean return, volatility and log turnover of each symbol with enough returns."""
    turnover = when(col("volume") > 0, col("close") * col("volume"))
    features = (
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            count("daily_return").alias("returns"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
            coalesce(log1p(avg(turnover)), lit(0.0)).alias("log_turnover"),
        )
    )
    return features.filter(col("returns") >= min_returns).drop("returns")


def cluster_by_risk(
    features: DataFrame, num_clusters: int = 5, num_restarts: int = 8
) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised features.

    A few outliers can trap a single run in a poor local optimum, so several seeds are fitted
    concurrently and the model with the lowest training cost is used.
    """
    features = materialize(features.hint("rebalance"), "risk-traits")
    stats = features.agg(
        count("*").alias("symbols"),
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in RISK_FEATURES],
    ).first()
    if not stats.symbols:
        return features.withColumn("cluster_id", lit(0))
    scaled_columns = [
        (col(name) - stats[name][0]) / (stats[name][1] or 1.0) for name in RISK_FEATURES
    ]

    estimators = [
        KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-3)
        for seed in range(num_restarts)
    ]
    with cached(
        features.withColumn("features", array_to_vector(array(scaled_columns)))
    ) as training_df:
        fit_tasks = [partial(estimator.fit, training_df) for estimator in estimators]
        models = run_concurrently(features.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("cluster_id")
        .transform(training_df)
        .drop("features")
    )
