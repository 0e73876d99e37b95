"""Queries that fit a model and return its predictions or labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.models import forecasts, garch, regimes, risk_profiles, tick_anomalies
from candlewick.models.sector_classifier import classify_sectors
from candlewick.plans.inputs import read_history_bars, silver_ticks
from candlewick.sources.readers import read_dataset
from candlewick.workspace import materialize

TRAINING_CUTOFF = date(2024, 7, 1)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before ``cutoff`` and return predicted and actual 7-day forward volatility."""
    return forecasts.forecast_volatility(read_history_bars(spark, data_dir), cutoff)


def return_direction_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before ``cutoff`` and predict the probability that the next close is higher."""
    return forecasts.forecast_direction(read_history_bars(spark, data_dir), cutoff)


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) and forecast next-day volatility for each symbol with a year of returns."""
    return garch.fit_garch(read_history_bars(spark, data_dir))


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its business summary."""
    return classify_sectors(read_dataset(spark, data_dir, "company_dim"))


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five risk profiles by return, volatility and liquidity."""
    return risk_profiles.cluster_by_risk(
        risk_profiles.compute_risk_features(read_history_bars(spark, data_dir))
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market conditions for each trading day and label it CALM or STRESSED."""
    return regimes.label_regimes(
        regimes.compute_market_conditions(read_history_bars(spark, data_dir))
    )


def tick_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per-minute tick aggregates for anomalies against each symbol's baseline."""
    minute_stats = materialize(
        tick_anomalies.aggregate_ticks_by_minute(silver_ticks(spark, data_dir)),
        "minutes",
    )
    return tick_anomalies.score_minutes(
        minute_stats, tick_anomalies.fit_baselines(minute_stats)
    )
