import hashlib
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, when

from candlewick import schemas
from candlewick.models import forecasts, garch, regimes, risk_profiles, tick_anomalies
from candlewick.models.sector_classifier import classify_sectors
from candlewick.operators.ticks import clean_ticks
from tests.builders import NAN, make_bars_df, day, make_df, tick, make_company_version
from tests.models.markets import make_market_df, symbol
from tests.support import assert_rows_equal

CUTOFF = day(150)


@pytest.fixture
def random():
    return np.random.default_rng(0)


def garch_likelihood(returns, alpha, beta):
    """Return the log-likelihood and one-step-ahead variance from the GARCH(1,1) recursion."""
    variance = long_run_variance = np.mean(returns**2)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (np.log(variance) + value**2 / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, variance


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, random):
    returns = random.normal(0, 0.01, (3, 260))
    returns[1] *= np.repeat([1, 4, 1, 3], 65)
    returns[2, 100] = 0.9
    bars = make_market_df(spark, returns, FLAT=[2.0] * 261, SHORT=[1.0, 2.0] * 126)
    fits = garch.fit_garch(bars).orderBy("symbol").collect()
    assert [fit.symbol for fit in fits] == [symbol(i) for i in range(3)]

    grid = (
        np.array([pair for pair in product(range(100), repeat=2) if sum(pair) < 100]).T
        / 100
    )
    for fit, series in zip(fits, returns):
        log_likelihood, next_variance = garch_likelihood(series, fit.alpha, fit.beta)
        assert fit.alpha + fit.beta <= 0.99
        assert fit.log_likelihood == pytest.approx(log_likelihood)
        assert fit.next_vol == pytest.approx(np.sqrt(252 * next_variance))
        assert log_likelihood >= garch_likelihood(series, *grid)[0].max() - 1e-3


def test_volatility_forecast_beats_trailing_week_baseline_out_of_sample(spark, random):
    returns = random.normal(size=(30, 220)) * random.uniform(0.005, 0.04, (30, 1))
    bars = make_market_df(spark, returns, FLAT=[2.0] * 221).withColumn("high", lit(NAN))
    result = forecasts.forecast_volatility(bars, CUTOFF).toPandas()
    assert len(result) == 31 * 71
    assert result.predicted_vol.between(0, 10).all()
    errors = result[["predicted_vol", "baseline_vol"]].sub(result.actual_vol, axis=0)
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert model_rmse < 0.85 * baseline_rmse


def test_direction_model_learns_mean_reversion_without_lookahead(spark, random):
    shocks = random.normal(0, 0.01, (30, 221))
    bars = make_market_df(spark, shocks[:, 1:] - 0.6 * shocks[:, :-1])
    bars = bars.withColumn("volume", when(dayofmonth("trade_date") > 9, col("volume")))
    full_forecast = forecasts.forecast_direction(bars, CUTOFF)
    labeled = full_forecast.dropna(subset="went_up").toPandas()
    assert ((labeled.up_probability > 0.5) == labeled.went_up).mean() > 0.6

    is_early = col("trade_date") <= day(160)
    early_forecast = forecasts.forecast_direction(bars.where(is_early), CUTOFF)
    joined = early_forecast.join(
        full_forecast.withColumnRenamed("up_probability", "later"),
        ["symbol", "trade_date"],
    )
    assert joined.count() == 30 * 11
    assert joined.where(F.abs(col("up_probability") - col("later")) > 1e-6).isEmpty()


def test_up_probability_is_one_half_without_training_data(spark):
    result = forecasts.forecast_direction(
        make_bars_df(spark, {"A": [1, 2] * 16}), day(0)
    )
    assert_rows_equal(result, [("A", day(30), True, 0.5), ("A", day(31), None, 0.5)])


def test_sector_classifier_fits_on_training_split_only(spark):
    # The business summaries are synthetic.
    keywords = {
        "Energy": "oil gas wells drilling",
        "Health": "drugs clinics patients vaccines",
    }
    rng, rows, expected = Random(0), [], {}
    for name in map(symbol, range(80)):
        expected[name] = rng.choice(list(keywords))
        summary = " ".join(
            ["The company runs", *rng.sample(keywords[expected[name]].split(), 2)]
        )
        if hashlib.md5(name.encode()).hexdigest() < "3":
            rows.append(
                make_company_version(
                    name, 0, sector="Held out", business_summary=summary.upper()
                )
            )
        else:
            rows.append(
                make_company_version(
                    name, 0, sector=expected[name], business_summary=summary
                )
            )
    rows += [
        make_company_version("BLANK", 0, sector="", business_summary=""),
        make_company_version("SILENT", 0),
    ]

    result = classify_sectors(
        make_df(spark, schemas.COMPANY_VERSION_SCHEMA, rows)
    ).collect()
    predicted = {row.symbol: row.predicted_sector for row in result}
    assert {row.split for row in result} == {"TRAIN", "TEST", "UNLABELLED"}
    assert predicted.pop("BLANK") in keywords
    assert predicted == expected


@pytest.mark.parametrize("groups", [2, 5])
def test_risk_clustering_recovers_separated_groups_of_any_size(spark, random, groups):
    centroids = np.array(
        [[0, 0, 7], [9, 0, 7], [0, 9, 7], [9, 9, 7], [30, 30, 7]], float
    )[:groups]
    labels = np.repeat(np.arange(groups), [60, 30, 20, 5, 1][:groups])
    noise = random.normal(0, 0.2, (len(labels), 3)) * [groups > 2, groups > 2, 0]
    rows = [
        (int(group), *point.tolist())
        for group, point in zip(labels, centroids[labels] + noise)
    ]
    features = spark.createDataFrame(rows, ["group", *risk_profiles.RISK_FEATURES])
    pairs = set(
        risk_profiles.cluster_by_risk(features).select("group", "cluster_id").collect()
    )
    assert sorted(cluster for _, cluster in pairs) == list(range(groups))


def test_high_volatility_period_is_labeled_stressed(spark, random):
    returns = random.normal(0, 0.01, (20, 200))
    returns[:, 80:120] = 2 * returns[:, 80:120] + random.normal(0, 0.03, 40)
    conditions = regimes.compute_market_conditions(
        make_market_df(spark, returns, FLAT=[2.0] * 201)
    )
    rows = regimes.label_regimes(conditions).orderBy("trade_date").collect()
    labels = [row.regime for row in rows]
    assert len(labels) == 201
    assert set(labels[90:120]) == {"STRESSED"}
    assert set(labels[:80] + labels[135:]) == {"CALM"}
    assert rows[110].mean_correlation > 0.4 > abs(rows[50].mean_correlation)


def test_anomalies_are_scored_against_per_symbol_baselines(spark):
    rng, minute_ms = Random(0), 60_000
    rows = [
        tick(
            i,
            i * minute_ms,
            symbol=name,
            volume=base_volume + rng.randrange(base_volume),
        )
        for name, base_volume in [("SMALL", 10), ("LARGE", 100_000)]
        for i in range(400)
    ]
    defaults = {"symbol": "SMALL", "volume": 15}
    rows += [
        tick(1, 50 * minute_ms + 1, 103.0, **defaults),
        tick(2, 100 * minute_ms + 1, bid=60.0, ask=140.0, **defaults),
        tick(3, 150 * minute_ms + 1, symbol="SMALL", volume=150_000),
        tick(4, 250 * minute_ms + 1, symbol="SMALL", bid=None, volume=None),
        *[tick(i, 200 * minute_ms + i, **defaults) for i in range(1, 60)],
    ]
    minute_stats = tick_anomalies.aggregate_ticks_by_minute(
        clean_ticks(make_df(spark, schemas.RAW_TICK_SCHEMA, rows))
    )
    scored = tick_anomalies.score_minutes(
        minute_stats, tick_anomalies.fit_baselines(minute_stats)
    )
    anomalies = scored.where("is_anomaly").select("symbol", "reason")
    assert_rows_equal(
        anomalies, [("SMALL", signal) for signal in tick_anomalies.SIGNALS]
    )
