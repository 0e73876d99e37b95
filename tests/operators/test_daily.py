import math
import statistics
from random import Random

from pyspark.sql.functions import col

from candlewick import schemas
from candlewick.operators import daily, risk, smoothing, studies, trading_days
from tests.builders import INF, NAN, make_bar, make_bars_df, day, make_df
from tests.support import assert_rows_equal


def generate_random_walk(length: int, seed: int = 0) -> list[float]:
    rng, closes = Random(seed), [100.0]
    while len(closes) < length:
        closes.append(round(closes[-1] * rng.uniform(0.95, 1.05), 2))
    return closes


def test_returns_skip_unpriced_bars_and_calendar_gaps(spark):
    bars = daily.filter_priced_bars(
        make_bars_df(spark, {"A": [10, NAN, None, 0, 15], "B": [7]})
    )
    returns = daily.with_returns(bars).select("symbol", "trade_date", "daily_return")
    assert_rows_equal(
        returns, [("A", day(0), None), ("A", day(4), 0.5), ("B", day(0), None)]
    )


def test_range_and_typical_price_require_finite_high_and_low(spark):
    rows = [
        make_bar("A", 0, 10.0, high=9.0, low=12.0),
        make_bar("B", 0, 10.0, high=INF),
    ]
    result = daily.with_daily_measures(make_df(spark, schemas.TYPED_BAR_SCHEMA, rows))
    assert_rows_equal(
        result.select("symbol", "high", "price_range", "vwap_approx"),
        [("A", 9.0, -3.0, 10.3333), ("B", None, None, None)],
    )


def test_first_bars_use_partial_windows(spark):
    rows = [
        make_bar("A", 0, 100.0, volume=None),
        make_bar("A", 1, 110.0, volume=1),
        make_bar("A", 2, 104.5),
    ]
    metrics = daily.compute_rolling_metrics(
        make_df(spark, schemas.TYPED_BAR_SCHEMA, rows)
    )
    volatility = round(statistics.stdev([0.1, -0.05]) * math.sqrt(252), 6)
    assert_rows_equal(
        metrics.select("trade_date", "vol_7d", "avg_vol_7d", "rsi_14"),
        [
            (day(0), None, None, 100.0),
            (day(1), None, 1, 100.0),
            (day(2), volatility, 51, 66.67),
        ],
    )


def test_flat_series_has_zero_volatility_and_is_overbought(spark):
    bars = make_bars_df(spark, {"A": [90] + [5] * 40})
    is_last = col("trade_date") == day(40)
    assert_rows_equal(
        daily.compute_rolling_metrics(bars).filter(is_last).select("vol_30d"), [(0.0,)]
    )
    assert_rows_equal(
        daily.compute_momentum_signals(bars).filter(is_last).select("signal"),
        [("OVERBOUGHT",)],
    )


def test_recomputes_changed_bar_and_next_thirty_bars(spark):
    bars = make_bars_df(
        spark, {"A": generate_random_walk(200), "B": generate_random_walk(200, seed=1)}
    )
    is_changed = (col("symbol") == "A") & col("trade_date").isin(
        day(40), day(150), day(199)
    )
    affected_dates = [day(n) for n in (*range(40, 71), *range(150, 181), 199)]
    full_refresh = daily.compute_rolling_metrics(bars).filter("symbol = 'A'")
    expected = full_refresh.filter(col("trade_date").isin(affected_dates))
    assert_rows_equal(
        daily.recompute_affected_bars(bars, is_changed).select(expected.columns),
        expected,
    )


def test_smoothing_resets_for_each_symbol(spark):
    result = smoothing.compute_smoothed_indicators(
        make_bars_df(spark, {"A": [100, 110, 99], "B": [5]})
    )
    second_ema = 100 + 2 / 13 * 10
    assert_rows_equal(
        result.select("symbol", "trade_date", "ema_12", "ewma_vol", "rsi_wilder"),
        [
            ("A", day(0), 100.0, None, None),
            ("A", day(1), second_ema, math.sqrt(2.52), 100.0),
            (
                "A",
                day(2),
                second_ema + 2 / 13 * (99 - second_ema),
                math.sqrt(2.52),
                100 * 13 / 14,
            ),
            ("B", day(0), 5.0, None, None),
        ],
    )


def test_non_trading_day_does_not_count_toward_or_split_a_gap(spark):
    bars = make_bars_df(
        spark, {"FULL": [1, 1, None, 1, 1, 1], "GAPPY": [7, None, None, None, 8]}
    )
    assert_rows_equal(
        trading_days.find_missing_date_ranges(bars), [("GAPPY", day(1), day(3), 2)]
    )
    filled = trading_days.fill_gaps(bars).filter("symbol = 'GAPPY'")
    assert_rows_equal(
        filled.select("trade_date", "open", "volume", "days_stale"),
        [
            (day(0), 7.0, 100, 0),
            (day(1), 7.0, 0, 1),
            (day(3), 7.0, 0, 2),
            (day(4), 8.0, 100, 0),
        ],
    )


def test_drawdown_runs_from_latest_peak_to_earliest_trough(spark):
    bars = make_bars_df(
        spark, {"A": [10, 8, 10, 5, 5, 10, 9], "RISING": [1, 2], "SUNK": [4, 1]}
    )
    assert_rows_equal(
        risk.compute_max_drawdown(bars),
        [
            ("A", 0.5, day(2), day(3), day(5), 0.1),
            ("RISING", 0.0, None, None, None, 0.0),
            ("SUNK", 0.75, day(0), day(1), None, 0.75),
        ],
    )


def test_value_at_risk_window_excludes_current_bar(spark):
    bars = make_bars_df(spark, {"A": [100, 90, 99, 79.2, 87.12, 43.56]})
    result = risk.compute_value_at_risk(bars, days=4, tail_share=0.5)
    assert_rows_equal(result, [("A", day(5), -0.5, 0.1, 0.15, True)])


def test_rolling_beta_against_benchmark_with_null_correlation_for_constant_series(
    spark,
):
    closes = {
        "INDEX": [100, 110, 99, 99],
        "DOUBLE": [100, 120, 96, 96],
        "FLAT": [3, 3, 3, 3],
    }
    result = risk.compute_rolling_beta(make_bars_df(spark, closes), "INDEX", days=3)
    assert_rows_equal(
        result, [("DOUBLE", day(3), 2.0, 1.0), ("FLAT", day(3), 0.0, None)]
    )


def test_backtest_matches_bar_by_bar_replay(spark):
    bars = make_bars_df(spark, {"A": generate_random_walk(400, seed=3)})
    trades = []
    for row in daily.compute_rolling_metrics(bars).orderBy("trade_date").collect()[14:]:
        has_open_position = bool(trades) and trades[-1][1] is None
        if not has_open_position and row.rsi_14 < 30:
            trades.append([row.trade_date, None])
        elif has_open_position and row.rsi_14 > 70:
            trades[-1][1] = row.trade_date
    assert len(trades) > 2
    assert_rows_equal(
        studies.backtest_rsi_strategy(bars).select("entry_date", "exit_date"), trades
    )
