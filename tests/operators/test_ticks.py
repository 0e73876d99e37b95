from bisect import bisect_left, bisect_right
from itertools import permutations
from random import Random

import pytest

from candlewick import schemas
from candlewick.operators import crossed_markets, feed_health, microstructure, tick_bars
from candlewick.operators.ticks import clean_ticks, impute_quotes, with_event_time
from candlewick.session import session_settings
from tests.builders import INF, NAN, MARKET_OPEN, make_df, tick
from tests.support import assert_rows_equal, recorded_stages

MINUTE_MS = 60_000
DAY_MS = 24 * 60 * MINUTE_MS
HIGH_QUOTE = {"bid": 102.0, "ask": 103.0, "exchange": "Y"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_raw_ticks(spark, rows):
    return make_df(spark, schemas.RAW_TICK_SCHEMA, rows)


def clean_raw_ticks(spark, *rows):
    return clean_ticks(create_raw_ticks(spark, rows))


def test_deduplicates_before_nulling_non_finite_quotes(spark):
    bids = [NAN, NAN, INF, None, None]
    rows = [tick(i, bid=bid) for i, bid in enumerate(bids)]
    invalid_rows = [tick(9, price=price) for price in (0.0, -1.0, NAN, INF)]
    result = clean_raw_ticks(spark, *rows, *invalid_rows).select("arrival_id", "bid")
    assert_rows_equal(result, [(0, None), (2, None), (3, None)])


def test_imputed_quotes_round_half_up_to_cents(spark):
    prices = [150.0, 1.005, 0.001, 1e30]
    rows = [tick(i, price=price, bid=None) for i, price in enumerate(prices)]
    quotes_df = impute_quotes(clean_raw_ticks(spark, *rows, tick(9)))
    assert_rows_equal(
        quotes_df.select("arrival_id", "half_spread", "bid", "ask", "is_derived"),
        [
            (0, 0.02, 149.98, 150.02, True),
            (1, 0.01, 1.0, 1.02, True),
            (2, 0.01, -0.01, 0.01, True),
            (3, 1e26, 0.9999e30, 1.0001e30, True),
            (9, 0.01, 99.0, 101.0, False),
        ],
    )


def test_bars_order_ticks_by_event_time_then_arrival_id(spark):
    ticks_df = clean_raw_ticks(
        spark,
        tick(4, 0, 10.0, volume=None),
        tick(1, 5, 40.0, volume=1),
        tick(2, 5, 20.0, volume=3),
        tick(3, 2, 5.0, volume=-7),
    )
    expected = ("A", MARKET_OPEN.date(), 10.0, 40.0, 5.0, 20.0, 4, 25.0, 4)
    assert_rows_equal(tick_bars.build_daily_bars(ticks_df), [expected])


def test_empty_intervals_forward_fill_close_within_same_day(spark):
    ticks_df = clean_raw_ticks(
        spark, tick(1, 0, 10.0), tick(2, 15 * MINUTE_MS, 20.0), tick(3, DAY_MS, 30.0)
    )
    bars_df = tick_bars.build_gap_filled_bars(ticks_df).select("open", "tick_count")
    assert_rows_equal(bars_df, [(10.0, 1), (10.0, 0), (10.0, 0), (20.0, 1), (30.0, 1)])


def test_gap_of_exactly_five_minutes_does_not_split_session(spark):
    ticks_df = clean_raw_ticks(
        spark, tick(1, 1), tick(2, 5 * MINUTE_MS + 1), tick(3, 10 * MINUTE_MS + 2)
    )
    sessions_df = tick_bars.merge_sessions(tick_bars.build_partial_sessions(ticks_df))
    assert_rows_equal(sessions_df.select("tick_count"), [(2,), (1,)])


def test_benchmark_as_of_join_includes_same_millisecond_regardless_of_arrival_order(
    spark,
):
    benchmark_rows = [
        tick(8, 10, 1.0, symbol="INDEX"),
        tick(9, 10, 2.0, symbol="INDEX"),
    ]
    ticks_df = clean_raw_ticks(
        spark, tick(1, 9), tick(2, 10), tick(3, DAY_MS + 10), *benchmark_rows
    )
    matched_df = microstructure.with_benchmark_price(ticks_df, "INDEX")
    assert_rows_equal(
        matched_df.select("arrival_id", "benchmark_price", "benchmark_age_ms"),
        [(1, None, None), (2, 2.0, 0), (3, 2.0, DAY_MS)],
    )


def test_deviation_equal_to_threshold_is_not_an_outlier(spark):
    prices = [1.0] * 3 + [1.1, 1.11] + [1.0] * 3
    sparse_rows = [
        tick(20 + i, i, price, symbol="FEW")
        for i, price in enumerate([1.0] * 4 + [9.0])
    ]
    ticks_df = clean_raw_ticks(
        spark, *[tick(i, i, price) for i, price in enumerate(prices)], *sparse_rows
    )
    assert_rows_equal(
        microstructure.find_price_outliers(ticks_df).select("arrival_id", "deviation"),
        [(4, 0.11)],
    )


def test_interval_of_exactly_one_minute_is_not_a_feed_gap(spark):
    offsets_ms = [0, MINUTE_MS, 2 * MINUTE_MS + 1, DAY_MS]
    gaps_df = feed_health.find_feed_gaps(
        create_raw_ticks(spark, [tick(*pair) for pair in enumerate(offsets_ms)])
    )
    assert_rows_equal(gaps_df.select("gap_ms"), [(MINUTE_MS + 1,)])


@pytest.mark.parametrize("earlier_count", [0, 150])
def test_crossed_quotes_match_brute_force_comparison(spark, earlier_count):
    rng, rows = Random(0), []
    for i in range(300):
        bid = 100.0 + rng.randrange(40)
        quote = {"bid": bid, "ask": bid + rng.choice([0, 5, 30]), "volume": i}
        listing = {"symbol": rng.choice("AAB"), "exchange": rng.choice("XYZ")}
        rows.append(tick(i, rng.randrange(24) * 500 + i % 2, **quote, **listing))
    expected = [
        (buyer["arrival_id"], seller["arrival_id"])
        for buyer, seller in permutations(rows, 2)
        if buyer["symbol"] == seller["symbol"]
        and buyer["exchange"] != seller["exchange"]
        and abs(buyer["event_timestamp"] - seller["event_timestamp"]) <= 1000
        and buyer["bid"] > seller["ask"]
        and max(buyer["arrival_id"], seller["arrival_id"]) >= earlier_count
    ]
    earlier_df = clean_raw_ticks(spark, *rows[:earlier_count])
    new_df = clean_raw_ticks(spark, *rows[earlier_count:])
    assert len(expected) > 100
    with crossed_markets.crossed_quotes(
        new_df, crossed_markets.get_nearby_quotes(earlier_df, new_df)
    ) as crossed_df:
        assert_rows_equal(
            crossed_df.select("bid_arrival_id", "ask_arrival_id"), expected
        )


def test_crossed_quote_detection_shuffles_each_quote_once(spark, tmp_path):
    normal_rows = [tick(i, 20 * i) for i in range(5000)]
    quotes_df = with_event_time(
        create_raw_ticks(spark, [*normal_rows, tick(-1, -1000, **HIGH_QUOTE)])
    )
    with (
        session_settings(spark, NO_BROADCAST),
        recorded_stages(spark, tmp_path / "log") as stages,
        crossed_markets.crossed_quotes(quotes_df) as crossed_df,
    ):
        assert_rows_equal(
            crossed_df.select("bid_arrival_id", "ask_arrival_id"), [(-1, 0)]
        )
    assert (
        len(normal_rows)
        < sum(stage["shuffled"] for stage in stages)
        < 1.5 * len(normal_rows)
    )


def test_nearby_quote_lookup_does_not_shuffle_quotes_after_stored_range(
    spark, tmp_path
):
    stored_df = with_event_time(
        create_raw_ticks(spark, [tick(-1, -1000), tick(-2, -MINUTE_MS)])
    )
    new_df = with_event_time(
        create_raw_ticks(spark, [tick(i, 2000 * i) for i in range(1000)])
    )
    with (
        session_settings(spark, NO_BROADCAST),
        recorded_stages(spark, tmp_path / "log") as stages,
    ):
        assert_rows_equal(
            crossed_markets.get_nearby_quotes(stored_df, new_df).select("arrival_id"),
            [(-1,)],
        )
    assert sum(stage["shuffled"] for stage in stages) < 20
    assert_rows_equal(
        crossed_markets.get_nearby_quotes(clean_raw_ticks(spark), new_df), []
    )


def test_earlier_quotes_are_computed_once(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    stored_df = clean_raw_ticks(spark, tick(1, **HIGH_QUOTE))
    earlier_df = stored_df.mapInArrow(count_rows, stored_df.schema)
    with crossed_markets.crossed_quotes(
        clean_raw_ticks(spark, tick(2, 1000)), earlier_df
    ) as crossed_df:
        assert_rows_equal(
            crossed_df.select("bid_arrival_id", "ask_arrival_id"), [(1, 2)]
        )
    assert rows_processed.value == 1


def test_crossed_quotes_handle_null_keys_duplicate_ids_and_pre_epoch_timestamps(spark):
    rows = [
        tick(1, event_timestamp=-1000, **HIGH_QUOTE),
        *[
            tick(2, event_timestamp=timestamp)
            for timestamp in (-2001, -2000, 0, 0, 1, None)
        ],
        tick(None, event_timestamp=-1),
        tick(3, event_timestamp=-1000, exchange=None),
        tick(4, event_timestamp=-1000, bid=None, ask=None),
        tick(5, symbol=None),
        tick(6, symbol=None, **HIGH_QUOTE),
    ]
    expected = [(1, 2, -1000), (1, 2, 1000), (1, 2, 1000), (1, None, 999)]
    with crossed_markets.crossed_quotes(
        with_event_time(create_raw_ticks(spark, rows))
    ) as crossed_df:
        assert_rows_equal(
            crossed_df.select("bid_arrival_id", "ask_arrival_id", "lag_ms"), expected
        )
    with crossed_markets.crossed_quotes(clean_raw_ticks(spark)) as crossed_df:
        assert_rows_equal(crossed_df, [])


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = Random(0)
    volumes = [int(rng.lognormvariate(5, 2)) + 1 for _ in range(20_000)]
    rows = [tick(i, i, 2.0, volume=volume) for i, volume in enumerate(volumes)]
    no_volume_rows = [tick(-1, -1, volume=0), tick(-2, -2, volume=None)]
    (result,) = feed_health.estimate_trade_value_quantiles(
        clean_raw_ticks(spark, *rows, *no_volume_rows)
    ).collect()
    trade_values = sorted(2.0 * volume for volume in volumes)
    count = len(volumes)
    assert result.tick_count == count
    for estimate, quantile in [
        (result.p50, 0.5),
        (result.p90, 0.9),
        (result.p99, 0.99),
    ]:
        assert estimate in trade_values
        assert bisect_left(trade_values, estimate) <= (quantile + 0.005) * count
        assert bisect_right(trade_values, estimate) >= (quantile - 0.005) * count


def test_approx_distinct_counts_are_within_tolerance_and_rollups_do_not_double_count(
    spark,
):
    rows = [
        tick(i, i, symbol=f"S{i % 499}", exchange=["X", None][i % 2])
        for i in range(20_000)
    ]
    replayed_rows = [
        row | {"landed_at": MARKET_OPEN.replace(day=28)} for row in rows[:1000]
    ]
    estimates = feed_health.estimate_distinct_counts(
        create_raw_ticks(spark, rows + replayed_rows)
    ).collect()
    distinct_by_row_count = {
        10_000: 10_000,
        500: 500,
        20_000: 20_000,
        1000: 1000,
        21_000: 20_000,
    }
    assert sorted(row.level for row in estimates) == [
        "ALL",
        *["DAY"] * 2,
        *["EXCHANGE_DAY"] * 4,
    ]
    assert {row.exchange for row in estimates} == {"X", "UNKNOWN", None}
    for row in estimates:
        assert row.distinct_ticks == pytest.approx(
            distinct_by_row_count[row.row_count], rel=0.03
        )
        assert row.distinct_symbols == pytest.approx(499, rel=0.03)


def test_ticks_differing_only_in_null_position_are_distinct(spark):
    rows = [
        tick(1, bid=None, ask=5.0),
        tick(2, bid=5.0, ask=None),
        *[tick(3, bid=NAN)] * 2,
    ]
    totals_df = feed_health.estimate_distinct_counts(
        create_raw_ticks(spark, rows)
    ).filter("level = 'ALL'")
    assert_rows_equal(totals_df.select("row_count", "distinct_ticks"), [(4, 3)])
