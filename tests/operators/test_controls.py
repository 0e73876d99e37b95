import pytest
from pyspark.sql.functions import col

from candlewick import schemas
from candlewick.operators import quality, reconciliation
from candlewick.operators.ticks import clean_ticks
from tests.builders import NAN, MARKET_OPEN, make_bar, day, make_df, tick, utc_datetime
from tests.support import assert_rows_equal


def run_checks(spark, rows, run_day, **options):
    prices = make_df(spark, schemas.TYPED_BAR_SCHEMA, rows)
    results = quality.run_checks(prices, "t", day(run_day), **options).collect()
    return {row.check_name: (row.status, row.rows_affected) for row in results}


def test_each_check_counts_its_own_violations(spark):
    rows = [
        make_bar(None, 0, 1.0),
        make_bar(None, 0, 1.0),
        make_bar("A", 0, None),
        make_bar("B", 0, 1.0, low=NAN),
        make_bar("C", 0, 1.0, open=0.0, high=0.5),
    ]
    assert run_checks(spark, rows, run_day=3) == {
        "completeness_t_symbol": ("FAIL", 2),
        "completeness_t_close": ("FAIL", 1),
        "completeness_t_trade_date": ("PASS", 0),
        "range_t_positive_prices": ("FAIL", 2),
        "integrity_t_high_gte_low": ("FAIL", 1),
        "freshness_t": ("PASS", 0),
        "duplicates_t_symbol_trade_date": ("FAIL", 1),
    }


@pytest.mark.parametrize("rows", [[], [make_bar("A", 0, 1.0)]], ids=["empty", "stale"])
def test_empty_or_stale_table_fails_only_freshness_check(spark, rows):
    results = run_checks(spark, rows, run_day=4)
    assert [name for name, (status, _) in results.items() if status == "FAIL"] == [
        "freshness_t"
    ]


def test_supports_custom_row_checks(spark):
    check = quality.RowCheck(
        "range", "volume", col("volume") < 0, "have a negative volume"
    )
    results = run_checks(
        spark, [make_bar("A", 0, 1.0, volume=-1)], run_day=0, row_checks=[check]
    )
    assert results["range_t_volume"] == ("FAIL", 1)


def test_failure_streak_continues_across_days_without_runs(spark):
    runs = {
        (1, 6): "FAIL",
        (1, 7): "PASS",
        (1, 8): "FAIL",
        (7, 6): "FAIL",
        (8, 6): "PASS",
    }
    rows = [
        {
            "check_name": "c",
            "table_name": "t",
            "status": status,
            "run_timestamp": utc_datetime(2024, 1, *day_and_hour),
        }
        for day_and_hour, status in runs.items()
    ]
    trend = quality.compute_check_trend(
        make_df(spark, schemas.CHECK_RESULT_SCHEMA, rows + rows)
    )
    failing_since = utc_datetime(2024, 1, 1, 8).replace(tzinfo=None)
    assert_rows_equal(
        trend.select("run_date", "pass_rate_7d", "failing_since"),
        [
            (day(0), 1 / 3, failing_since),
            (day(6), 1 / 4, failing_since),
            (day(7), 1 / 2, None),
        ],
    )


@pytest.mark.parametrize(
    ("totals", "on_counts", "on_checksums"),
    [
        ((1000, 899, 899, 1000.0, 1001.0), "PASS", "PASS"),
        ((1000, 898, 898, 1000.0, 1001.01), "WARN", "FAIL"),
        ((1000, 500, 501, 0.0, 0.01), "FAIL", "FAIL"),
        ((0, 0, 0, 0.0, 0.0), "PASS", "PASS"),
        ((None, 5, 5, 1.0, 1.0), "ERROR", "PASS"),
        ((5, 5, None, 1.0, None), "ERROR", "ERROR"),
    ],
)
def test_reconciliation_statuses(spark, totals, on_counts, on_checksums):
    columns = [
        "bronze_count",
        "silver_count",
        "gold_count",
        "silver_checksum",
        "gold_checksum",
    ]
    totals_df = make_df(
        spark, schemas.RECONCILIATION_RESULT_SCHEMA, [dict(zip(columns, totals))]
    ).select(columns)
    statuses = reconciliation.reconcile_totals(totals_df).select("dataset", "status")
    assert_rows_equal(
        statuses, [("ohlcv", on_counts), ("ohlcv_checksum", on_checksums)]
    )


def test_corrected_outlier_does_not_affect_later_checksums(spark):
    rows = [
        make_bar("A", 0, 1.25, ingested_at=utc_datetime(2024, 1, 2)),
        make_bar("B", 0, 1e30, ingested_at=utc_datetime(2024, 1, 2)),
        make_bar("B", 0, 2.0, ingested_at=utc_datetime(2024, 1, 5)),
        make_bar("B", 0, -1.0, ingested_at=utc_datetime(2024, 1, 9)),
    ]
    trend = reconciliation.reconcile_by_ingestion_day(
        make_df(spark, schemas.TYPED_BAR_SCHEMA, rows)
    )
    assert_rows_equal(
        trend.select("run_date", "bronze_count", "silver_count", "silver_checksum"),
        [(day(1), 2, 2, 1e32), (day(4), 3, 2, 325.0), (day(8), 4, 2, 325.0)],
    )


def test_tick_missing_from_silver_is_reported_as_unexplained(spark):
    bronze = make_df(
        spark, schemas.RAW_TICK_SCHEMA, [tick(1), tick(2), tick(3, 1), tick(4, 2, NAN)]
    )
    silver = clean_ticks(bronze).filter("arrival_id != 3")
    result = reconciliation.account_for_ticks(bronze, silver)
    assert_rows_equal(result, [(MARKET_OPEN.date(), 4, 1, 1, 1, 1, "FAIL")])
