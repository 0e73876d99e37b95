import pytest

from candlewick import schemas
from candlewick.jobs import controls, silver_prices
from candlewick.sources import layouts
from candlewick.sources.table import Table
from tests.builders import NAN, make_bars_df, day, make_df, make_raw_bar
from tests.support import assert_rows_equal


def test_every_check_run_is_recorded_and_only_quality_gate_raises(spark, tmp_path):
    prices_path = f"{tmp_path}/prices"
    results_path = f"{tmp_path}/results"
    silver_prices.overwrite_month_partitions(
        make_bars_df(spark, {"A": [1]}), prices_path
    )
    controls.check_prices(spark, prices_path, results_path, day(3)).require_pass()
    stale_run = controls.check_prices(spark, prices_path, results_path, day(4))
    with pytest.raises(controls.QualityGateError, match="freshness_silver.ohlcv"):
        stale_run.require_pass()
    run_counts_df = (
        Table(spark, results_path, layouts.CHECK_RESULTS_LAYOUT)
        .read()
        .groupBy("run_timestamp")
        .count()
    )
    assert_rows_equal(run_counts_df.select("count"), [(7,), (7,)])


def test_failing_month_does_not_block_other_months(spark, tmp_path, caplog):
    prices_df = make_bars_df(spark, {"A": [1] * 31 + [NAN] + [1] * 29})
    month_status_df = controls.publish_passing_months(prices_df, str(tmp_path))
    assert_rows_equal(
        month_status_df.select("month", "status", "published_rows"),
        [(1, "PUBLISHED", 31), (2, "BLOCKED", 0), (3, "PUBLISHED", 1)],
    )
    assert "Held back month 2 of 2024: {'bad_price_rows': 1}" in caplog.text


def test_reconciliation_reports_missing_and_corrupt_layers_as_errors(spark, tmp_path):
    bronze_path, silver_path, gold_path = (
        f"{tmp_path}/{layer}" for layer in ("bronze", "silver", "gold")
    )
    make_df(spark, schemas.RAW_BAR_SCHEMA, [make_raw_bar()]).write.json(bronze_path)
    # Simulate a corrupt Silver layer with a synthetic file.
    (tmp_path / "silver").write_text("not Parquet")
    run = controls.reconcile_layers(
        spark, [bronze_path], silver_path, gold_path, f"{tmp_path}/summary"
    )
    status_df = run.results.select("status", "issues")
    assert_rows_equal(status_df, [("ERROR", "Unreadable layers: silver, gold")] * 2)
