"""Tests for loading vendor prices into Silver. API responses and corrupt files are synthetic."""

from pyspark.sql.functions import lit

from candlewick import schemas
from candlewick.jobs import silver_prices
from candlewick.sources import layouts
from candlewick.sources.readers import (
    read_raw_bars,
    read_raw_profiles,
    read_text_files,
)
from candlewick.sources.table import Table
from tests.builders import make_bar, make_bars_df, make_df, make_raw_bar, utc_datetime
from tests.support import assert_rows_equal, rows_of, stopped_at_first_publish


def silver_table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/silver", layouts.SILVER_PRICES_LAYOUT)


def test_append_with_schema_evolution_is_idempotent(spark, tmp_path):
    silver = silver_table(spark, tmp_path)
    silver_prices.overwrite_month_partitions(
        make_bars_df(spark, {"A": [1]}), silver.location
    )
    for dividend in (0.5, 9.0):
        batch_df = make_bars_df(spark, {"A": [7, 2]}).withColumn(
            "dividends", lit(dividend)
        )
        silver_prices.append_with_schema_evolution(batch_df, silver.location)
        assert_rows_equal(
            silver.read().select("close", "dividends"), [(1.0, None), (2.0, 0.5)]
        )


def test_upsert_survives_interruption_and_is_idempotent(spark, tmp_path):
    silver = silver_table(spark, tmp_path)
    existing_rows = [make_bar("A", 0, 1.0), make_bar("B", 0, 2.0)]
    batch_df = make_df(
        spark,
        schemas.TYPED_BAR_SCHEMA,
        [make_bar("A", 0, 9.0, ingested_at=utc_datetime(2024, 2, 1))],
    )
    silver_prices.overwrite_month_partitions(
        make_df(spark, schemas.TYPED_BAR_SCHEMA, existing_rows), silver.location
    )

    with stopped_at_first_publish(after=False):
        silver_prices.upsert_bars(batch_df, silver.location)
    assert_rows_equal(silver.read().select("close"), [(1.0,), (2.0,)])

    silver_prices.upsert_bars(batch_df, silver.location)
    merged_rows = rows_of(silver.read())
    assert_rows_equal(silver.read().select("close"), [(9.0,), (2.0,)])
    assert silver_prices.upsert_bars(batch_df, silver.location).isEmpty()
    assert_rows_equal(silver.read(), merged_rows)


def test_schema_enforcement_rejects_entire_batch_with_invalid_rows(spark, tmp_path):
    silver = silver_table(spark, tmp_path)
    valid_df = make_df(spark, schemas.RAW_BAR_SCHEMA, [make_raw_bar(open=None)])
    invalid_df = make_df(
        spark,
        schemas.RAW_BAR_SCHEMA,
        [make_raw_bar(symbol="B"), make_raw_bar(volume="x", close=None)],
    )
    assert (
        silver_prices.load_with_schema_enforcement(
            valid_df, silver.location
        ).failed_columns
        == []
    )
    result = silver_prices.load_with_schema_enforcement(invalid_df, silver.location)
    assert result.failed_columns == ["close", "volume"]
    assert_rows_equal(silver.read().select("symbol"), [("A",)])


def test_every_row_is_either_valid_or_quarantined(spark, tmp_path, caplog):
    rows = [
        make_raw_bar(),
        make_raw_bar(),
        make_raw_bar(high="0"),
        make_raw_bar(high="0"),
        make_raw_bar(date=None),
    ]
    raw_df = make_df(spark, schemas.RAW_BAR_SCHEMA, rows)
    result = silver_prices.quarantine_bars(
        raw_df, f"{tmp_path}/good", f"{tmp_path}/bad"
    )
    assert (result.good_rows, result.quarantined_rows) == (2, 3)
    assert result.reasons == {
        "non_positive_price": 2,
        "high_below_low": 2,
        "bad_date": 1,
    }
    assert "Quarantined 3 bars" in caplog.text
