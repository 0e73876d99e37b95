from pyspark.sql.functions import col, month

from candlewick import schemas
from candlewick.jobs import companies, gold, silver_prices
from candlewick.operators import daily
from candlewick.sources import layouts
from candlewick.sources.readers import read_sector
from candlewick.sources.table import Table
from tests.builders import (
    make_bar,
    make_bars_df,
    day,
    make_df,
    make_profile,
    utc_datetime,
    make_company_version,
)
from tests.support import assert_rows_equal, get_input_files, stopped_at_first_publish


def test_sector_change_fully_propagates_to_gold_after_interrupted_merge(
    spark, tmp_path
):
    prices_path = f"{tmp_path}/prices"
    dimension = Table(spark, f"{tmp_path}/dimension", layouts.COMPANY_DIMENSION_LAYOUT)
    silver_prices.overwrite_month_partitions(
        make_bars_df(spark, {"A": [1, 2], "B": [3]}), prices_path
    )
    for day_offset, sector in enumerate(["Real Estate", "Energy"]):
        profile_df = make_df(
            spark,
            schemas.RAW_PROFILE_SCHEMA,
            [make_profile("A", day_offset, sector=sector)],
        )
        profile_df.write.json(f"{tmp_path}/profiles{day_offset}")

    def merge_snapshot(day_offset):
        bronze_path = f"{tmp_path}/profiles{day_offset}"
        return companies.merge_profiles(
            spark, bronze_path, dimension.location, day(day_offset)
        )

    def build_gold():
        return gold.silver_to_gold(
            spark, prices_path, dimension.location, f"{tmp_path}/gold"
        )

    assert merge_snapshot(0) == {"NEW": 1}
    assert (
        read_sector(spark, build_gold().portfolio.location, "Real Estate").count() == 2
    )

    with stopped_at_first_publish(after=False):
        merge_snapshot(1)
    assert_rows_equal(
        dimension.read().select("sector", "is_current"), [("Real Estate", True)]
    )
    assert merge_snapshot(1) == {"CHANGED": 1}
    assert merge_snapshot(1) == {}
    assert len(dimension.versions()) == 2

    tables = build_gold()
    expected_counts = {"Real Estate": 0, "Energy": 2, None: 1}
    portfolio_path = tables.portfolio.location
    assert {
        sector: read_sector(spark, portfolio_path, sector).count()
        for sector in expected_counts
    } == expected_counts
    assert_rows_equal(
        tables.daily.read_symbol("A").select("daily_return"), [(None,), (1.0,)]
    )


def test_incremental_refresh_matches_full_rebuild_and_preserves_unaffected_rows(
    spark, tmp_path
):
    silver = Table(spark, f"{tmp_path}/silver", layouts.SILVER_PRICES_LAYOUT)
    gold_path = f"{tmp_path}/gold"
    closes = [10 + i * 7 % 5 for i in range(100)]
    silver_prices.overwrite_month_partitions(
        make_bars_df(spark, {"A": closes, "B": closes}), silver.location
    )
    metrics = gold.publish_metrics(silver.read(), gold_path)
    initial_df = metrics.read()

    updates = [
        make_bar("A", 40, 99.0, ingested_at=utc_datetime(2024, 6, 1)),
        make_bar("A", 100, 5.0),
    ]
    silver_prices.upsert_bars(
        make_df(spark, schemas.TYPED_BAR_SCHEMA, updates), silver.location
    )
    assert gold.refresh_metrics(spark, silver.location, gold_path).count() == 32
    assert_rows_equal(
        metrics.read().select(*daily.METRIC_COLUMNS),
        daily.compute_rolling_metrics(silver.read()),
    )
    assert metrics.read().intersect(initial_df).count() == 200 - 31
    assert gold.refresh_metrics(spark, silver.location, gold_path).isEmpty()


def test_incremental_refresh_handles_bars_deleted_by_partition_overwrite(
    spark, tmp_path
):
    silver = Table(spark, f"{tmp_path}/silver", layouts.SILVER_PRICES_LAYOUT)
    gold_path = f"{tmp_path}/gold"
    closes = [10 + i * 7 % 5 for i in range(100)]
    bars_df = make_bars_df(spark, {"A": closes, "B": closes, "GONE": [None] * 40 + [1]})
    silver_prices.overwrite_month_partitions(bars_df, silver.location)
    metrics = gold.publish_metrics(silver.read(), gold_path)

    is_symbol_a_in_february = (col("symbol") == "A") & (month("trade_date") == 2)
    silver_prices.overwrite_month_partitions(
        bars_df.filter(is_symbol_a_in_february), silver.location
    )
    gold.refresh_metrics(spark, silver.location, gold_path)
    assert_rows_equal(
        metrics.read().select(*daily.METRIC_COLUMNS),
        daily.compute_rolling_metrics(silver.read()),
    )


def test_refreshing_all_tables_matches_full_rebuild_and_preserves_unaffected_files(
    spark, tmp_path, four_buckets
):
    prices_path = f"{tmp_path}/prices"
    dimension = Table(spark, f"{tmp_path}/dimension", layouts.COMPANY_DIMENSION_LAYOUT)
    common_args = spark, prices_path, dimension.location
    closes = [10 + i * 7 % 5 for i in range(40)]
    # The rolling windows around A's middle bar span two long trading halts.
    closes_with_halts = [*closes, *[None] * 150, 5, *[None] * 150, *closes]
    silver_prices.overwrite_month_partitions(
        make_bars_df(spark, {"A": closes_with_halts, "B": closes}), prices_path
    )

    def set_sector(sector):
        rows = [
            make_company_version("A", 0, sector=sector),
            make_company_version("B", 0, sector="Energy"),
        ]
        dimension.overwrite(make_df(spark, schemas.COMPANY_VERSION_SCHEMA, rows))

    def read_tables(tables):
        return [
            table.read() for table in (tables.daily, tables.metrics, tables.portfolio)
        ]

    def assert_refresh_equals_rebuild():
        refreshed_dfs = read_tables(gold.refresh_gold(*common_args, f"{tmp_path}/gold"))
        rebuilt_dfs = read_tables(
            gold.silver_to_gold(*common_args, f"{tmp_path}/rebuilt")
        )
        for actual_df, expected_df, initial_df in zip(
            refreshed_dfs, rebuilt_dfs, initial_dfs
        ):
            assert_rows_equal(
                actual_df.drop("processed_at"), expected_df.drop("processed_at")
            )
            assert get_input_files(initial_df.filter("symbol = 'B'")) < get_input_files(
                actual_df
            )

    set_sector("Energy")
    initial_dfs = read_tables(gold.refresh_gold(*common_args, f"{tmp_path}/gold"))
    updates = [make_bar("A", 190, 99.0, ingested_at=utc_datetime(2025, 6, 1))]
    silver_prices.upsert_bars(
        make_df(spark, schemas.TYPED_BAR_SCHEMA, updates), prices_path
    )
    with stopped_at_first_publish(after=True):
        gold.refresh_gold(*common_args, f"{tmp_path}/gold")
    assert_refresh_equals_rebuild()
    set_sector("Mining")
    assert_refresh_equals_rebuild()
