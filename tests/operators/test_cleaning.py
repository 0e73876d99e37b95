from candlewick import schemas
from candlewick.operators import cleaning
from tests.builders import make_bar, day, make_df, make_raw_bar, utc_datetime
from tests.support import assert_rows_equal

LATER_TIMESTAMP = "2024-01-04T00:00:00"


def clean_raw_bars(spark, *rows, **options):
    return cleaning.clean_bars(make_df(spark, schemas.RAW_BAR_SCHEMA, rows), **options)


def create_typed_bars(spark, *rows):
    return make_df(spark, schemas.TYPED_BAR_SCHEMA, rows)


def test_deduplication_keeps_latest_ingestion_per_symbol_and_date(spark):
    rows = (
        make_raw_bar(close="11"),
        make_raw_bar(close="10.5", ingested_at=LATER_TIMESTAMP),
        make_raw_bar(symbol="a"),
    )
    assert_rows_equal(
        clean_raw_bars(spark, *rows).select("symbol", "close"),
        [("A", 10.5), ("a", 11.0)],
    )


def test_invalid_rows_are_rejected(spark):
    rows = [
        make_raw_bar(symbol=str(close), close=close)
        for close in ("-1", "0", "NaN", "", None)
    ]
    rows += [
        make_raw_bar(symbol=None),
        make_raw_bar(date="2024-02-30"),
        make_raw_bar(symbol="KEPT", high="1"),
    ]
    assert_rows_equal(clean_raw_bars(spark, *rows).select("symbol"), [("KEPT",)])


def test_keeps_older_valid_row_over_newer_invalid_duplicate(spark):
    rows = make_raw_bar(close="11"), make_raw_bar(
        close="0", ingested_at=LATER_TIMESTAMP
    )
    assert_rows_equal(clean_raw_bars(spark, *rows).select("close"), [(11.0,)])


def test_ties_are_broken_by_descending_values_with_nulls_last(spark):
    rows = (
        make_raw_bar(open=None, volume="900"),
        make_raw_bar(open="-5"),
        make_raw_bar(close="99", ingested_at=""),
    )
    assert_rows_equal(
        clean_raw_bars(spark, *rows).select("open", "close", "volume"),
        [(-5.0, 11.0, 100)],
    )


def test_as_of_excludes_later_and_null_ingestion_times(spark):
    rows = (
        make_raw_bar(),
        make_raw_bar(close="12", ingested_at=LATER_TIMESTAMP),
        make_raw_bar(symbol="B", ingested_at=None),
    )
    snapshot = clean_raw_bars(spark, *rows, as_of=utc_datetime(2024, 1, 3))
    assert_rows_equal(snapshot.select("symbol", "close"), [("A", 11.0)])


def test_validation_lists_all_violated_rules_in_order(spark):
    rows = [
        make_raw_bar(),
        make_raw_bar(symbol=None, date="x", close=None, high="-1"),
        make_raw_bar(low=None),
    ]
    reasons = cleaning.validate_bars(
        make_df(spark, schemas.RAW_BAR_SCHEMA, rows)
    ).select("reasons")
    all_reasons = (
        "missing_symbol,bad_date,missing_close,non_positive_price,high_below_low"
    )
    assert_rows_equal(reasons, [("",), ("",), (all_reasons,)])


def test_upserts_only_new_bars_and_strictly_later_ingestions(spark):
    early = utc_datetime(2024, 2, 1)
    late = utc_datetime(2024, 2, 2)
    ingestion_times = {
        "later": (early, late),
        "equal": (late, late),
        "earlier": (late, early),
    }
    ingestion_times |= {
        "dated": (None, early),
        "undated": (early, None),
        "neither": (None, None),
    }
    existing, batch = (
        [
            make_bar(name, 0, 1.0, ingested_at=pair[side])
            for name, pair in ingestion_times.items()
        ]
        for side in (0, 1)
    )
    upserts = cleaning.get_bars_to_upsert(
        create_typed_bars(spark, *existing),
        create_typed_bars(spark, *batch, make_bar("new", 0, 1.0)),
    )
    expected = [("later", "UPDATED"), ("dated", "UPDATED"), ("new", "INSERTED")]
    assert_rows_equal(upserts.select("symbol", "action"), expected)


def test_diff_lists_changed_columns_and_ignores_ingestion_time(spark):
    old = create_typed_bars(
        spark,
        make_bar("SAME", 0, 1.0),
        make_bar("REVISED", 0, 1.0),
        make_bar("GONE", 0, 1.0),
    )
    new = create_typed_bars(
        spark,
        make_bar("SAME", 0, 1.0, ingested_at=utc_datetime(2024, 2, 1)),
        make_bar("REVISED", 0, 1.0, open=None, volume=5),
        make_bar("NEW", 0, 1.0),
    )
    assert_rows_equal(
        cleaning.diff_versions(old, new).select("symbol", "change", "changed_columns"),
        [
            ("REVISED", "UPDATE", "open,volume"),
            ("NEW", "INSERT", None),
            ("GONE", "DELETE", None),
        ],
    )


def test_detects_split_from_rescaled_date_range_but_not_single_correction(spark):
    loaded_at = utc_datetime(2024, 2, 1)
    restated_at = utc_datetime(2024, 2, 5)
    rows = [
        make_bar(symbol, n, 100.0, ingested_at=loaded_at)
        for symbol in "AB"
        for n in range(8)
    ]
    rows += [make_bar("A", n, 25.0, ingested_at=restated_at) for n in range(2, 8)]
    rows += [make_bar("B", 3, 25.0, ingested_at=restated_at)]
    splits = cleaning.detect_split_restatements(create_typed_bars(spark, *rows))
    assert_rows_equal(splits, [("A", restated_at.date(), day(2), day(7), 6, 4.0)])


def test_inconsistent_or_non_contiguous_corrections_are_not_splits(spark):
    loaded_at = utc_datetime(2024, 2, 1)
    restated_at = utc_datetime(2024, 2, 5)
    ratios = {
        "DISAGREE": dict(enumerate([10, 5, 2, 0.5, 0.2, 0.1])),
        "DRIFT": {n: 2 * 1.015**n for n in range(12)},
        "APART": dict.fromkeys(range(0, 12, 2), 2),
    }
    rows = [
        make_bar(name, n, 100.0, ingested_at=loaded_at)
        for name in ratios
        for n in range(12)
    ]
    for name, ratio_by_day in ratios.items():
        rows += [
            make_bar(name, n, 100 / ratio, ingested_at=restated_at)
            for n, ratio in ratio_by_day.items()
        ]
    assert_rows_equal(
        cleaning.detect_split_restatements(create_typed_bars(spark, *rows)), []
    )


def test_split_spanning_an_invalid_bar_is_reported_once(spark):
    loaded_at = utc_datetime(2024, 2, 1)
    restated_at = utc_datetime(2024, 2, 5)
    rows = [make_bar("A", n, 100.0, ingested_at=loaded_at) for n in range(20)]
    rows += [
        make_bar("A", n, 0.0 if n == 9 else 50.0, ingested_at=restated_at)
        for n in range(20)
    ]
    splits = cleaning.detect_split_restatements(create_typed_bars(spark, *rows))
    assert_rows_equal(splits, [("A", restated_at.date(), day(0), day(19), 19, 2.0)])
