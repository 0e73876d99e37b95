from datetime import date, datetime

from candlewick.functions import times
from tests.support import assert_column_mapping


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-09",
        "2024-02-09T00",
        "",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert_column_mapping(spark, times.parse_date, cases)


def test_parse_leading_date_ignores_utc_offset(spark):
    inputs = ["2024-12-02 23:00:00-05:00", "2024-12-02T00:00:00+14:00", "2024-12-02"]
    assert_column_mapping(
        spark, times.parse_leading_date, dict.fromkeys(inputs, date(2024, 12, 2))
    )


def test_parse_timestamp_assumes_utc_without_offset(spark):
    cases = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00.1234567": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00+05:30": datetime(2024, 3, 9, 21),
        "2024-03-10T02:30:00-0500": datetime(2024, 3, 10, 7, 30),
        "2024-03-10T25:00:00": None,
        "2024-03-10": None,
        "now": None,
    }
    assert_column_mapping(spark, times.parse_timestamp, cases)


def test_iso_timestamp_round_trips(spark):
    inputs = ["2024-11-03T04:15:00", "1969-12-31T23:59:59.999999"]
    cases = {text: text for text in inputs}
    assert_column_mapping(
        spark, lambda col: times.format_iso_timestamp(times.parse_timestamp(col)), cases
    )


def test_dates_and_intervals_round_down_before_epoch(spark):
    pre_epoch_timestamp = "1969-12-31T23:59:59.999"

    def parse_and_apply(func, *args):
        return lambda col: func(times.parse_timestamp(col), *args)

    assert_column_mapping(
        spark,
        parse_and_apply(times.utc_date),
        {pre_epoch_timestamp: date(1969, 12, 31)},
    )
    assert_column_mapping(
        spark, parse_and_apply(times.slot_of_day, 1800), {pre_epoch_timestamp: 47}
    )
    floor_cases = {pre_epoch_timestamp: datetime(1969, 12, 31, 23, 55)}
    assert_column_mapping(spark, parse_and_apply(times.floor_time, 300), floor_cases)
