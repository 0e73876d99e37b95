from candlewick.functions.numbers import (
    finite_or_null,
    is_positive,
    parse_double,
    parse_long,
)
from tests.builders import INF, NAN
from tests.support import assert_column_mapping


def test_parse_double_accepts_decimal_strings(spark):
    cases = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.5E2": 150.0,
        "1e-999": 0.0,
    }
    assert_column_mapping(spark, parse_double, cases)


def test_parse_double_returns_null_for_malformed_or_non_finite_input(spark):
    invalid_inputs = [
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "2f",
        "0x1p3",
        "1,000",
        "1\n",
        "",
        ".",
        None,
    ]
    assert_column_mapping(spark, parse_double, dict.fromkeys(invalid_inputs))


def test_parse_long_truncates_fraction_without_precision_loss(spark):
    cases = {
        "12.9": 12,
        "-12.9": -12,
        " 7 ": 7,
        ".9": 0,
        "1.15e2": 115,
        "1e-99999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "9.223372036854775807e18": 2**63 - 1,
        "9223372036854775808": None,
        "1e19": None,
        "n/a": None,
    }
    assert_column_mapping(spark, parse_long, cases)


def test_finite_or_null_keeps_only_finite_values(spark):
    finite_cases = {value: value for value in (0.0, -1.5, 1.7e308, 5e-324)}
    assert_column_mapping(
        spark, finite_or_null, finite_cases | dict.fromkeys([NAN, INF, -INF, None])
    )


def test_nan_and_infinity_are_not_positive(spark):
    cases = {0.01: True, 0.0: False, -1.0: False, NAN: False, INF: False, None: None}
    assert_column_mapping(spark, is_positive, cases)
