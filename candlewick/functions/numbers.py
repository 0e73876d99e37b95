"""Arithmetic and string parsing for prices and volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    substring_index,
    try_divide,
    when,
)

INFINITY = float("inf")
TRADING_DAYS_PER_YEAR = 252

_DECIMAL_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?\d++\.?\d*+ *+\z"


def is_positive(value: Column) -> Column:
    """Check for a finite, positive value. The upper bound excludes NaN, which sorts highest."""
    return (value > 0) & (value < INFINITY)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns infinite ones into NaN. Unlike a conditional,
    # it references the value only once, which matters when the expression is expensive.
    return nanvl(value % INFINITY, lit(None))


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(value), value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return coalesce(F.sum(value), lit(0))


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``, or null if the base is null or zero."""
    return try_divide(value - base, base)


def annualise(daily_stddev: Column) -> Column:
    """Annualise a daily standard deviation using the number of trading days per year."""
    return daily_stddev * TRADING_DAYS_PER_YEAR**0.5


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null on invalid input or overflow.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    return finite_or_null(
        when(text.rlike(_DECIMAL_NUMBER_PATTERN), text).try_cast("double")
    )


def parse_long(text: Column) -> Column:
    """Parse a decimal string as a long, truncating the fraction. Exact over the 64-bit range."""
    magnitude = F.abs(parse_double(text))
    return (
        when(
            text.rlike(_PLAIN_NUMBER_PATTERN),
            substring_index(text, ".", 1).try_cast("long"),
        )
        .when(magnitude < 1, lit(0))
        .when(magnitude < 1e19, text.try_cast("decimal(38, 18)").try_cast("long"))
    )
