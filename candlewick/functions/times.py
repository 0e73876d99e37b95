"""UTC date and timestamp functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    overlay,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d++)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MINUTE_PRECISION_LENGTH = len("yyyy-MM-ddTHH:mm")


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null on invalid input."""
    return when(text.rlike(rf"{_DATE_PATTERN}\z"), text).try_cast("date")


def parse_leading_date(text: Column) -> Column:
    """Parse the date prefix of a timestamp string, ignoring any UTC offset."""
    return parse_date(substring(text, 1, len("yyyy-MM-dd")))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp (UTC unless it has an offset); return null on invalid input."""
    with_seconds = overlay(text, lit(":00"), _MINUTE_PRECISION_LENGTH + 1, 0)
    normalized = (
        when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(
                rf"{_DATE_PATTERN}{_TIME_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit(":00Z"))
        )
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
            with_seconds,
        )
    )
    return normalized.try_cast("timestamp")


def format_iso_timestamp(time: Column) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, without an offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(time), epoch)
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index for a date's month; consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col)


def slot_of_day(time: Column | str, seconds: int) -> Column:
    """Return the zero-based index of the ``seconds``-long bucket of ``time`` within its UTC day."""
    return floor(pmod(unix_seconds(time), DAY) / seconds).cast("int")


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its ``seconds``-long interval, aligned to the epoch."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of milliseconds from ``start`` to ``end``."""
    return unix_millis(end) - unix_millis(start)
