"""Aggregation over the date spans active on given days, without a range join.

Each span is decomposed into a few dyadic intervals (aligned, with power-of-two lengths). A day
falls in exactly one interval of each length, so an equi-join on those intervals matches it to its
spans. Unlike a running sum of start and end deltas, this never subtracts, so a very large value
leaves no floating-point error after its span ends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    unix_date,
    when,
)

from candlewick.functions.numbers import sum_or_zero

# Day number of 1970-01-01, chosen so that all dates in years 0 to 9999 fall between 1 and 2**22.
_EPOCH_DAY_OFFSET = 2**20
_DYADIC_INTERVAL_LENGTHS = [2**power for power in range(23)]


def sum_active_spans(
    days: DataFrame, spans: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` for each ``day`` over the spans where ``since`` <= day < ``until``.

    ``days`` must not contain duplicates. A null ``until`` marks an open-ended span.
    """
    length = col("length")
    first = col("first")
    end = col("end")
    since = _number("since")
    until = coalesce(_number("until"), lit(_DYADIC_INTERVAL_LENGTHS[-1]))
    # Keep only the unpaired interval at either end of a span; the rest merge into longer intervals.
    unpaired_indices = array(when(first % 2 == 1, first), when(end % 2 == 1, end - 1))
    sum_exprs = [sum_or_zero(name).alias(name) for name in measures]
    interval_totals = (
        _explode_interval_lengths(spans)
        .withColumns({"first": ceil(since / length), "end": floor(until / length)})
        .filter(first < end)
        .withColumn("piece", explode(unpaired_indices))
        .filter(col("piece").isNotNull())
        .groupBy("length", "piece")
        .agg(*sum_exprs)
    )
    day_intervals = _explode_interval_lengths(days).withColumn(
        "piece", floor(_number("day") / length)
    )
    return (
        day_intervals.join(interval_totals, ["length", "piece"], "left")
        .groupBy("day")
        .agg(*sum_exprs)
    )


def _explode_interval_lengths(df: DataFrame) -> DataFrame:
    return df.withColumn("length", explode(lit(_DYADIC_INTERVAL_LENGTHS)))


def _number(date_col: str) -> Column:
    return unix_date(date_col) + _EPOCH_DAY_OFFSET
