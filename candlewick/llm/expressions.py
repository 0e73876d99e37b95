"""Row-local column expressions for words and arrays, evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    replace,
    sequence,
    size,
    split,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NON_SPACE_WHITESPACE = "\t\n\v\f\r"


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null yields an empty array."""
    # Splitting on a single character uses Java's fast path, which bypasses the regex engine.
    normalized = coalesce(text, lit(""))
    for char in _NON_SPACE_WHITESPACE:
        normalized = replace(normalized, lit(char), lit(" "))
    return array_remove(split(normalized, " "), "")


def word_count(text: Column) -> Column:
    """Return the number of ``words`` in ``text``."""
    return size(words(text)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Doubling the stride on each pass takes O(n log n), whereas appending to an array takes O(n^2).
    """

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    def scan(array: Column) -> Column:
        max_level = floor(log2(size(array) + 0.5))
        return aggregate(
            sequence(lit(0), greatest(max_level, lit(0))), array, scan_step
        )

    return bind(numbers, scan)
