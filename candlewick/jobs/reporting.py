"""Helpers for logging findings as counts and samples, without logging every affected row."""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame

_MAX_EXAMPLES = 10


def count_by(df: DataFrame, group_col: Column | str) -> Counter:
    """Return row counts per value of ``group_col``, which must have low, bounded cardinality."""
    return Counter(dict(df.groupBy(group_col).count().collect()))


def log_finding(
    log: logging.Logger, description: str, count: int, df: DataFrame
) -> None:
    """Log the affected row count with examples. The caller stores or returns the full set of rows."""
    if count:
        examples = ", ".join(" ".join(map(str, row)) for row in df.take(_MAX_EXAMPLES))
        log.warning(
            "%d %s: %s%s",
            count,
            description,
            examples,
            ", ..." if count > _MAX_EXAMPLES else "",
        )
