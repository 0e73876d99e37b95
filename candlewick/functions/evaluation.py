"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row. Use the result as a top-level column.

    Catalyst inlines a column's expression into the filters and projections that reference it. It
    cannot inline through a generator, so a single-row explode acts as an optimization barrier.
    """
    return explode(array(expr))
