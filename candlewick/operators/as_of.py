"""Current and point-in-time lookups on the SCD Type 2 company dimension.

Real dimensions contain overlapping, zero-length and duplicate versions. These are resolved before
joining, so each fact matches at most one row and the result needs no deduplication. Among
conflicting versions, the latest ``effective_from`` wins, with ties going to the greatest
attribute values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    dense_rank,
    explode,
    floor,
    last_day,
    lead,
    least,
    length,
    lit,
    sequence,
    stack,
    struct,
    unix_date,
    when,
)

from candlewick.functions.times import month_index
from candlewick.operators.ordering import deduplicate_by_key

_OPEN_END_DAY = 2**31 - 1


def version_start_day() -> Column:
    """Return a version's inclusive start date in epoch days."""
    return unix_date("effective_from")


def version_end_day() -> Column:
    """Return a version's exclusive end date in epoch days, or ``_OPEN_END_DAY`` if open-ended."""
    return coalesce(unix_date("effective_to"), lit(_OPEN_END_DAY))


def get_current_attributes(
    dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row of attributes for each symbol that has a current version."""
    current = dimension.filter("is_current").select(
        "symbol", "effective_from", *attributes
    )
    latest = deduplicate_by_key(current, ["symbol"], ["effective_from", *attributes])
    return latest.drop("effective_from")


def with_current_attributes(
    facts: DataFrame, dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add the current attributes to every fact. Spark broadcasts them if they are small enough."""
    return facts.join(get_current_attributes(dimension, attributes), "symbol", "left")


def build_version_timeline(
    dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Resolve versions into disjoint spans of epoch days, from ``span_start`` to ``span_end``.

    A symbol's spans are the leaves of a segment tree. Each version is assigned to the O(log n)
    nodes that cover its interval, and each span takes the greatest version on its path to the root.
    This keeps the work at O(n log n) however many versions overlap.
    """
    # Deduplicate identical intervals first, so the calendar bounds the row count per symbol.
    endpoints = (
        dimension.filter(version_end_day() > version_start_day())
        .groupBy(
            "symbol", version_start_day().alias("start"), version_end_day().alias("end")
        )
        .agg(F.max(struct("effective_from", *attributes)).alias("version"))
        .repartition("symbol")
        .withColumn("span_start", explode(array("start", "end")))
    )
    symbol_window = Window.partitionBy("symbol")
    leaf = col("leaf")
    span_window = symbol_window.orderBy("span_start")
    interval_window = Window.partitionBy("symbol", "start", "end")
    tree_bounds = {
        "first_leaf": F.min(leaf).over(interval_window),
        "end_leaf": F.max(leaf).over(interval_window),
        "levels": length(F.bin(F.max(leaf).over(symbol_window))),
    }
    endpoint_levels = (
        endpoints.withColumn("leaf", dense_rank().over(span_window) - 1)
        .withColumns(tree_bounds)
        .withColumn("level", explode(sequence(lit(0), col("levels") - 1)))
    )

    node_width = F.pow(lit(2), "level")
    start_node = ceil(col("first_leaf") / node_width)
    end_node = floor(col("end_leaf") / node_width)
    boundary_node = when(leaf == col("first_leaf"), start_node).otherwise(end_node - 1)
    candidate_version = when(start_node < end_node, col("version"))
    node_rows = stack(
        lit(2),
        lit(False),
        boundary_node,
        candidate_version,
        lit(True),
        floor(leaf / node_width),
    )
    return (
        endpoint_levels.select(
            "symbol", "span_start", "level", node_rows.alias("is_span", "node", "offer")
        )
        .withColumn(
            "offer", F.max("offer").over(Window.partitionBy("symbol", "level", "node"))
        )
        .filter("is_span")
        .groupBy("symbol", "span_start")
        .agg(F.max("offer").alias("version"))
        .withColumn("span_end", lead("span_start").over(span_window))
        .filter(col("version").isNotNull())
        .select("symbol", "span_start", "span_end", "version.*")
    )


def with_point_in_time_attributes(
    facts: DataFrame,
    dimension: DataFrame,
    attributes: Sequence[str],
    date_column: str = "trade_date",
) -> DataFrame:
    """Add the attributes and ``effective_from`` of the version in effect on each fact's date."""
    spans = build_version_timeline(dimension, attributes).withColumnRenamed(
        "symbol", "span_symbol"
    )
    fact_day = unix_date(date_column)
    is_in_span = (col("span_start") <= fact_day) & (fact_day < col("span_end"))
    joined = facts.join(
        spans, (col("symbol") == col("span_symbol")) & is_in_span, "left"
    )
    return joined.select(*facts.columns, *attributes, "effective_from")


def build_month_end_universe(
    dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the companies active at each month end, through the latest version's start month."""
    cutoff_day = dimension.select(
        unix_date(last_day(F.max("effective_from"))) + 1
    ).scalar()
    start_date = date_from_unix_date("span_start")
    end_date = date_from_unix_date(least("span_end", cutoff_day))
    return (
        build_version_timeline(dimension, attributes)
        .withColumn("month_ends", month_index(end_date) - month_index(start_date))
        .filter(col("month_ends") > 0)
        .withColumn("offset", explode(sequence(lit(0), col("month_ends") - 1)))
        .select(
            last_day(add_months(start_date, col("offset"))).alias("as_of"),
            "symbol",
            "effective_from",
            *attributes,
        )
    )
