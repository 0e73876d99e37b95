"""Cast, validate and deduplicate raw string-typed daily bars into one bar per symbol and day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    dense_rank,
    lag,
    least,
    lit,
    median,
    struct,
    when,
)

from candlewick.functions.evaluation import evaluate_once
from candlewick.functions.numbers import parse_double, parse_long
from candlewick.functions.times import parse_leading_date, parse_timestamp, utc_date
from candlewick.operators.ordering import deduplicate_by_key
from candlewick.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS, RAW_BAR_SCHEMA

# Deduplication keeps the valid row that sorts highest by these columns for each symbol and day.
DEDUP_ORDER = ("ingested_at", "close", "open", "high", "low", "volume")

_MAX_CONSECUTIVE_MISSING_BARS = 2
_MIN_RANGE_COVERAGE = 0.9


def typed_columns() -> dict[str, Column]:
    """Map each Silver column to its parsing expression. Unparseable values become null."""
    return {
        "symbol": col("symbol"),
        "trade_date": parse_leading_date(col("date")),
        **{name: parse_double(col(name)) for name in PRICE_COLUMNS},
        "volume": parse_long(col("volume")),
        "ingested_at": parse_timestamp(col("ingested_at")),
    }


def cast_bars(raw: DataFrame) -> DataFrame:
    """Cast raw bars to the Silver types without filtering or deduplicating."""
    return _with_typed_bar(raw).select("bar.*")


def is_valid_bar() -> Column:
    """Check that a typed bar has a symbol, a date and a positive close."""
    return (
        col("symbol").isNotNull() & col("trade_date").isNotNull() & (col("close") > 0)
    )


def get_latest_bars(typed_bars: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest valid bar per symbol and day, among those ingested by ``as_of`` if given.

    Invalid rows are dropped before deduplication, so they never replace an older valid row.
    """
    valid_bars = typed_bars.filter(is_valid_bar())
    if as_of is not None:
        valid_bars = valid_bars.filter(col("ingested_at") <= lit(as_of))
    return deduplicate_by_key(valid_bars, BAR_KEY, DEDUP_ORDER)


def clean_bars(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Cast, filter and deduplicate raw bars into one Silver bar per symbol and day."""
    return get_latest_bars(cast_bars(raw), as_of)


def validate_bars(raw: DataFrame) -> DataFrame:
    """Return raw bars with their typed struct in ``bar`` and their failed rules in ``reasons``."""
    bar = col("bar")
    rules = {
        "missing_symbol": bar["symbol"].isNull(),
        "bad_date": bar["trade_date"].isNull(),
        "missing_close": bar["close"].isNull(),
        "non_positive_price": least(*[bar[name] for name in PRICE_COLUMNS]) <= 0,
        "high_below_low": bar["high"] < bar["low"],
    }
    return _with_typed_bar(raw).withColumn("reasons", _matching_condition_names(rules))


def get_bars_to_upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's bars that are new or ingested strictly later, tagged with ``action``."""
    existing_keys = existing.select(*BAR_KEY, struct("ingested_at").alias("stored"))
    is_new = col("stored").isNull()
    # Compare as structs so that a null timestamp sorts before any other.
    is_later = struct("ingested_at") > col("stored")
    action = when(is_new, "INSERTED").otherwise("UPDATED").alias("action")
    joined = batch.join(existing_keys, list(BAR_KEY), "left")
    return joined.filter(is_new | is_later).select(*batch.columns, action)


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the bars that were inserted, deleted or updated between two table versions."""
    before = old.select(*BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias("old"))
    after = new.select(*BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias("new"))
    return _classify_differences(before.join(after, list(BAR_KEY), "full"))


def get_changes_since(typed_bars: DataFrame, since: datetime) -> DataFrame:
    """Diff the latest bars against those as of ``since``, computing both in one aggregation."""
    bar = struct(*DEDUP_ORDER)
    was_ingested = col("ingested_at") <= lit(since)
    versions = [F.max(when(was_ingested, bar)).alias("old"), F.max(bar).alias("new")]
    return _classify_differences(
        typed_bars.filter(is_valid_bar()).groupBy(*BAR_KEY).agg(*versions)
    )


def detect_split_restatements(
    typed_bars: DataFrame,
    min_factor: float = 1.2,
    min_bars: int = 5,
    tolerance: float = 0.02,
) -> DataFrame:
    """Find ingestion dates on which a symbol's history was rescaled, as after a stock split.

    A bar is rescaled if its close changed by at least ``min_factor``, in either direction, since
    its previous ingestion date. A restatement is a run of consecutive rescaled bars, allowing for
    occasional bars missing from the load, whose old-to-new close ratios agree within ``tolerance``.
    ``split_ratio`` is the median ratio. Bars before ``first_date`` are still on the old scale and
    need to be re-ingested.
    """
    valid_bars = typed_bars.filter(is_valid_bar() & col("ingested_at").isNotNull())
    with_load_date = valid_bars.select(
        *BAR_KEY, "close", "ingested_at", utc_date("ingested_at").alias("day")
    )
    previous_close = lag("close").over(Window.partitionBy(*BAR_KEY).orderBy("day"))
    bar_number = dense_rank().over(Window.partitionBy("symbol").orderBy("trade_date"))
    load_window = Window.partitionBy("symbol", "day").orderBy("trade_date")
    ratio, position = col("ratio"), col("place")
    is_adjacent = (
        position - lag(position).over(load_window) <= 1 + _MAX_CONSECUTIVE_MISSING_BARS
    )
    continues_run = is_adjacent & (
        F.abs(ratio / lag(ratio).over(load_window) - 1) <= tolerance
    )
    return (
        deduplicate_by_key(with_load_date, [*BAR_KEY, "day"], ["ingested_at", "close"])
        .withColumn("place", bar_number)
        .withColumn("ratio", previous_close / col("close"))
        # A bar ingested for the first time has no ratio and does not count as a gap in the run.
        .withColumn("place", position - count_if(ratio.isNull()).over(load_window))
        .filter((ratio >= min_factor) | ((ratio > 0) & (ratio <= 1 / min_factor)))
        .withColumn("opening", when(continues_run, None).otherwise(col("trade_date")))
        .withColumn("first_date", F.max("opening").over(load_window))
        .groupBy("symbol", col("day").alias("restated_on"), "first_date")
        .agg(
            F.max("trade_date").alias("last_date"),
            count("*").alias("rescaled_bars"),
            median(ratio).alias("split_ratio"),
            (F.max(ratio) / F.min(ratio) - 1).alias("spread"),
            (count("*") / (F.max(position) - F.min(position) + 1)).alias("coverage"),
        )
        .filter((col("rescaled_bars") >= min_bars) & (col("spread") <= tolerance))
        .filter(col("coverage") >= _MIN_RANGE_COVERAGE)
        .drop("spread", "coverage")
    )


def _classify_differences(versions: DataFrame) -> DataFrame:
    old = col("old")
    new = col("new")
    change = col("change")
    changed_columns = _matching_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in BAR_VALUE_COLUMNS}
    )
    change_type = (
        when(old.isNull(), "INSERT")
        .when(new.isNull(), "DELETE")
        .when(changed_columns != "", "UPDATE")
    )
    return (
        versions.withColumn("change", change_type)
        .filter(change.isNotNull())
        .select(
            *BAR_KEY,
            change,
            when(change == "UPDATE", changed_columns).alias("changed_columns"),
            old["close"].alias("old_close"),
            new["close"].alias("new_close"),
            old["volume"].alias("old_volume"),
            new["volume"].alias("new_volume"),
        )
    )


def _with_typed_bar(raw: DataFrame) -> DataFrame:
    bar = struct(*[column.alias(name) for name, column in typed_columns().items()])
    return raw.select(*RAW_BAR_SCHEMA.names, evaluate_once(bar).alias("bar"))


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
