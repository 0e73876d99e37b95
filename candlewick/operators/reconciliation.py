"""Reconciliation of layers and sources using row counts and a traded-value checksum."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    format_string,
    greatest,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from candlewick.functions.numbers import is_positive, sum_or_zero
from candlewick.functions.times import utc_date
from candlewick.operators.cleaning import DEDUP_ORDER, is_valid_bar
from candlewick.operators.spans import sum_active_spans
from candlewick.operators.tick_bars import build_daily_bars
from candlewick.operators.ticks import is_regular_session, with_event_time
from candlewick.schemas import BAR_KEY, TICK_FIELDS
from candlewick.workspace import materialize

# Maximum fraction of Bronze rows dropped by cleaning, and maximum relative checksum difference.
COUNT_TOLERANCE = 0.101
CHECKSUM_TOLERANCE = 0.001


def checksum() -> Column:
    """Return an aggregate that sums close times volume over bars with a non-null volume."""
    return sum_or_zero(col("close") * col("volume"))


def reconcile_totals(
    totals: DataFrame,
    count_tolerance: float = COUNT_TOLERANCE,
    checksum_tolerance: float = CHECKSUM_TOLERANCE,
) -> DataFrame:
    """Reconcile a single row of layer counts and checksums. Null marks an unreadable layer."""
    bronze, silver, gold = (
        col(f"{layer}_count") for layer in ("bronze", "silver", "gold")
    )

    def build_result(status: str, template: str, *values: Column | str) -> Column:
        message = format_string(template, *values)
        return struct(lit(status).alias("status"), message.alias("issues"))

    def when_unreadable(measure: str, *layers: str) -> Column:
        names = [when(col(f"{layer}_{measure}").isNull(), layer) for layer in layers]
        unreadable_layers = concat_ws(", ", *names)
        return when(
            unreadable_layers != "",
            build_result("ERROR", "Unreadable layers: %s", unreadable_layers),
        )

    drop_percent = 100 * _drop_rate()
    count_result = (
        when_unreadable("count", "bronze", "silver", "gold")
        .when(
            (gold > silver) & (silver > 0),
            build_result(
                "FAIL", "Gold has %d rows, more than Silver's %d", gold, silver
            ),
        )
        .when(
            (silver > 0) & (_drop_rate() > count_tolerance),
            build_result(
                "WARN",
                "Silver dropped %.1f%% of Bronze's %d rows",
                drop_percent,
                bronze,
            ),
        )
        .otherwise(build_result("PASS", "All counts within expected range"))
    )
    checksum_cols = ["silver_checksum", "gold_checksum"]
    checksum_result = (
        when_unreadable("checksum", "silver", "gold")
        .when(
            _checksums_differ(checksum_tolerance),
            build_result(
                "FAIL", "Silver's checksum is %.2f but Gold's is %.2f", *checksum_cols
            ),
        )
        .otherwise(build_result("PASS", "Checksums match"))
    )
    counts = totals.select(
        lit("ohlcv").alias("dataset"),
        bronze,
        silver,
        gold,
        count_result.alias("verdict"),
    )
    checksums = totals.withColumns(
        {name: F.round(name, 2) for name in checksum_cols}
    ).select(
        lit("ohlcv_checksum").alias("dataset"),
        *checksum_cols,
        checksum_result.alias("verdict"),
    )
    results = counts.unionByName(checksums, allowMissingColumns=True)
    return results.select("dataset", bronze, silver, gold, *checksum_cols, "verdict.*")


def compare_by_symbol(
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    count_tolerance: float = COUNT_TOLERANCE,
    checksum_tolerance: float = CHECKSUM_TOLERANCE,
) -> DataFrame:
    """Reconcile counts and checksums per symbol and month across three layers of typed bars."""
    layers = {"bronze": bronze.dropna(subset=BAR_KEY), "silver": silver, "gold": gold}
    month = trunc("trade_date", "month").alias("month_start")
    traded_value = col("close") * col("volume")
    layer_measures = [
        bars.select(
            "symbol",
            month,
            lit(1).alias(f"{layer}_count"),
            traded_value.alias(f"{layer}_checksum"),
        )
        for layer, bars in layers.items()
    ]
    measures = [
        "bronze_count",
        "silver_count",
        "gold_count",
        "silver_checksum",
        "gold_checksum",
    ]
    status = (
        when(col("gold_count") != col("silver_count"), "COUNT_BREAK")
        .when(_checksums_differ(checksum_tolerance), "CHECKSUM_BREAK")
        .when(_drop_rate() > count_tolerance, "WARN")
        .otherwise("PASS")
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            layer_measures,
        )
        .groupBy("symbol", "month_start")
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
        .withColumn("status", status)
    )


def reconcile_by_ingestion_day(
    typed_bars: DataFrame, count_tolerance: float = COUNT_TOLERANCE
) -> DataFrame:
    """Reconcile Bronze against Silver as of the end of each ingestion day.

    To avoid cleaning Bronze once per day, each bar is assigned the date span in which it was the
    latest version. Each day's totals are then summed over the spans active on that day.
    """
    bar = col("bar")
    daily_versions = (
        typed_bars.filter(col("ingested_at").isNotNull())
        .groupBy(*BAR_KEY, utc_date("ingested_at").alias("since"))
        .agg(
            count("*").alias("pulled"),
            F.max(when(is_valid_bar(), struct(*DEDUP_ORDER))).alias("bar"),
        )
    )
    latest_first_window = Window.partitionBy(*BAR_KEY).orderBy(desc("since"))
    later_versions_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = (
        daily_versions.withColumn(
            "until",
            F.min(when(bar.isNotNull(), col("since"))).over(later_versions_window),
        )
        .groupBy("since", "until")
        .agg(
            F.sum("pulled").alias("pulled"),
            count(bar).alias("silver_count"),
            F.sum(bar["close"] * bar["volume"]).alias("silver_checksum"),
        )
    )
    spans = materialize(spans, "spans")
    bronze = spans.select("since", col("pulled").alias("bronze_count"))
    silver = spans.select("since", "until", "silver_count", "silver_checksum")
    totals = sum_active_spans(
        days=spans.select(col("since").alias("day")).distinct(),
        spans=bronze.unionByName(silver, allowMissingColumns=True),
        measures=["bronze_count", "silver_count", "silver_checksum"],
    )
    exceeds_tolerance = (col("silver_count") > 0) & (col("drop_rate") > count_tolerance)
    return (
        totals.withColumnRenamed("day", "run_date")
        .withColumn("drop_rate", _drop_rate())
        .withColumn("status", when(exceeds_tolerance, "WARN").otherwise("PASS"))
    )


def compare_closes(
    ticks: DataFrame, bars: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare the last regular-session trade with the vendor close on days the tick feed covers."""
    regular_ticks = ticks.filter(is_regular_session())
    feed_closes = build_daily_bars(regular_ticks).select(
        *BAR_KEY, "tick_count", col("close").alias("tick_close")
    )
    feed_days = regular_ticks.select(
        utc_date("event_timestamp").alias("trade_date")
    ).distinct()
    vendor_closes = bars.join(broadcast(feed_days), "trade_date", "left_semi").select(
        *BAR_KEY, col("close").alias("vendor_close")
    )
    tick_close = col("tick_close")
    vendor_close = col("vendor_close")
    status = (
        when(vendor_close.isNull(), "TICKS_ONLY")
        .when(tick_close.isNull(), "BAR_ONLY")
        .when(
            F.round(F.abs(tick_close - vendor_close) / vendor_close, 9) > tolerance,
            "BREAK",
        )
        .otherwise("MATCH")
    )
    joined = feed_closes.join(vendor_closes, list(BAR_KEY), "full")
    return joined.fillna({"tick_count": 0}).withColumn("status", status)


def account_for_ticks(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Check per event date that Bronze rows equal invalid prices plus duplicates plus Silver rows.

    ``unexplained`` is positive if Silver is missing ticks and negative if it has extra ticks.
    """
    event_date = utc_date("event_timestamp").alias("event_date")
    has_valid_price = is_positive(col("price"))
    row_count = col("count")
    distinct_ticks = with_event_time(bronze).groupBy(*TICK_FIELDS).count()
    bronze_counts = distinct_ticks.select(
        event_date,
        row_count.alias("bronze_count"),
        when(~has_valid_price, row_count).alias("bad_prices"),
        when(has_valid_price, row_count - 1).alias("copies"),
    )
    silver_counts = silver.select(event_date, lit(1).alias("silver_count"))
    outcome_cols = ["bad_prices", "copies", "silver_count"]
    return (
        bronze_counts.unionByName(silver_counts, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *[sum_or_zero(name).alias(name) for name in ("bronze_count", *outcome_cols)]
        )
        .withColumn("unexplained", col("bronze_count") - sum(map(col, outcome_cols)))
        .withColumn("status", when(col("unexplained") == 0, "PASS").otherwise("FAIL"))
    )


def _drop_rate() -> Column:
    return try_divide(col("bronze_count") - col("silver_count"), "bronze_count")


def _checksums_differ(tolerance: float) -> Column:
    silver = col("silver_checksum")
    gold = col("gold_checksum")
    return F.abs(silver - gold) > tolerance * greatest(F.abs(silver), lit(1.0))
