"""Data-quality checks on price tables, and reports on their history."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    greatest,
    inline,
    isnan,
    lit,
    max_by,
    month,
    struct,
    unix_date,
    when,
    year,
)

from candlewick.functions.numbers import is_positive, sum_or_zero
from candlewick.functions.times import utc_date
from candlewick.operators.cleaning import is_valid_bar, typed_columns
from candlewick.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    SILVER_BAR_SCHEMA,
)

MAX_LAG_DAYS = 3

_REQUIRED_COLUMNS = ("symbol", "close", "trade_date")


class RowCheck(NamedTuple):
    """A row-level validation rule. ``fault`` completes the message "3 of 100 rows ..."."""

    kind: str
    subject: str
    is_violated: Column
    fault: str


def check_status(has_passed: Column) -> Column:
    """Return PASS if the condition is true, and FAIL if it is false or null."""
    return when(has_passed, "PASS").otherwise("FAIL")


def has_invalid_price() -> Column:
    """Check whether any price is NaN, infinite, zero or negative. Null prices are not flagged."""
    return reduce(or_, [~is_positive(col(name)) for name in PRICE_COLUMNS])


def has_high_below_low() -> Column:
    """Check whether the high is below the low and neither is NaN."""
    return (col("high") < col("low")) & ~isnan("low")


def price_checks() -> list[RowCheck]:
    """Return the row-level checks for a Silver price table."""
    return [
        *[
            RowCheck("completeness", c, col(c).isNull(), f"lack a {c}")
            for c in _REQUIRED_COLUMNS
        ],
        RowCheck(
            "range",
            "positive_prices",
            has_invalid_price(),
            "have a non-positive or invalid price",
        ),
        RowCheck(
            "integrity",
            "high_gte_low",
            has_high_below_low(),
            "have a high below their low",
        ),
    ]


def run_checks(
    prices: DataFrame,
    table_name: str,
    run_date: date,
    max_lag_days: int = MAX_LAG_DAYS,
    row_checks: Sequence[RowCheck] | None = None,
) -> DataFrame:
    """Run row-level, duplicate-key and freshness checks in one scan; return one row per check."""
    checks = price_checks() if row_checks is None else row_checks
    checks_by_col = {f"violations_{index}": check for index, check in enumerate(checks)}
    totals = _count_violations(
        prices, {name: check.is_violated for name, check in checks_by_col.items()}
    )

    def build_result(
        name: str, has_passed: Column, rows_affected: Column, details: Column
    ) -> Column:
        return struct(
            lit(name).alias("check_name"),
            lit(table_name).alias("table_name"),
            check_status(has_passed).alias("status"),
            rows_affected.cast("long").alias("rows_affected"),
            col("total_rows"),
            details.alias("details"),
        )

    def build_count_result(
        kind: str, subject: str, count_col: str, message: str
    ) -> Column:
        rows_affected = col(count_col)
        details = format_string(
            "%d of %d rows %s.", rows_affected, "total_rows", lit(message)
        )
        return build_result(
            f"{kind}_{table_name}_{subject}", rows_affected == 0, rows_affected, details
        )

    lag = datediff(lit(run_date), "latest_date")
    template = (
        "The latest trade_date is %s, a lag of %d days; the threshold is %d days."
    )
    freshness_details = when(lag.isNull(), "The table has no dated rows.").otherwise(
        format_string(
            template, col("latest_date").cast("string"), lag, lit(max_lag_days)
        )
    )
    results = [
        *[
            build_count_result(check.kind, check.subject, name, check.fault)
            for name, check in checks_by_col.items()
        ],
        build_result(
            f"freshness_{table_name}", lag <= max_lag_days, lit(0), freshness_details
        ),
        build_count_result(
            "duplicates",
            "_".join(BAR_KEY),
            "duplicate_rows",
            "repeat another row's key",
        ),
    ]
    return totals.select(inline(array(results)))


MONTHLY_VIOLATION_COLUMNS = (
    "incomplete_rows",
    "bad_price_rows",
    "inverted_rows",
    "duplicate_rows",
)


def check_months(prices: DataFrame) -> DataFrame:
    """Count violations per calendar month, marking it PUBLISHED if it has none, else BLOCKED."""
    conditions = {
        "incomplete_rows": reduce(
            or_, [col(name).isNull() for name in _REQUIRED_COLUMNS]
        ),
        "bad_price_rows": has_invalid_price(),
        "inverted_rows": has_high_below_low(),
    }
    month_cols = [year("trade_date").alias("year"), month("trade_date").alias("month")]
    status = when(greatest(*MONTHLY_VIOLATION_COLUMNS) == 0, "PUBLISHED").otherwise(
        "BLOCKED"
    )
    return _count_violations(prices, conditions, month_cols).select(
        "year",
        "month",
        "total_rows",
        *MONTHLY_VIOLATION_COLUMNS,
        status.alias("status"),
    )


def build_schema_report(raw_bars: DataFrame) -> DataFrame:
    """Count the null, unparseable and successfully cast raw values for each Silver column."""
    cast_exprs = typed_columns()
    source_cols = {
        name: "date" if name == "trade_date" else name for name in cast_exprs
    }
    totals = raw_bars.agg(
        count("*").alias("total"),
        *[
            count(source).alias(f"filled_{name}")
            for name, source in source_cols.items()
        ],
        *[count(expr).alias(f"typed_{name}") for name, expr in cast_exprs.items()],
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(SILVER_BAR_SCHEMA[name].dataType.simpleString()).alias("data_type"),
            lit(not SILVER_BAR_SCHEMA[name].nullable).alias("is_required"),
            (col("total") - col(f"filled_{name}")).alias("null_rows"),
            (col(f"filled_{name}") - col(f"typed_{name}")).alias("unreadable_rows"),
            col(f"typed_{name}").alias("typed_rows"),
        )
        for name in cast_exprs
    ]
    violates_not_null = col("is_required") & (col("null_rows") > 0)
    status = check_status((col("unreadable_rows") == 0) & ~violates_not_null)
    return totals.select(inline(array(column_stats))).withColumn("status", status)


def find_duplicate_keys(typed_bars: DataFrame) -> DataFrame:
    """Return duplicate symbol-date keys. A ``variant_count`` of 1 means their values all match."""
    variants = typed_bars.groupBy(*BAR_KEY, *BAR_VALUE_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    key_stats = variants.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variant_count"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
    )
    return key_stats.filter(col("row_count") > 1)


def check_symbol_freshness(
    typed_bars: DataFrame,
    watchlist: DataFrame,
    run_date: date,
    max_lag_days: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Check how many days each watchlist symbol's latest valid bar lags behind ``run_date``."""
    coverage = (
        typed_bars.filter(is_valid_bar())
        .groupBy("symbol")
        .agg(
            count_distinct("trade_date").alias("bars"),
            F.max("trade_date").alias("latest"),
        )
    )
    lag = datediff(lit(run_date), "latest")
    return watchlist.join(coverage, "symbol", "left").select(
        "symbol",
        "exchange",
        coalesce("bars", lit(0)).alias("bar_count"),
        col("latest").alias("latest_trade_date"),
        lag.alias("lag_days"),
        check_status(lag <= max_lag_days).alias("status"),
    )


def summarize_runs(results: DataFrame) -> DataFrame:
    """Count passed and failed checks per table and run. Any failed check fails the run."""
    has_passed = col("status") == "PASS"
    return (
        results.select(
            "table_name", "run_timestamp", "check_name", "status", "rows_affected"
        )
        .distinct()
        .groupBy("table_name", "run_timestamp")
        .agg(
            count_if(has_passed).alias("passed"),
            count_if(~has_passed).alias("failed"),
            F.max("rows_affected").alias("max_rows_affected"),
        )
        .withColumn("status", check_status(col("failed") == 0))
    )


def compute_check_trend(results: DataFrame) -> DataFrame:
    """Return each check's daily results, 7-day pass rate and start time of any ongoing failure."""
    check_key = ["table_name", "check_name"]
    run_timestamp = col("run_timestamp")
    has_passed = col("status") == "PASS"
    last_pass = F.max(when(has_passed, run_timestamp)).over(
        Window.partitionBy(*check_key, "run_date")
    )
    is_unresolved = col("last_pass").isNull() | (run_timestamp > col("last_pass"))
    daily_stats = (
        results.select(*check_key, "run_timestamp", "status", "rows_affected")
        .distinct()
        .withColumn("run_date", utc_date(run_timestamp))
        .withColumn("last_pass", last_pass)
        .groupBy(*check_key, "run_date")
        .agg(
            count_if(has_passed).alias("passed"),
            count_if(~has_passed).alias("failed"),
            max_by("rows_affected", run_timestamp).alias("rows_affected"),
            F.min(when(is_unresolved, run_timestamp)).alias("first_unresolved"),
        )
    )
    check_window = Window.partitionBy(check_key).orderBy(unix_date("run_date"))
    window_7d = check_window.rangeBetween(-6, 0)
    pass_rate = F.sum("passed").over(window_7d) / F.sum(
        col("passed") + col("failed")
    ).over(window_7d)
    # Gaps and islands: days with the same cumulative pass count belong to one failure streak.
    streak_window = Window.partitionBy(*check_key, "passes_so_far").orderBy("run_date")
    return (
        daily_stats.withColumns(
            {
                "pass_rate_7d": pass_rate,
                "passes_so_far": F.sum("passed").over(check_window),
            }
        )
        .withColumn("failing_since", F.min("first_unresolved").over(streak_window))
        .drop("first_unresolved", "passes_so_far")
    )


def _count_violations(
    prices: DataFrame, conditions: Mapping[str, Column], group_by: Sequence[Column] = ()
) -> DataFrame:
    """Count total rows, duplicate rows and the rows matching each condition.

    ``group_by`` expressions may reference the bar key columns.
    """
    counts_by_key = prices.groupBy(*BAR_KEY).agg(
        count("*").alias("copies"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return counts_by_key.groupBy(*group_by).agg(
        sum_or_zero("copies").alias("total_rows"),
        sum_or_zero(col("copies") - 1).alias("duplicate_rows"),
        F.max("trade_date").alias("latest_date"),
        *[sum_or_zero(name).alias(name) for name in conditions],
    )
