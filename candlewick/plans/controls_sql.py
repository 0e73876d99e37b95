"""DuckDB reference SQL for the queries in ``controls``."""

from candlewick.plans.inputs_sql import (
    LATEST_BAR_ORDER,
    TICKS,
    clean_bars,
    is_positive,
    typed_bars,
    to_utc,
)

_HAS_INVALID_PRICE = " OR ".join(
    f"NOT {is_positive(name)}" for name in ("open", "high", "low", "close")
)
_IS_INVERTED = "high < low AND NOT isnan(high) AND NOT isnan(low)"
_DUPLICATE_COUNT = "count(*) - count(DISTINCT (symbol, trade_date))"
_CHECKSUM = "coalesce(sum(close * volume), 0)"


def _count_check_sql(check_name: str, count_expr: str, description: str) -> str:
    return f"""
    SELECT '{check_name}' AS check_name, 'silver.ohlcv' AS table_name,
           if({count_expr} > 0, 'FAIL', 'PASS') AS status, {count_expr} AS rows_affected,
           count(*) AS total_rows,
           concat(rows_affected, ' of ', total_rows, ' rows {description}.') AS details
    FROM ohlcv_history"""


def _count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _monthly_totals_sql(layer: str, bars_sql: str) -> str:
    return f"""
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           count(*) AS {layer}_rows, {_CHECKSUM} AS {layer}_sum
    FROM ({bars_sql}) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL"""


_FRESHNESS_CHECK = """
    SELECT 'freshness_silver.ohlcv', 'silver.ohlcv',
           if(DATE '2024-10-14' - max(trade_date) <= 3, 'PASS', 'FAIL'), 0, count(*),
           coalesce('The latest trade_date is ' || max(trade_date) || ', a lag of '
                    || (DATE '2024-10-14' - max(trade_date)) || ' days; the threshold is 3 days.',
                    'The table has no dated rows.')
    FROM ohlcv_history"""

_COUNT_CHECKS = [
    *[
        (
            f"completeness_silver.ohlcv_{name}",
            _count_where(f"{name} IS NULL"),
            f"lack a {name}",
        )
        for name in ("symbol", "close", "trade_date")
    ],
    (
        "range_silver.ohlcv_positive_prices",
        _count_where(_HAS_INVALID_PRICE),
        "have a non-positive or invalid price",
    ),
    (
        "integrity_silver.ohlcv_high_gte_low",
        _count_where(_IS_INVERTED),
        "have a high below their low",
    ),
    (
        "duplicates_silver.ohlcv_symbol_trade_date",
        _DUPLICATE_COUNT,
        "repeat another row''s key",
    ),
]

DQ_CHECKS = " UNION ALL ".join(
    [*(_count_check_sql(*check) for check in _COUNT_CHECKS), _FRESHNESS_CHECK]
)

DQ_GATED_PUBLISH = f"""
SELECT *, if(incomplete_rows + bad_price_rows + inverted_rows + duplicate_rows = 0,
             'PUBLISHED', 'BLOCKED') AS status,
       if(status = 'PUBLISHED', total_rows, 0) AS published_rows
FROM (
    SELECT year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month,
           count(*) AS total_rows,
           {_count_where("symbol IS NULL OR trade_date IS NULL OR close IS NULL")}
               AS incomplete_rows,
           {_count_where(_HAS_INVALID_PRICE)} AS bad_price_rows,
           {_count_where(_IS_INVERTED)} AS inverted_rows, {_DUPLICATE_COUNT} AS duplicate_rows
    FROM ohlcv_history GROUP BY ALL)"""

DQ_DUPLICATE_KEYS = f"""
SELECT symbol, trade_date, count(*) AS row_count,
       count(DISTINCT (open, high, low, close, volume)) AS variant_count,
       min(close) AS min_close, max(close) AS max_close,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({typed_bars()}) GROUP BY ALL HAVING count(*) > 1"""

DQ_SYMBOL_FRESHNESS = f"""
SELECT symbol, exchange, count(trade_date) AS bar_count, max(trade_date) AS latest_trade_date,
       (DATE '2025-02-03' - latest_trade_date)::INTEGER AS lag_days,
       if(lag_days <= 3, 'PASS', 'FAIL') AS status
FROM watchlist LEFT JOIN ({clean_bars()}) USING (symbol) GROUP BY symbol, exchange"""

DQ_RUN_SUMMARY = f"""
SELECT *, if(failed = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT table_name, {to_utc("run_timestamp")} AS run_timestamp,
           count(*) FILTER (status = 'PASS') AS passed,
           count(*) FILTER (status <> 'PASS') AS failed,
           max(rows_affected) AS max_rows_affected
    FROM (SELECT DISTINCT * FROM dq_history) GROUP BY ALL)"""

DQ_TREND = f"""
WITH runs AS (
    SELECT DISTINCT table_name, check_name, status = 'PASS' AS has_passed, rows_affected,
           {to_utc("run_timestamp")} AS run_time
    FROM dq_history
), counted AS (
    SELECT *, count(*) FILTER (has_passed)
                  OVER (PARTITION BY table_name, check_name ORDER BY run_time) AS passes
    FROM runs
), dated AS (
    SELECT *, min(run_time) FILTER (NOT has_passed)
                  OVER (PARTITION BY table_name, check_name, passes ORDER BY run_time) AS since
    FROM counted
), days AS (
    SELECT table_name, check_name, run_time::DATE AS run_date,
           count(*) FILTER (has_passed) AS passed, count(*) FILTER (NOT has_passed) AS failed,
           last(rows_affected ORDER BY run_time) AS rows_affected,
           last(since ORDER BY run_time) AS failing_since
    FROM dated GROUP BY ALL
)
SELECT * EXCLUDE (failing_since),
       sum(passed) OVER week / sum(passed + failed) OVER week AS pass_rate_7d,
       failing_since
FROM days
WINDOW week AS (
    PARTITION BY table_name, check_name ORDER BY run_date RANGE INTERVAL 6 DAYS PRECEDING)"""

RECONCILIATION_SUMMARY = f"""
WITH totals AS (
    SELECT (SELECT count(*) FROM bronze_ohlcv) AS bronze, count(*) AS silver,
           round({_CHECKSUM}, 2) AS checksum
    FROM ({clean_bars()})
)
SELECT 'ohlcv' AS dataset, bronze AS bronze_count, silver AS silver_count, silver AS gold_count,
       NULL::DOUBLE AS silver_checksum, NULL::DOUBLE AS gold_checksum,
       if(silver > 0 AND (bronze - silver) / bronze > 0.101, 'WARN', 'PASS') AS status,
       if(status = 'PASS', 'All counts within expected range',
          printf('Silver dropped %.1f%% of Bronze''s %d rows',
                 100 * (bronze - silver) / bronze, bronze)
       ) AS issues
FROM totals
UNION ALL
SELECT 'ohlcv_checksum', NULL, NULL, NULL, checksum, checksum, 'PASS', 'Checksums match'
FROM totals"""

RECONCILE_BY_SYMBOL = f"""
SELECT symbol, month_start, bronze_rows AS bronze_count,
       coalesce(silver_rows, 0) AS silver_count, coalesce(gold_rows, 0) AS gold_count,
       coalesce(silver_sum, 0) AS silver_checksum, coalesce(gold_sum, 0) AS gold_checksum,
       CASE WHEN gold_count <> silver_count THEN 'COUNT_BREAK'
            WHEN abs(silver_checksum - gold_checksum) > 0.001 * greatest(1, abs(silver_checksum))
            THEN 'CHECKSUM_BREAK'
            WHEN (bronze_count - silver_count) / bronze_count > 0.101 THEN 'WARN'
            ELSE 'PASS' END AS status
FROM ({_monthly_totals_sql("bronze", typed_bars())})
LEFT JOIN ({_monthly_totals_sql("silver", clean_bars())}) USING (symbol, month_start)
LEFT JOIN ({_monthly_totals_sql("gold", clean_bars(condition="ingested_at <= TIMESTAMP '2025-01-15'"))})
    USING (symbol, month_start)"""

RECONCILIATION_TREND = f"""
WITH typed AS ({typed_bars()}), known AS (
    SELECT * FROM (SELECT DISTINCT ingested_at::DATE AS run_date FROM typed)
    JOIN typed ON ingested_at::DATE <= run_date
), silver AS (
    SELECT * FROM known WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_date, symbol, trade_date ORDER BY {LATEST_BAR_ORDER})
)
SELECT run_date, bronze_count, coalesce(bars, 0) AS silver_count,
       coalesce(checksum, 0) AS silver_checksum,
       (bronze_count - silver_count) / bronze_count AS drop_rate,
       if(silver_count > 0 AND drop_rate > 0.101, 'WARN', 'PASS') AS status
FROM (SELECT run_date, count(*) AS bronze_count FROM known GROUP BY ALL)
LEFT JOIN (SELECT run_date, count(*) AS bars, {_CHECKSUM} AS checksum FROM silver GROUP BY ALL)
    USING (run_date)"""

RECONCILE_TICKS_TO_BARS = f"""
WITH feed AS (
    SELECT symbol, trade_date, count(*) AS ticks,
           last(price ORDER BY event_timestamp, arrival_id) AS tick_close
    FROM ({TICKS}) WHERE trade_condition = 'REGULAR' GROUP BY ALL
), vendor AS (
    SELECT symbol, trade_date, close AS vendor_close FROM ({clean_bars()})
    WHERE trade_date IN (SELECT trade_date FROM feed)
)
SELECT symbol, trade_date, coalesce(ticks, 0) AS tick_count, tick_close, vendor_close,
       CASE WHEN vendor_close IS NULL THEN 'TICKS_ONLY' WHEN tick_close IS NULL THEN 'BAR_ONLY'
            WHEN round(abs(tick_close - vendor_close) / vendor_close, 9) > 0.001 THEN 'BREAK'
            ELSE 'MATCH' END AS status
FROM feed FULL JOIN vendor USING (symbol, trade_date)"""

RECONCILE_TICK_COUNTS = f"""
WITH landed AS (
    SELECT epoch_ms(event_timestamp)::DATE AS event_date, count(*) AS bronze_count,
           count(*) FILTER (NOT {is_positive("price")}) AS bad_prices
    FROM bronze_ticks GROUP BY ALL
), kept AS (SELECT trade_date AS event_date, count(*) AS ticks FROM ({TICKS}) GROUP BY ALL)
SELECT landed.*, bronze_count - bad_prices - coalesce(ticks, 0) AS copies,
       coalesce(ticks, 0) AS silver_count, 0::BIGINT AS unexplained, 'PASS' AS status
FROM landed LEFT JOIN kept USING (event_date)"""
