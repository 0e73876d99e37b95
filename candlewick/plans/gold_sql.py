"""DuckDB reference SQL for the queries in ``gold``."""

from candlewick.plans.bronze_sql import COMPANY_VENDOR_INGEST, OHLCV_VENDOR_INGEST
from candlewick.plans.companies_sql import COMPANY_SCD2_MERGE, scd2_merge_sql
from candlewick.plans.inputs_sql import (
    BARS,
    RECORD_HASH,
    bars_with_metrics,
    bars_with_returns,
    clean_bars,
    current_companies,
    finite_or_null,
    to_utc,
)
from candlewick.plans.silver_sql import SILVER_OHLCV_UPSERT

_METRIC_COLUMNS = """
    symbol, trade_date, close, daily_return, vol_7d, vol_30d, avg_vol_7d, avg_vol_30d, rsi_14"""


def _portfolio_sql(prices: str, dimension: str) -> str:
    return f"""
    SELECT symbol, trade_date, sector, industry, close, daily_return, volume, vol_30d, rsi_14,
           avg_vol_30d, market_cap
    FROM ({bars_with_metrics(prices)}) LEFT JOIN ({current_companies(dimension)}) USING (symbol)"""


def _version_snapshot_sql(as_of: str, version_time: str) -> str:
    snapshot_sql = clean_bars(condition=f"ingested_at <= TIMESTAMP '{version_time}'")
    return f"""
    SELECT TIMESTAMP '{as_of}' AS as_of, symbol, trade_date,
           TIMESTAMP '{version_time}' AS version_time, close, volume, daily_return
    FROM ({bars_with_returns(f"({snapshot_sql})")})"""


def _table_summary_sql(run_number: int, prices_sql: str, dimension: str) -> str:
    return f"""
    SELECT {run_number} AS run_no, 'silver.company_dim' AS table_name, symbol, count(*) AS row_count,
           max(effective_from) AS last_date, NULL::DOUBLE AS close_sum, NULL::VARCHAR AS sector
    FROM {dimension} GROUP BY symbol
    UNION ALL
    SELECT {run_number}, table_name, symbol, count(*), max(trade_date), sum(close),
           max(sector) FILTER (table_name = 'gold.portfolio_analytics')
    FROM (
        SELECT *, unnest(['silver.ohlcv', 'gold.daily_ohlcv', 'gold.rolling_metrics',
                          'gold.portfolio_analytics']) AS table_name
        FROM ({prices_sql}) LEFT JOIN ({current_companies(dimension)}) USING (symbol))
    GROUP BY table_name, symbol"""


SILVER_TO_GOLD = _portfolio_sql("ohlcv_history", "company_dim")

GOLD_DAILY_OHLCV = f"""
SELECT symbol, trade_date, open, high, low, close, volume, daily_return, high - low AS price_range,
       round((high + low + close) / 3, 4) AS vwap_approx, {to_utc("ingested_at")} AS ingested_at,
       year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month
FROM (
    SELECT * REPLACE ({finite_or_null("open")} AS open, {finite_or_null("high")} AS high, {finite_or_null("low")} AS low)
    FROM ({BARS}))"""

GOLD_ROLLING_METRICS = f"SELECT {_METRIC_COLUMNS} FROM ({bars_with_metrics()})"

GOLD_INCREMENTAL_REFRESH = f"""
WITH merged AS ({SILVER_OHLCV_UPSERT})
SELECT {_METRIC_COLUMNS} FROM ({bars_with_metrics("merged")})
QUALIFY bool_or(action <> 'KEPT') OVER (
    PARTITION BY symbol ORDER BY trade_date ROWS 30 PRECEDING)"""

GOLD_TIME_TRAVEL = f"""
{_version_snapshot_sql("2024-12-15", "2024-12-01")} UNION ALL {_version_snapshot_sql("2025-01-01", "2025-01-01")}"""

_INCOMING_PROFILES = (
    f"SELECT *, {RECORD_HASH} AS record_hash FROM ({COMPANY_VENDOR_INGEST})"
)

DAILY_BATCH_RUN = f"""
WITH bronze AS (
    SELECT * FROM bronze_ohlcv
    UNION ALL BY NAME
    SELECT * EXCLUDE (bar_date) REPLACE (ingested_at::VARCHAR AS ingested_at)
    FROM ({OHLCV_VENDOR_INGEST})
), silver AS ({clean_bars("bronze")}), companies AS ({scd2_merge_sql(_INCOMING_PROFILES, "2025-02-20")})
{_portfolio_sql("silver", "companies")}"""

CATALOG_TABLE_PUBLISH = f"""
{_table_summary_sql(1, clean_bars(condition="ingested_at <= TIMESTAMP '2024-12-01'"), "company_dim")}
UNION ALL
{_table_summary_sql(2, clean_bars(), f"({COMPANY_SCD2_MERGE})")}"""
