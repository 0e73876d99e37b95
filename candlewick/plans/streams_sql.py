"""DuckDB reference SQL for the final output tables of the queries in ``streams``."""

from candlewick.plans.companies_sql import COMPANY_SCD2_BACKFILL
from candlewick.plans.inputs_sql import (
    HAS_VALID_QUOTE,
    IS_LATE,
    TICK_BAR_AGGREGATES,
    clean_bars,
    current_companies,
    distinct_ticks,
    is_positive,
    to_utc,
)

_ON_TIME_TICKS = distinct_ticks(f"NOT {IS_LATE}")

STREAM_TICK_DEDUP = f"""
SELECT symbol, event_time AS event_timestamp, price, bid, ask, volume, exchange, trade_condition
FROM ({_ON_TIME_TICKS})"""

STREAM_OHLCV_BARS = f"""
SELECT symbol, date_trunc('minute', event_time) AS bar_start, {TICK_BAR_AGGREGATES}
FROM ({_ON_TIME_TICKS}) GROUP BY ALL"""

STREAM_SLIDING_VWAP = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(earlier) AS window_start,
       count(*) AS tick_count, sum(volume)::BIGINT AS volume,
       sum(price * volume) / sum(volume) AS vwap
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM ({_ON_TIME_TICKS})) WHERE volume > 0 GROUP BY ALL"""

STREAM_TICK_SESSIONS = f"""
WITH paced AS (
    SELECT *, event_timestamp - lag(event_timestamp)
                  OVER (PARTITION BY symbol ORDER BY event_timestamp) AS pause
    FROM ({_ON_TIME_TICKS})
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000)
                  OVER (PARTITION BY symbol ORDER BY event_timestamp) AS session_number
    FROM paced
)
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS tick_count, coalesce(sum(traded), 0)::BIGINT AS volume,
       max(price) AS high, min(price) AS low
FROM numbered GROUP BY symbol, session_number"""

STREAM_SECTOR_TURNOVER = f"""
SELECT coalesce(sector, 'Unknown') AS sector, date_trunc('hour', event_time) AS hour_start,
       count(*) AS tick_count, sum(volume)::BIGINT AS volume, sum(price * volume) AS traded_value
FROM ({_ON_TIME_TICKS}) LEFT JOIN ({current_companies()}) USING (symbol) WHERE volume > 0 GROUP BY ALL"""

STREAM_DQ_MONITOR = f"""
SELECT *, if(bad_price > 0, 'FAIL', 'PASS') AS status
FROM (
    SELECT coalesce(exchange, 'UNKNOWN') AS exchange,
           time_bucket(INTERVAL 15 MINUTES, {to_utc("landed_at")}) AS window_start,
           count(*) AS row_count, count(*) FILTER (NOT {is_positive("price")}) AS bad_price,
           count(*) FILTER (NOT {HAS_VALID_QUOTE}) AS bad_quote,
           count(*) FILTER (volume IS NULL OR volume <= 0) AS bad_volume,
           count(*) FILTER ({IS_LATE}) AS late_rows
    FROM bronze_ticks GROUP BY ALL)"""

STREAM_CROSS_VENUE_QUOTES = f"""
WITH quotes AS (SELECT * FROM ({_ON_TIME_TICKS}) WHERE {HAS_VALID_QUOTE})
SELECT buyer.arrival_id AS bid_arrival_id, seller.arrival_id AS ask_arrival_id, symbol,
       buyer.exchange AS bid_exchange, seller.exchange AS ask_exchange, buyer.bid, seller.ask,
       seller.event_timestamp - buyer.event_timestamp AS lag_ms
FROM (SELECT *, event_timestamp // 1000 + unnest([-1, 0, 1]) AS second FROM quotes) AS buyer
JOIN (SELECT *, event_timestamp // 1000 AS second FROM quotes) AS seller USING (symbol, second)
WHERE buyer.exchange <> seller.exchange AND abs(lag_ms) <= 1000 AND buyer.bid > seller.ask"""

STREAM_PRICE_JUMP_ALERTS = f"""
WITH accepted AS (
    SELECT * FROM bronze_ticks WHERE {is_positive("price")}
    QUALIFY coalesce(event_timestamp > max(event_timestamp) OVER (
        PARTITION BY symbol ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT arrival_id, symbol, epoch_ms(event_timestamp) AS event_time, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY arrival_id) AS previous_price,
       (price - previous_price) / previous_price AS price_change
FROM accepted QUALIFY round(abs(price_change), 9) > 0.05"""

STREAM_OHLCV_UPSERT = clean_bars()

STREAM_COMPANY_SCD2 = COMPANY_SCD2_BACKFILL
