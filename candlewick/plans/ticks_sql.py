"""DuckDB reference SQL for the queries in ``ticks``."""

from candlewick.plans.inputs_sql import (
    HAS_VALID_QUOTE,
    TICK_BAR_AGGREGATES,
    TICKS,
    to_utc,
)

_SYMBOL_DAY_WINDOW = (
    "PARTITION BY symbol, trade_date ORDER BY event_timestamp, arrival_id"
)
_FIVE_MINUTE_BUCKET = "time_bucket(INTERVAL 5 MINUTES, event_time)"

TICK_DAILY_BARS = (
    f"SELECT symbol, trade_date, {TICK_BAR_AGGREGATES} FROM ({TICKS}) GROUP BY ALL"
)

TICK_INTRADAY_BARS = f"""
WITH bars AS (
    SELECT symbol, {_FIVE_MINUTE_BUCKET} AS bar_start, {TICK_BAR_AGGREGATES} FROM ({TICKS}) GROUP BY ALL
), grid AS (
    SELECT symbol,
           unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 5 MINUTES)) AS bar_start
    FROM bars GROUP BY symbol, bars.bar_start::DATE
), carried AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_start) AS known
    FROM grid LEFT JOIN bars USING (symbol, bar_start)
)
SELECT symbol, bar_start, coalesce(open, known) AS open, coalesce(high, known) AS high,
       coalesce(low, known) AS low, known AS close,
       coalesce(volume, 0) AS volume, coalesce(tick_count, 0) AS tick_count
FROM carried"""

TICK_REALIZED_VOLATILITY = f"""
WITH bars AS (
    SELECT symbol, trade_date, {_FIVE_MINUTE_BUCKET} AS bar_start, {TICK_BAR_AGGREGATES}
    FROM ({TICKS}) WHERE trade_condition = 'REGULAR' GROUP BY ALL
), moves AS (
    SELECT *,
           ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY bar_start)) AS move
    FROM bars
)
SELECT symbol, trade_date, count(move) AS return_count, sqrt(252 * sum(move * move)) AS realized_vol
FROM moves GROUP BY ALL"""

INTRADAY_VOLUME_PROFILE = f"""
WITH shares AS (
    SELECT symbol, (2 * hour(event_time) + minute(event_time) // 30)::INTEGER AS slot, volume,
           volume / sum(volume) OVER (PARTITION BY symbol, trade_date)
                  / count(DISTINCT trade_date) OVER (PARTITION BY symbol) AS share
    FROM ({TICKS}) WHERE volume > 0
)
SELECT *, sum(mean_share) OVER (PARTITION BY symbol ORDER BY slot) AS cumulative_share
FROM (SELECT symbol, slot, sum(volume)::BIGINT AS volume, sum(share) AS mean_share
      FROM shares GROUP BY ALL)"""

QUOTE_SPREAD = f"""
SELECT arrival_id, symbol, price, half::DOUBLE AS half_spread,
       if(is_derived, round(exact - half, 2)::DOUBLE, bid) AS bid,
       if(is_derived, round(exact + half, 2)::DOUBLE, ask) AS ask, is_derived
FROM (
    SELECT *, NOT {HAS_VALID_QUOTE} AS is_derived, price::VARCHAR::DECIMAL(30, 4) AS exact,
           greatest(0.01, round(exact * 0.0001, 2)) AS half
    FROM ({TICKS}))"""

TICK_LIQUIDITY = f"""
SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY symbol, trade_date), 0) AS volume_share
FROM (
    SELECT symbol, trade_date, coalesce(exchange, 'UNKNOWN') AS exchange, count(*) AS tick_count,
           count(*) FILTER (is_quoted) AS quoted_count,
           avg(10000 * (ask - bid) / ((bid + ask) / 2)) FILTER (is_quoted) AS spread_bps,
           coalesce(sum(traded), 0)::BIGINT AS volume,
           coalesce(sum(traded) FILTER (is_quoted AND price >= ask), 0)::BIGINT AS buy_volume,
           coalesce(sum(traded) FILTER (is_quoted AND price <= bid), 0)::BIGINT AS sell_volume
    FROM (SELECT *, {HAS_VALID_QUOTE} AND bid < ask AS is_quoted FROM ({TICKS})) GROUP BY ALL)"""

TICK_RUNNING_VWAP = f"""
SELECT arrival_id, symbol, event_time, price,
       coalesce(sum(traded) OVER so_far, 0)::BIGINT AS day_volume,
       sum(price * traded) OVER so_far / sum(traded) OVER so_far AS day_vwap,
       max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM ({TICKS}) WINDOW so_far AS ({_SYMBOL_DAY_WINDOW})"""

TICK_ASOF_BENCHMARK = f"""
WITH ticks AS ({TICKS}), fund AS (
    SELECT event_timestamp AS fund_time, arg_max(price, arrival_id) AS benchmark_price
    FROM ticks WHERE symbol = 'ZZIDX' GROUP BY ALL
)
SELECT arrival_id, symbol, event_time, price, benchmark_price,
       event_timestamp - fund_time AS benchmark_age_ms
FROM ticks ASOF LEFT JOIN fund ON event_timestamp >= fund_time WHERE symbol <> 'ZZIDX'"""

TICK_PRICE_OUTLIERS = f"""
SELECT arrival_id, symbol, event_time, price, list_median(neighbours) AS median_price,
       (price - median_price) / median_price AS deviation
FROM (
    SELECT *, list(price) OVER (
        {_SYMBOL_DAY_WINDOW} ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW
    ) AS neighbours
    FROM ({TICKS}))
WHERE len(neighbours) >= 5 AND round(abs(deviation), 9) > 0.1"""

TICK_FEED_GAPS = """
SELECT exchange, lag(time) OVER (PARTITION BY exchange, time::DATE ORDER BY time) AS gap_start,
       time AS gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM (SELECT DISTINCT exchange, epoch_ms(event_timestamp) AS time FROM bronze_ticks
      WHERE exchange IS NOT NULL AND trade_condition = 'REGULAR')
QUALIFY gap_ms > 60000"""

TICK_ARRIVAL_DISORDER = f"""
SELECT coalesce(exchange, 'UNKNOWN') AS exchange, {to_utc("landed_at")}::DATE AS landed_date,
       count(*) AS row_count, count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness > 60000) AS over_minute,
       count(*) FILTER (lateness > 600000) AS over_ten_minutes,
       count(*) FILTER (lateness > 3600000) AS over_hour, max(lateness) AS max_lateness_ms
FROM (SELECT *, max(event_timestamp) OVER (ORDER BY arrival_id) - event_timestamp AS lateness
      FROM bronze_ticks)
GROUP BY ALL"""

APPROX_HEAVY_SYMBOLS = f"""
SELECT *, sum(estimated_rows) OVER (PARTITION BY landed_date)::BIGINT AS day_rows
FROM (SELECT {to_utc("landed_at")}::DATE AS landed_date, symbol, count(*) AS estimated_rows
      FROM bronze_ticks GROUP BY ALL)
QUALIFY 100 * estimated_rows >= day_rows"""
