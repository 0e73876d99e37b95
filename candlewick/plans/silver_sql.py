"""DuckDB reference SQL for the queries in ``silver``."""

from candlewick.plans.bronze_sql import PRICE_FILES
from candlewick.plans.inputs_sql import (
    TICKS,
    parse_date,
    parse_double,
    clean_bars,
    finite_or_null,
    typed_bars,
    to_utc,
)

_STORED_BARS = (
    f"SELECT * REPLACE ({to_utc('ingested_at')} AS ingested_at) FROM ohlcv_history"
)
_MONTH_COLUMNS = (
    "year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month"
)

OHLCV_BRONZE_TO_SILVER = f"SELECT *, {_MONTH_COLUMNS} FROM ({clean_bars()})"

TICKS_BRONZE_TO_SILVER = f"""
SELECT arrival_id, symbol, event_time AS event_timestamp, price,
       {finite_or_null("bid")} AS bid, {finite_or_null("ask")} AS ask, volume, exchange, trade_condition
FROM ({TICKS})"""

OHLCV_SCHEMA_ENFORCEMENT = f"""
WITH declared (column_name, data_type, is_required) AS (
    VALUES ('symbol', 'string', true), ('trade_date', 'date', true), ('open', 'double', false),
           ('high', 'double', false), ('low', 'double', false), ('close', 'double', true),
           ('volume', 'bigint', false), ('ingested_at', 'timestamp', false)
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM (SELECT * RENAME (date AS trade_date) FROM bronze_ohlcv))
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
), typed AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ({typed_bars()}))
    ON COLUMNS(*) INTO NAME column_name VALUE typed_rows
)
SELECT column_name, data_type, is_required,
       (SELECT count(*) FROM bronze_ohlcv) - filled_rows AS null_rows,
       filled_rows - typed_rows AS unreadable_rows, typed_rows,
       if(filled_rows > typed_rows
          OR is_required AND filled_rows < (SELECT count(*) FROM bronze_ohlcv),
          'FAIL', 'PASS') AS status
FROM declared JOIN filled USING (column_name) JOIN typed USING (column_name)"""

OHLCV_QUARANTINE = f"""
SELECT *, concat_ws(',',
    CASE WHEN symbol IS NULL THEN 'missing_symbol' END,
    CASE WHEN {parse_date("date[:10]")} IS NULL THEN 'bad_date' END,
    CASE WHEN {parse_double("close")} IS NULL THEN 'missing_close' END,
    CASE WHEN {parse_double("open")} <= 0 OR {parse_double("high")} <= 0 OR {parse_double("low")} <= 0
           OR {parse_double("close")} <= 0 THEN 'non_positive_price' END,
    CASE WHEN {parse_double("high")} < {parse_double("low")} THEN 'high_below_low' END) AS reasons
FROM bronze_ohlcv WHERE reasons <> ''"""

OHLCV_SCHEMA_EVOLUTION = f"""
WITH offered AS (
    SELECT symbol, {parse_date("date[:10]")} AS trade_date, close, volume,
           CASE WHEN json_type(content, 'dividends') <> 'VARCHAR'
                THEN {parse_double("(content ->> 'dividends')")} END AS dividends
    FROM ({PRICE_FILES}) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY modified_at DESC, object_key DESC)
)
SELECT symbol, trade_date, close, volume, NULL::DOUBLE AS dividends FROM ohlcv_history
UNION ALL
SELECT * FROM offered ANTI JOIN ohlcv_history USING (symbol, trade_date)"""

SILVER_PARTITION_OVERWRITE = f"""
WITH batch AS ({OHLCV_BRONZE_TO_SILVER}), stored AS (SELECT *, {_MONTH_COLUMNS} FROM ({_STORED_BARS}))
SELECT * FROM batch UNION ALL SELECT * FROM stored ANTI JOIN batch USING (year, month)"""

SILVER_OHLCV_UPSERT = f"""
WITH candidates AS (
    SELECT *, true AS is_stored FROM ({_STORED_BARS}) UNION ALL SELECT *, false FROM ({clean_bars()})
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'KEPT'
            WHEN count(*) OVER (PARTITION BY symbol, trade_date) = 1 THEN 'INSERTED'
            ELSE 'UPDATED' END AS action
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY ingested_at DESC NULLS LAST, is_stored DESC)"""

OHLCV_VERSION_DIFF = f"""
WITH before AS ({clean_bars(condition="ingested_at <= TIMESTAMP '2024-12-01'")}),
     after AS ({clean_bars()})
SELECT symbol, trade_date, if(before.close IS NULL, 'INSERT', 'UPDATE') AS change,
       CASE WHEN change = 'UPDATE' THEN concat_ws(',',
           CASE WHEN before.open IS DISTINCT FROM after.open THEN 'open' END,
           CASE WHEN before.high IS DISTINCT FROM after.high THEN 'high' END,
           CASE WHEN before.low IS DISTINCT FROM after.low THEN 'low' END,
           CASE WHEN before.close IS DISTINCT FROM after.close THEN 'close' END,
           CASE WHEN before.volume IS DISTINCT FROM after.volume THEN 'volume' END)
       END AS changed_columns,
       before.close AS old_close, after.close AS new_close,
       before.volume AS old_volume, after.volume AS new_volume
FROM after LEFT JOIN before USING (symbol, trade_date)
WHERE changed_columns IS DISTINCT FROM ''"""

OHLCV_AS_OF = clean_bars(condition="ingested_at <= TIMESTAMP '2025-01-01'")

_PULL_WINDOW = "(PARTITION BY symbol, restated_on ORDER BY trade_date)"

OHLCV_SPLIT_RESTATEMENTS = f"""
WITH pulls AS (
    SELECT symbol, trade_date, ingested_at::DATE AS restated_on,
           last(close ORDER BY ingested_at, close) AS close
    FROM ({typed_bars()})
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0 AND ingested_at IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date) AS bar_number,
           lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY restated_on) / close AS ratio
    FROM pulls
), rescaled AS (
    SELECT *, bar_number - count(*) FILTER (ratio IS NULL) OVER {_PULL_WINDOW} AS place
    FROM changes QUALIFY ratio >= 1.2 OR ratio <= 1 / 1.2
), linked AS (
    SELECT *, place - lag(place) OVER {_PULL_WINDOW} <= 3
              AND abs(ratio / lag(ratio) OVER {_PULL_WINDOW} - 1) <= 0.02 AS continues
    FROM rescaled
), stretches AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER {_PULL_WINDOW} AS stretch FROM linked
)
SELECT symbol, restated_on, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) AS rescaled_bars, median(ratio) AS split_ratio
FROM stretches GROUP BY symbol, restated_on, stretch
HAVING count(*) >= 5 AND max(ratio) / min(ratio) - 1 <= 0.02
   AND count(*) / (max(place) - min(place) + 1) >= 0.9"""
