"""DuckDB reference SQL for the queries in ``bronze``."""

from candlewick.plans.inputs_sql import parse_date, parse_double, parse_long, to_utc


def _json_text(document: str, field: str) -> str:
    is_string = f"json_type({document}, '{field}') = 'VARCHAR'"
    return f"CASE WHEN {is_string} THEN {document} ->> '{field}' END"


def _json_integer(field: str, sql_type: str) -> str:
    is_integer = f"json_type(profile, '{field}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN TRY_CAST(profile ->> '{field}' AS {sql_type}) END"
    )


def _json_object(column: str) -> str:
    parsed = f"TRY_CAST({column} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def _csv_field(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '') AS {name}"


def _json_price(name: str) -> str:
    return parse_double(f"(content ->> '{name}')") + f" AS {name}"


def _call_health_sql(feed: str, pulls_table: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, pull_date, count(*) AS calls, count(error_text) AS failed_calls,
           count(DISTINCT ticker) AS tickers,
           count(DISTINCT ticker) FILTER (ended_well AND error_text IS NOT NULL)
               AS recovered_tickers,
           count(DISTINCT ticker) FILTER (NOT was_answered) AS unanswered_tickers
    FROM (
        SELECT DISTINCT pull_id, ticker, error_text, {to_utc("pulled_at")}::DATE AS pull_date,
               bool_or(error_text IS NULL) OVER (PARTITION BY ticker, pull_date) AS was_answered,
               first(error_text IS NULL) OVER (
                   PARTITION BY ticker, pull_date ORDER BY pulled_at DESC, pull_id DESC
               ) AS ended_well
        FROM {pulls_table})
    GROUP BY pull_date"""


OHLCV_VENDOR_INGEST = f"""
WITH answers AS (
    SELECT ticker AS symbol, pull_id, {to_utc("pulled_at")} AS ingested_at,
           string_split(body, chr(10)) AS lines
    FROM vendor_history WHERE error_text IS NULL AND ticker IN (SELECT symbol FROM watchlist)
), numbered AS (
    SELECT *, unnest(range(2, len(lines) + 1)) AS line_number FROM answers
), cut AS (
    SELECT *, string_split(replace(lower(lines[1]), ' ', '_'), ',') AS header,
           string_split(lines[line_number], ',') AS cells
    FROM numbered
), records AS (
    SELECT symbol, pull_id, ingested_at, line_number, {_csv_field("date")}, {_csv_field("open")},
           {_csv_field("high")}, {_csv_field("low")}, {_csv_field("close")}, {_csv_field("volume")}
    FROM cut
)
SELECT symbol, {parse_date("date[:10]")} AS bar_date, date, open, high, low, close, volume, ingested_at
FROM records WHERE ingested_at::DATE - bar_date BETWEEN 1 AND 365
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, bar_date ORDER BY ingested_at DESC, pull_id DESC, line_number DESC)"""

_PROFILES = f"""
    SELECT DISTINCT pull_id, ticker, {to_utc("pulled_at")} AS pulled_at, {_json_object("info")} AS profile
    FROM vendor_profiles WHERE error_text IS NULL AND profile IS NOT NULL"""

COMPANY_VENDOR_INGEST = f"""
SELECT ticker AS symbol,
       {_json_text("profile", "shortName")} AS short_name, {_json_text("profile", "longName")} AS long_name,
       {_json_text("profile", "sector")} AS sector, {_json_text("profile", "industry")} AS industry,
       {_json_text("profile", "exchange")} AS exchange, {_json_text("profile", "currency")} AS currency,
       {_json_text("profile", "country")} AS country, {_json_text("profile", "state")} AS state,
       {_json_text("profile", "city")} AS city,
       {_json_integer("fullTimeEmployees", "INTEGER")} AS full_time_employees,
       {_json_integer("marketCap", "BIGINT")} AS market_cap,
       {_json_text("profile", "longBusinessSummary")} AS business_summary,
       {_json_text("profile", "website")} AS website, {_json_integer("ipoYear", "INTEGER")} AS ipo_year,
       pulled_at::DATE AS snapshot_date, pulled_at AS ingested_at,
       NOT json_exists(profile, 'shortName')
           AND coalesce(json_type(profile, 'trailingPegRatio'), 'NULL') = 'NULL' AS is_sparse
FROM ({_PROFILES}) WHERE ticker IN (SELECT symbol FROM watchlist)
QUALIFY 1 = row_number() OVER (PARTITION BY ticker ORDER BY pulled_at DESC, pull_id DESC)"""

VENDOR_SCHEMA_DRIFT = f"""
WITH profiles AS ({_PROFILES}), fields AS (
    SELECT pulled_at, entry.key AS field,
           CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
               WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
               ELSE lower(entry.type) END AS json_type,
           CASE WHEN field IN ('fullTimeEmployees', 'marketCap', 'ipoYear') THEN 'integer'
                WHEN field IN ('symbol', 'shortName', 'longName', 'sector', 'industry', 'exchange',
                    'currency', 'country', 'state', 'city', 'longBusinessSummary', 'website')
                THEN 'string' END AS agreed
    FROM profiles, json_each(profile) AS entry
)
SELECT field, json_type,
       CASE WHEN agreed IS NULL THEN 'EXTRA' WHEN json_type IN (agreed, 'null') THEN 'OK'
            ELSE 'WRONG_TYPE' END AS status,
       count(*) AS profile_count, count(*) / (SELECT count(*) FROM profiles) AS share,
       min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
FROM fields GROUP BY field, json_type, agreed"""

VENDOR_CALL_HEALTH = f"""
{_call_health_sql("prices", "vendor_history")}
UNION ALL
{_call_health_sql("profiles", "vendor_profiles")}"""

PRICE_FILES = f"""
SELECT object_key, content IS NULL AS is_corrupt,
       {_json_text("content", "symbol")} AS symbol, {_json_text("content", "date")} AS date,
       {_json_price("open")}, {_json_price("high")}, {_json_price("low")}, {_json_price("close")},
       {parse_long("(content ->> 'volume')")} AS volume,
       {_json_text("content", "ingested_at")} AS ingested_at, modified_at, content
FROM (SELECT *, {_json_object("body")} AS content FROM bronze_files)
WHERE starts_with(object_key, 'bronze/ohlcv/') AND ends_with(object_key, '.json')"""

BRONZE_JSON_SCAN = f"SELECT * EXCLUDE (modified_at, content) FROM ({PRICE_FILES})"

TICK_FILE_COMPACTION = """
SELECT symbol, epoch_ms(event_timestamp)::DATE AS event_date,
       hour(epoch_ms(event_timestamp))::INTEGER AS event_hour, count(*) AS row_count,
       sum(volume)::BIGINT AS volume,
       min(arrival_id) AS first_arrival_id, max(arrival_id) AS last_arrival_id
FROM bronze_ticks GROUP BY ALL"""
