"""Shared fragments of the DuckDB reference SQL, each a single SELECT or expression."""

_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_DATE = r"\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_positive(expr: str) -> str:
    """Return a SQL predicate that checks whether a value is finite and greater than zero."""
    return f"(isfinite({expr}) AND {expr} > 0)"


def parse_double(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    cast_expr = finite_or_null(f"TRY_CAST({expr} AS DOUBLE)")
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN {cast_expr} END"
    )


def parse_long(expr: str) -> str:
    """Return SQL that parses a decimal string and truncates it to a bigint, or null if invalid."""
    cast_expr = f"TRY_CAST(trunc(TRY_CAST({expr} AS DECIMAL(38, 12))) AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN {cast_expr} END"
    )


def parse_date(expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string as a date, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE}') THEN TRY_CAST({expr} AS DATE) END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '{_DATE_TIME}') THEN TRY_CAST({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{_DATE_TIME}{_OFFSET}')
        THEN {to_utc(f"TRY_CAST({expr} AS TIMESTAMPTZ)")} END"""


def to_utc(expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def typed_bars(raw: str = "bronze_ohlcv") -> str:
    """Return SQL that casts the columns of every raw bar to their target types."""
    return f"""
    SELECT symbol, {parse_date("date[:10]")} AS trade_date,
           {parse_double("open")} AS open, {parse_double("high")} AS high,
           {parse_double("low")} AS low, {parse_double("close")} AS close,
           {parse_long("volume")} AS volume, {parse_timestamp("ingested_at")} AS ingested_at
    FROM {raw}"""


def clean_bars(raw: str = "bronze_ohlcv", condition: str = "true") -> str:
    """Return SQL for the latest valid bar matching ``condition`` per symbol and trade date."""
    return f"""
    SELECT * FROM ({typed_bars(raw)})
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0 AND {condition}
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {LATEST_BAR_ORDER})"""


def bars_with_returns(prices: str = "ohlcv_history") -> str:
    """Return SQL that adds daily returns and per-symbol row numbers to bars with a valid close."""
    return f"""
    SELECT *, (close - lag(close) OVER history) / lag(close) OVER history AS daily_return,
           row_number() OVER history AS bar_number
    FROM {prices} WHERE {is_positive("close")}
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)"""


def bars_with_metrics(prices: str = "ohlcv_history") -> str:
    """Return SQL that adds rolling metrics to bars with a valid close."""
    return f"""
    SELECT *,
           round(stddev_samp(daily_return) OVER last_7 * sqrt(252), 6) AS vol_7d,
           round(stddev_samp(daily_return) OVER last_30 * sqrt(252), 6) AS vol_30d,
           round(avg(volume) OVER last_7)::BIGINT AS avg_vol_7d,
           round(avg(volume) OVER last_30)::BIGINT AS avg_vol_30d,
           sum(if(daily_return > 0, daily_return, 0)) OVER last_14 AS gains,
           sum(if(daily_return < 0, -daily_return, 0)) OVER last_14 AS losses,
           if(losses = 0, 100, round(100 - 100 / (1 + gains / losses), 2)) AS rsi_14
    FROM ({bars_with_returns(prices)})
    WINDOW last_7 AS (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING),
           last_14 AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING),
           last_30 AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING)"""


def current_companies(dimension: str = "company_dim") -> str:
    """Return SQL that selects one current dimension row per symbol."""
    return f"""
    SELECT symbol, sector, industry, market_cap FROM {dimension} WHERE is_current
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol ORDER BY {LATEST_VERSION_ORDER})"""


def distinct_ticks(condition: str = "true") -> str:
    """Return SQL that deduplicates the ticks that have a valid price and match ``condition``."""
    return f"""
    SELECT min(arrival_id) AS arrival_id, symbol, event_timestamp, price, bid, ask, volume,
           exchange, trade_condition,
           epoch_ms(event_timestamp) AS event_time, epoch_ms(event_timestamp)::DATE AS trade_date,
           CASE WHEN volume > 0 THEN volume END AS traded
    FROM bronze_ticks WHERE {is_positive("price")} AND {condition} GROUP BY ALL"""


LATEST_BAR_ORDER = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in ("ingested_at", "close", "open", "high", "low", "volume")
)
LATEST_VERSION_ORDER = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in ("effective_from", "sector", "industry", "market_cap")
)
RECORD_HASH = """md5(concat(
    short_name, '|', sector, '|', industry, '|', exchange, '|', currency, '|', country))"""
IS_LATE = "epoch_us(landed_at) - event_timestamp * 1000 > 3600000000"
HAS_VALID_QUOTE = (
    f"coalesce({is_positive('bid')} AND {is_positive('ask')} AND bid <= ask, false)"
)
TICK_BAR_AGGREGATES = """
    first(price ORDER BY event_timestamp, arrival_id) AS open, max(price) AS high,
    min(price) AS low, last(price ORDER BY event_timestamp, arrival_id) AS close,
    coalesce(sum(traded), 0)::BIGINT AS volume, sum(price * traded) / sum(traded) AS vwap,
    count(*) AS tick_count"""

BARS = bars_with_returns()
TICKS = distinct_ticks()
