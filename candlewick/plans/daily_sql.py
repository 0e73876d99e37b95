"""DuckDB reference SQL for the queries in ``daily``."""

from candlewick.plans.inputs_sql import (
    BARS,
    LATEST_VERSION_ORDER,
    bars_with_metrics,
    current_companies,
    is_positive,
)

_SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY trade_date"
_BENCHMARK_RETURNS = (
    f"SELECT trade_date, daily_return AS market FROM ({BARS}) WHERE symbol = 'ZZIDX'"
)

_SYMBOL_CALENDAR = f"""
    WITH bars AS ({BARS}), spans AS (
        SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day
        FROM bars GROUP BY ALL
    )
    SELECT symbol, trade_date, open, high, low, close, volume,
           count(close) OVER ({_SYMBOL_WINDOW}) AS bars_so_far
    FROM spans
    JOIN (SELECT DISTINCT trade_date FROM bars) ON trade_date BETWEEN first_day AND last_day
    LEFT JOIN bars USING (symbol, trade_date)"""


def _ewma_sql(expr: str, alpha: str) -> str:
    running_values = f"list({expr}) FILTER ({expr} IS NOT NULL) OVER ({_SYMBOL_WINDOW})"
    return f"list_reduce({running_values}, lambda last, next: {alpha} * next + (1 - {alpha}) * last)"


MOMENTUM_SIGNALS = f"""
SELECT symbol, trade_date, rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'OVERBOUGHT' WHEN rsi_14 < 30 THEN 'OVERSOLD'
            ELSE 'NEUTRAL' END AS signal,
       avg_vol_30d, volume / nullif(avg_vol_30d, 0) AS volume_ratio
FROM ({bars_with_metrics()})"""

OHLCV_PERIOD_BARS = f"""
WITH periods AS (
    SELECT symbol, period, date_trunc(period, trade_date)::DATE AS period_start,
           first(open ORDER BY trade_date) FILTER {is_positive("open")} AS open,
           max(high) FILTER {is_positive("high")} AS high, min(low) FILTER {is_positive("low")} AS low,
           last(close ORDER BY trade_date) AS close, sum(volume)::BIGINT AS volume,
           count(*) AS trading_days
    FROM (SELECT *, unnest(['WEEK', 'MONTH', 'YEAR']) AS period FROM ({BARS})) GROUP BY ALL
)
SELECT *, (close - lag(close) OVER history) / lag(close) OVER history AS period_return
FROM periods WINDOW history AS (PARTITION BY symbol, period ORDER BY period_start)"""

SMOOTHED_INDICATORS = f"""
SELECT * EXCLUDE (gains, losses), if(losses = 0, 100, 100 * gains / (gains + losses)) AS rsi_wilder
FROM (
    SELECT symbol, trade_date,
           {_ewma_sql("close", "2 / 13")} AS ema_12, {_ewma_sql("close", "2 / 27")} AS ema_26,
           sqrt(252 * {_ewma_sql("pow(daily_return, 2)", "6 / 100")}) AS ewma_vol,
           {_ewma_sql("(abs(daily_return) + daily_return) / 2", "1 / 14")} AS gains,
           {_ewma_sql("(abs(daily_return) - daily_return) / 2", "1 / 14")} AS losses
    FROM ({BARS}))"""

MISSING_TRADING_DAYS = f"""
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM ({_SYMBOL_CALENDAR}) WHERE close IS NULL GROUP BY symbol, bars_so_far"""

OHLCV_FILL_GAPS = f"""
SELECT symbol, trade_date, if({is_positive("open")}, open, known) AS open,
       if({is_positive("high")}, high, known) AS high, if({is_positive("low")}, low, known) AS low,
       known AS close, if(days_stale = 0, volume, 0) AS volume, days_stale
FROM (
    SELECT *, max(close) OVER stretch AS known, (row_number() OVER stretch - 1)::INT AS days_stale
    FROM ({_SYMBOL_CALENDAR})
    WINDOW stretch AS (PARTITION BY symbol, bars_so_far ORDER BY trade_date))"""

PORTFOLIO_POINT_IN_TIME = f"""
SELECT bars.symbol, trade_date, close, volume, daily_return,
       sector, industry, market_cap, effective_from
FROM ({BARS}) AS bars LEFT JOIN company_dim
    ON company_dim.symbol = bars.symbol AND effective_from <= trade_date
   AND trade_date < coalesce(effective_to, 'infinity'::DATE)
QUALIFY 1 = row_number() OVER (
    PARTITION BY bars.symbol, trade_date ORDER BY {LATEST_VERSION_ORDER})"""

SECTOR_EXPOSURE = f"""
SELECT *, traded_value / nullif(sum(traded_value) OVER (PARTITION BY trade_date), 0) AS exposure
FROM (
    SELECT trade_date, coalesce(sector, 'Unknown') AS sector, count(*) AS symbol_count,
           coalesce(sum(close * volume) FILTER (volume > 0), 0) AS traded_value
    FROM ({BARS}) LEFT JOIN ({current_companies()}) USING (symbol) GROUP BY ALL)"""

SECTOR_INDEX = f"""
SELECT *,
       100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY trade_date)
           AS index_level
FROM (
    SELECT sector, trade_date, count(*) AS members, count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners, avg(daily_return) AS sector_return
    FROM ({PORTFOLIO_POINT_IN_TIME}) WHERE sector IS NOT NULL AND daily_return IS NOT NULL
    GROUP BY ALL)"""

DAILY_TOP_MOVERS = f"""
SELECT trade_date, if(daily_return > 0, 'GAINER', 'LOSER') AS side,
       row_number() OVER (
           PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, symbol
       )::INTEGER AS mover_rank,
       symbol, close, daily_return, sector
FROM ({BARS}) LEFT JOIN ({current_companies()}) USING (symbol)
WHERE daily_return <> 0 QUALIFY mover_rank <= 10"""

ROLLING_BENCHMARK_BETA = f"""
SELECT symbol, trade_date,
       CASE WHEN min(market) OVER last_60 < max(market) OVER last_60
            THEN regr_slope(daily_return, market) OVER last_60 END AS beta,
       CASE WHEN beta IS NOT NULL
             AND min(daily_return) OVER last_60 < max(daily_return) OVER last_60
            THEN corr(daily_return, market) OVER last_60 END AS correlation
FROM ({BARS}) JOIN ({_BENCHMARK_RETURNS}) USING (trade_date)
WHERE symbol <> 'ZZIDX' AND daily_return IS NOT NULL AND market IS NOT NULL
WINDOW last_60 AS ({_SYMBOL_WINDOW} ROWS 59 PRECEDING) QUALIFY count(*) OVER last_60 = 60"""

MAX_DRAWDOWN = f"""
WITH falls AS (
    SELECT symbol, trade_date, close, max(close) OVER ({_SYMBOL_WINDOW}) AS peak,
           (peak - close) / peak AS drawdown
    FROM ({BARS})
), troughs AS (
    SELECT symbol, trade_date AS trough, peak AS lost_peak FROM falls WHERE drawdown > 0
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_date)
)
SELECT symbol, max(drawdown) AS max_drawdown,
       max(trade_date) FILTER (trade_date < trough AND close = lost_peak) AS peak_date,
       max(trough) AS trough_date,
       min(trade_date) FILTER (trade_date > trough AND close >= lost_peak) AS recovery_date,
       last(drawdown ORDER BY trade_date) AS current_drawdown
FROM falls LEFT JOIN troughs USING (symbol) GROUP BY symbol"""

VALUE_AT_RISK = f"""
SELECT symbol, trade_date, daily_return,
       -worst[13] AS var_95, -list_avg(worst) AS expected_shortfall,
       daily_return < worst[13] AS is_breach
FROM (
    SELECT *, list_sort(list(daily_return) OVER earlier)[:13] AS worst FROM ({BARS})
    WINDOW earlier AS ({_SYMBOL_WINDOW} ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
    QUALIFY count(daily_return) OVER earlier = 252)"""

RSI_SIGNAL_BACKTEST = f"""
WITH bars AS (SELECT * FROM ({bars_with_metrics()}) WHERE bar_number >= 15)
SELECT buy.symbol, buy.trade_date AS entry_date, buy.close AS entry_price,
       sale.trade_date AS exit_date, sale.close AS exit_price,
       (sale.bar_number - buy.bar_number)::INTEGER AS bars_held,
       (sale.close - buy.close) / buy.close AS trade_return
FROM (SELECT * FROM bars WHERE rsi_14 < 30) AS buy
ASOF LEFT JOIN (SELECT * FROM bars WHERE rsi_14 > 70) AS sale
    ON buy.symbol = sale.symbol AND buy.bar_number < sale.bar_number
QUALIFY 1 = row_number() OVER (PARTITION BY buy.symbol, sale.bar_number ORDER BY buy.bar_number)"""

RECLASSIFICATION_EVENT_STUDY = f"""
SELECT symbol, trade_date AS event_date, lag(sector) OVER ({_SYMBOL_WINDOW}) AS old_sector,
       sector AS new_sector,
       sum(daily_return - market)
           OVER ({_SYMBOL_WINDOW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS excess_before,
       sum(daily_return - market)
           OVER ({_SYMBOL_WINDOW} ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS excess_after
FROM ({PORTFOLIO_POINT_IN_TIME}) LEFT JOIN ({_BENCHMARK_RETURNS}) USING (trade_date)
QUALIFY old_sector <> new_sector"""

MOMENTUM_QUINTILE_RETURNS = f"""
WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           last(close ORDER BY trade_date) AS close
    FROM ({BARS}) GROUP BY ALL
), members AS (
    SELECT held.month_start, symbol, formed.close / began.close - 1 AS momentum,
           held.close / formed.close - 1 AS outcome
    FROM months AS held JOIN months AS formed USING (symbol) JOIN months AS began USING (symbol)
    WHERE formed.month_start = held.month_start - INTERVAL 1 MONTH
      AND began.month_start = held.month_start - INTERVAL 7 MONTH
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum, symbol) AS place,
           count(*) OVER (PARTITION BY month_start) AS size
    FROM members
)
SELECT month_start, (1 + 5 * (place - 1) // size)::INTEGER AS quintile, count(*) AS members,
       avg(momentum) AS mean_momentum, avg(outcome) AS mean_return
FROM ranked GROUP BY ALL"""
