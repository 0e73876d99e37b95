"""Brute-force DuckDB reference SQL for the queries in ``cross_asset``."""

from candlewick.plans.inputs_sql import BARS

RETURN_CORRELATION = f"""
WITH returns AS (SELECT * FROM ({BARS}) WHERE daily_return IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN min(a.daily_return) < max(a.daily_return)
             AND min(b.daily_return) < max(b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM returns AS a JOIN returns AS b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 2"""

_PEERS = f"""
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer,
           common_days, round(correlation, 6) AS correlation
    FROM ({RETURN_CORRELATION}) WHERE common_days >= 60 AND correlation IS NOT NULL"""

TOP_CORRELATED_PEERS = f"""
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer)::INT AS peer_rank,
       peer, common_days, correlation
FROM ({_PEERS}) QUALIFY peer_rank <= 5"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({_PEERS}) WHERE correlation >= 0.8),
reachable (symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM ({BARS})
    UNION
    SELECT reachable.symbol, peer FROM reachable JOIN links ON links.symbol = other
)
SELECT symbol, min(other) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = reachable.symbol) AS link_count
FROM reachable GROUP BY symbol"""
