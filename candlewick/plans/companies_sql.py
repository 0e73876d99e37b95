"""DuckDB reference SQL for the queries in ``companies``."""

from candlewick.plans.inputs_sql import LATEST_VERSION_ORDER, RECORD_HASH, parse_date

_ATTRIBUTE_COLUMNS = """
    symbol, short_name, long_name, sector, industry, exchange, currency, country, state,
    city, full_time_employees, market_cap, business_summary, website"""
_UNTRACKED_ATTRIBUTES = (
    "long_name",
    "state",
    "city",
    "full_time_employees",
    "market_cap",
    "business_summary",
    "website",
)

_PROFILES = f"""
    SELECT symbol, shortname AS short_name, longname AS long_name, sector, industry, exchange,
           currency, country, state, city, fulltimeemployees AS full_time_employees,
           marketcap AS market_cap, longbusinesssummary AS business_summary, website,
           {parse_date("snapshot_date")} AS snapshot_date, ingested_at, {RECORD_HASH} AS record_hash
    FROM bronze_company"""

_SNAPSHOTS = f"""
    SELECT * FROM ({_PROFILES}) WHERE snapshot_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY ingested_at DESC)"""


def scd2_merge_sql(incoming_sql: str, run_date: str) -> str:
    """Build a query that returns the dimension after an SCD Type 2 merge of the incoming profiles."""
    return f"""
    WITH starting AS (
        SELECT * FROM ({incoming_sql})
        ANTI JOIN (SELECT * FROM company_dim WHERE is_current) USING (symbol, record_hash)
    ), stored AS (
        SELECT *, is_current AND symbol IN (SELECT symbol FROM starting) AS ends FROM company_dim
    )
    SELECT {_ATTRIBUTE_COLUMNS}, effective_from, if(ends, DATE '{run_date}', effective_to) AS effective_to,
           is_current AND NOT ends AS is_current, record_hash, snapshot_date
    FROM stored WHERE NOT (ends AND effective_from = DATE '{run_date}')
    UNION ALL
    SELECT {_ATTRIBUTE_COLUMNS}, DATE '{run_date}', NULL, true, record_hash, snapshot_date FROM starting"""


def _format_untracked_attributes(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name=name) for name in _UNTRACKED_ATTRIBUTES)


COMPANY_LATEST_PROFILES = f"""
{_PROFILES} QUALIFY 1 = row_number() OVER (PARTITION BY symbol ORDER BY ingested_at DESC)"""

COMPANY_SCD2_MERGE = scd2_merge_sql(COMPANY_LATEST_PROFILES, "2025-02-03")

COMPANY_SCD2_CLASSIFY = f"""
WITH incoming AS (SELECT * FROM ({_SNAPSHOTS}) QUALIFY snapshot_date = max(snapshot_date) OVER ()),
     stored AS (SELECT * FROM company_dim WHERE is_current)
SELECT symbol,
       CASE WHEN stored.record_hash IS NULL THEN 'NEW'
            WHEN incoming.record_hash IS NULL THEN 'MISSING'
            WHEN stored.record_hash = incoming.record_hash THEN 'UNCHANGED'
            ELSE 'CHANGED' END AS change,
       stored.record_hash AS old_hash, incoming.record_hash AS new_hash
FROM incoming FULL JOIN stored USING (symbol)
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol ORDER BY change = 'UNCHANGED' DESC, effective_from DESC, old_hash DESC)"""

COMPANY_SCD2_BACKFILL = f"""
WITH starts AS (
    SELECT * FROM ({_SNAPSHOTS})
    QUALIFY record_hash IS DISTINCT FROM
        lag(record_hash) OVER (PARTITION BY symbol ORDER BY snapshot_date)
)
SELECT symbol, snapshot_date AS effective_from,
       lead(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS effective_to,
       effective_to IS NULL AS is_current,
       short_name, sector, industry, exchange, currency, country, market_cap, record_hash
FROM starts"""

COMPANY_TYPE1_REFRESH = f"""
WITH newest AS (
    SELECT symbol, {_format_untracked_attributes("arg_max({name}, ingested_at) AS {name}")}
    FROM ({_PROFILES}) GROUP BY symbol
)
SELECT stored.symbol, effective_from, effective_to, is_current, record_hash,
       {_format_untracked_attributes("coalesce(newest.{name}, stored.{name}) AS {name}")},
       {_format_untracked_attributes(
           "coalesce(newest.{name}, stored.{name}) IS DISTINCT FROM stored.{name}", " OR ")}
           AS was_refreshed
FROM company_dim AS stored LEFT JOIN newest ON is_current AND newest.symbol = stored.symbol"""

COMPANY_DIM_CURRENT = f"""
SELECT symbol, sector, industry, market_cap, short_name, exchange, currency, country
FROM company_dim WHERE is_current
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol
    ORDER BY {LATEST_VERSION_ORDER}, short_name DESC NULLS LAST, exchange DESC NULLS LAST,
             currency DESC NULLS LAST, country DESC NULLS LAST)"""

COMPANY_DIM_AS_OF = """
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(effective_from)), max(effective_from), INTERVAL 1 MONTH
    )) AS first_day
    FROM company_dim
), month_ends AS (SELECT last_day(first_day) AS as_of FROM months)
SELECT as_of, symbol, effective_from, short_name, sector, industry, exchange, country
FROM month_ends JOIN company_dim
    ON effective_from <= as_of AND (effective_to IS NULL OR as_of < effective_to)
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, symbol
    ORDER BY effective_from DESC, short_name DESC NULLS LAST, sector DESC NULLS LAST,
             industry DESC NULLS LAST, exchange DESC NULLS LAST, country DESC NULLS LAST)"""

COMPANY_DIM_AUDIT = f"""
WITH spans AS MATERIALIZED (
    SELECT row_number() OVER () AS id, symbol, effective_from AS first_day,
           coalesce(effective_to, 'infinity'::DATE) AS end_day
    FROM company_dim WHERE effective_to IS NULL OR effective_to > effective_from
), issues AS (
    SELECT symbol, 'NO_CURRENT' AS issue FROM company_dim GROUP BY symbol
    HAVING NOT bool_or(is_current)
    UNION SELECT symbol, 'MANY_CURRENT' FROM company_dim WHERE is_current GROUP BY symbol
    HAVING count(*) > 1
    UNION SELECT symbol, 'FLAG_MISMATCH' FROM company_dim WHERE is_current <> (effective_to IS NULL)
    UNION SELECT symbol, 'EMPTY_INTERVAL' FROM company_dim WHERE effective_to <= effective_from
    UNION SELECT symbol, 'STALE_HASH' FROM company_dim WHERE record_hash <> {RECORD_HASH}
    UNION SELECT symbol, 'OVERLAP' FROM spans AS one JOIN spans AS other USING (symbol)
    WHERE one.id <> other.id AND one.first_day < other.end_day AND other.first_day < one.end_day
    UNION SELECT symbol, 'GAP' FROM spans AS one JOIN spans AS other USING (symbol)
    GROUP BY symbol, one.id
    HAVING bool_or(other.first_day > one.end_day)
       AND NOT bool_or(other.first_day <= one.end_day AND one.end_day < other.end_day)
)
SELECT symbol, issue, count(*) AS version_count
FROM issues JOIN company_dim USING (symbol) GROUP BY ALL"""

COMPANY_CHANGE_LOG = f"""
WITH attributes AS (
    SELECT symbol, snapshot_date,
           unnest(['short_name', 'sector', 'industry', 'exchange', 'currency', 'country'])
               AS attribute,
           unnest([short_name, sector, industry, exchange, currency, country]) AS value
    FROM ({_SNAPSHOTS})
)
SELECT symbol, snapshot_date AS change_date, attribute,
       lag(snapshot_date) OVER history AS previous_date,
       lag(value) OVER history AS old_value, value AS new_value
FROM attributes WINDOW history AS (PARTITION BY symbol, attribute ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND coalesce(old_value, '') <> coalesce(new_value, '')"""
