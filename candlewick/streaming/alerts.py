"""Live alerts on the tick stream.

What these jobs must remember lies in a stored table and not in keyed state, where all rows of a
busy symbol would meet in one task. Alerts are published before that memory moves on, so a batch
that is repeated after a stop never derives them from a memory that already includes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, timestamp_millis, unix_millis
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import crossed_markets
from candlewick.operators.microstructure import (
    TRADE_COLUMNS,
    get_latest_trades,
    find_price_jumps,
)
from candlewick.operators.ticks import filter_priced_ticks
from candlewick.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from candlewick.session import cached
from candlewick.sources.layouts import SILVER_TICKS_LAYOUT, with_hour_columns
from candlewick.sources.store import TableLayout
from candlewick.sources.table import MicroBatch, Table
from candlewick.streaming.feeds import StreamSource
from candlewick.streaming.live_ticks import process_new_ticks
from candlewick.streaming.runner import StreamRun, start_stream

PRICE_JUMPS_LAYOUT = TableLayout(
    build_schema(
        {"arrival_id": LONG, "symbol": STRING, "event_time": TIMESTAMP}
        | dict.fromkeys(("price", "previous_price", "price_change"), DOUBLE)
    )
)
LATEST_PRICES_LAYOUT = TableLayout(
    build_schema(
        {
            "arrival_id": LONG,
            "symbol": STRING,
            "event_timestamp": TIMESTAMP,
            "price": DOUBLE,
        }
    ),
    sort_by=("symbol",),
    bucketed=True,
)
CROSSED_QUOTES_LAYOUT = TableLayout(
    build_schema(
        {"bid_arrival_id": LONG, "ask_arrival_id": LONG}
        | dict.fromkeys(("symbol", "bid_exchange", "ask_exchange"), STRING)
        | {"bid": DOUBLE, "ask": DOUBLE, "lag_ms": LONG}
    )
)


def alert_on_price_jumps(
    raw: StreamSource,
    run: StreamRun,
    target: str,
    latest_prices: str,
    min_change: float = 0.05,
) -> StreamingQuery:
    """Append an alert for each jump, and keep every symbol's latest trade in ``latest_prices``."""

    def store(rows: DataFrame, batch: MicroBatch) -> None:
        latest = Table(rows.sparkSession, latest_prices, LATEST_PRICES_LAYOUT, batch)
        with cached(filter_priced_ticks(rows).select(*TRADE_COLUMNS)) as trades:
            touched = latest.partitions_of(trades)
            known = latest.read_partitions(touched)
            alerts = find_price_jumps(trades, known, min_change)
            Table(rows.sparkSession, target, PRICE_JUMPS_LAYOUT, batch).append(alerts)
            latest.replace_partitions(
                touched, get_latest_trades(known.unionByName(trades))
            )

    return start_stream(raw, store, run)


def alert_on_crossed_markets(
    raw: StreamSource, run: StreamRun, target: str, seen: str
) -> StreamingQuery:
    """Append each crossing once its second quote arrives. Earlier quotes are kept in ``seen``."""

    def store(rows: DataFrame, batch: MicroBatch) -> None:
        quotes = Table(rows.sparkSession, seen, SILVER_TICKS_LAYOUT, batch)

        def alert(new: DataFrame) -> None:
            earlier = None
            if quotes.exists():
                time = unix_millis("event_timestamp")
                lag = crossed_markets.MAX_LAG_MS
                reach = new.select(
                    explode(array(time - lag, time + lag)).alias("reach")
                )
                hours = quotes.partitions_of(
                    with_hour_columns(reach, timestamp_millis("reach"))
                )
                earlier = crossed_markets.get_nearby_quotes(
                    quotes.read_partitions(hours), new
                )
            with crossed_markets.crossed_quotes(new, earlier) as crossings:
                Table(rows.sparkSession, target, CROSSED_QUOTES_LAYOUT, batch).append(
                    crossings
                )

        process_new_ticks(rows.filter(crossed_markets.is_venue_quote()), quotes, alert)

    return start_stream(raw, store, run)
