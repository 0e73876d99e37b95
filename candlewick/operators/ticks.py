"""Bronze-to-Silver tick cleaning: timestamp conversion, price validation and deduplication."""

import time
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_millis,
    unix_micros,
    when,
)

from candlewick.functions.numbers import finite_or_null, is_positive, sum_or_zero
from candlewick.functions.times import HOUR
from candlewick.operators.ordering import (
    compute_range_blocks,
    running_sum,
    with_running_aggregates,
)
from candlewick.schemas import MESSAGE_POSITION_COLUMNS, TICK_FIELDS

UNKNOWN_EXCHANGE = "UNKNOWN"
MAX_LATENESS_SECONDS = HOUR

# Arrival order breaks ties between ticks in the same millisecond.
TICK_ORDER = ("event_timestamp", "arrival_id")

# The half-spread of an imputed quote is this fraction of the price, with a minimum of one cent.
_HALF_SPREAD_RATE = Decimal("0.0001")
_MIN_HALF_SPREAD = Decimal("0.01")


def generate_arrival_id_base() -> int:
    """Return a base ID greater than any ID assigned by earlier runs.

    Epoch nanoseconds are safe because no run assigns IDs as fast as one per nanosecond.
    """
    return time.time_ns()


def with_arrival_ids(ticks: DataFrame, order: Sequence[str], base_id: int) -> DataFrame:
    """Assign sequential IDs from ``base_id + 1``, sorted by ``order``, which must be a unique key."""
    aggregates = {"arrival_id": running_sum(lit(1))}
    numbered = with_running_aggregates(
        ticks,
        aggregates,
        group=[],
        order=order,
        blocks=compute_range_blocks(ticks, order),
    )
    return numbered.withColumn("arrival_id", col("arrival_id") + base_id)


def with_broker_order(raw_ticks: DataFrame, base_id: int) -> DataFrame:
    """Add ``position`` (landing time, partition, offset) and an ``arrival_id`` in that order."""
    order = ("landed_at", *MESSAGE_POSITION_COLUMNS)
    return with_arrival_ids(raw_ticks, order, base_id).withColumn(
        "position", struct(*order)
    )


def with_event_time(raw_ticks: DataFrame) -> DataFrame:
    """Convert ``event_timestamp`` from epoch milliseconds to a timestamp."""
    return raw_ticks.withColumn("event_timestamp", timestamp_millis("event_timestamp"))


def filter_priced_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Return ticks with a finite, positive price, without deduplicating."""
    return with_event_time(raw_ticks).filter(is_positive(col("price")))


def clean_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Drop invalid prices, deduplicate ticks and set non-finite quotes to null.

    Each distinct tick keeps its earliest ``arrival_id``.
    """
    return (
        filter_priced_ticks(raw_ticks)
        .groupBy(*TICK_FIELDS)
        .agg(F.min("arrival_id").alias("arrival_id"))
        .select("arrival_id", *TICK_FIELDS)
        .withColumns({side: finite_or_null(col(side)) for side in ("bid", "ask")})
    )


def is_regular_session() -> Column:
    """Check whether the trade was made in the regular session."""
    return col("trade_condition") == "REGULAR"


def is_late() -> Column:
    """Check whether the row landed more than ``MAX_LATENESS_SECONDS`` after its event time."""
    delay_micros = unix_micros("landed_at") - unix_micros("event_timestamp")
    return delay_micros > MAX_LATENESS_SECONDS * 1_000_000


def has_valid_quote() -> Column:
    """Check whether bid and ask are finite, positive and not crossed. The result is never null."""
    bid, ask = col("bid"), col("ask")
    return coalesce(is_positive(bid) & is_positive(ask) & (bid <= ask), lit(False))


def venue() -> Column:
    """Return ``exchange``, replacing null with ``UNKNOWN_EXCHANGE``."""
    return coalesce("exchange", lit(UNKNOWN_EXCHANGE)).alias("exchange")


def traded_volume() -> Column:
    """Return the volume if it is positive, otherwise null."""
    return when(col("volume") > 0, col("volume"))


def trade_aggregates() -> list[Column]:
    """Return aggregate expressions for ``tick_count``, ``volume`` and ``traded_value``."""
    return [
        count("*").alias("tick_count"),
        sum_or_zero(traded_volume()).alias("volume"),
        sum_or_zero(col("price") * traded_volume()).alias("traded_value"),
    ]


def impute_quotes(ticks: DataFrame) -> DataFrame:
    """Replace missing or invalid quotes with a default spread around the trade price.

    Decimal arithmetic is used because half-cent rounding ties are common. Prices that overflow the
    decimal type have no fractional part to round, so they fall back to double arithmetic.
    """
    price = col("price")
    decimal_price = price.try_cast("decimal(30, 4)")
    rate_half_spread = F.round(decimal_price * lit(_HALF_SPREAD_RATE), 2)
    min_half_spread = lit(_MIN_HALF_SPREAD)
    half_spread = when(rate_half_spread < min_half_spread, min_half_spread).otherwise(
        rate_half_spread
    )
    fallback_half_spread = price * float(_HALF_SPREAD_RATE)

    def impute_side(side: str, sign: int) -> Column:
        rounded_quote = F.round(
            decimal_price + (half_spread if sign > 0 else -half_spread), 2
        ).cast("double")
        imputed_quote = coalesce(rounded_quote, price + sign * fallback_half_spread)
        return when(has_valid_quote(), col(side)).otherwise(imputed_quote).alias(side)

    return ticks.select(
        "arrival_id",
        "symbol",
        "price",
        coalesce(half_spread.cast("double"), fallback_half_spread).alias("half_spread"),
        impute_side("bid", -1),
        impute_side("ask", 1),
        (~has_valid_quote()).alias("is_derived"),
    )
