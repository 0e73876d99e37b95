"""Detect crossed markets, where one venue's bid exceeds another's ask at about the same time.

Self-joining a symbol's quotes within one second and then comparing prices would be quadratic for a
busy symbol, although few pairs cross. Instead, an aggregation first finds the best bid and ask of
each time bucket (the ``stretch`` column), and quotes that do not cross those are pruned.

For the remaining quotes, the price inequality is encoded in an equi-join key. Prices are ranked
within their bucket, and a bid outranks an ask exactly when the bid has a one at the highest bit
where their ranks differ. Each bid emits a join key for every one bit in its rank and each ask for
every zero bit, so a crossed pair matches exactly once and no other pair matches.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bool_or,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    sequence,
    struct,
    unix_millis,
    when,
)

from candlewick.functions.times import millis_between
from candlewick.operators.ordering import (
    compute_range_blocks,
    running_sum,
    with_running_aggregates,
)
from candlewick.operators.ticks import has_valid_quote
from candlewick.session import cached

MAX_LAG_MS = 1000
QUOTE_COLUMNS = ("arrival_id", "symbol", "event_timestamp", "exchange", "bid", "ask")


def is_venue_quote() -> Column:
    """Check that a tick has a valid quote and a non-null exchange."""
    return has_valid_quote() & col("exchange").isNotNull()


def get_nearby_quotes(
    stored_quotes: DataFrame, new_quotes: DataFrame, max_lag_ms: int = MAX_LAG_MS
) -> DataFrame:
    """Return stored quotes that may be within ``max_lag_ms`` of a new quote for the same symbol."""
    new_buckets = new_quotes.select(
        "symbol", explode(_overlapping_buckets(max_lag_ms)).alias("stretch")
    )
    bucketed = stored_quotes.withColumn("stretch", _time_bucket(max_lag_ms))
    # Most of a batch is newer than every stored quote, so filter those buckets out before the join.
    new_buckets = new_buckets.filter(
        col("stretch") <= bucketed.select(F.max("stretch")).scalar()
    ).distinct()
    return bucketed.join(new_buckets, new_buckets.columns, "left_semi").select(
        *QUOTE_COLUMNS
    )


@contextmanager
def crossed_quotes(
    quotes: DataFrame, earlier: DataFrame | None = None, max_lag_ms: int = MAX_LAG_MS
) -> Iterator[DataFrame]:
    """Yield all crossed pairs within ``quotes``, and between ``quotes`` and ``earlier``.

    Intermediate DataFrames that are read twice stay cached until the ``with`` block exits.
    """
    with ExitStack() as caches:
        all_quotes = quotes.select(*QUOTE_COLUMNS, lit(True).alias("is_new"))
        if earlier is not None:
            earlier = caches.enter_context(cached(earlier))
            all_quotes = all_quotes.unionByName(
                earlier.select(*QUOTE_COLUMNS, lit(False).alias("is_new"))
            )
        crossed_buckets = caches.enter_context(
            cached(_find_crossed_buckets(_bucket_quote_sides(all_quotes, max_lag_ms)))
        )
        # Populate the cache so Spark knows its size and, if it is small, can broadcast it instead
        # of shuffling the quotes.
        crossed_buckets.count()
        candidates = caches.enter_context(
            cached(_find_candidate_quotes(all_quotes, crossed_buckets, max_lag_ms))
        )
        keyed_quotes = caches.enter_context(cached(_with_join_keys(candidates)))
        yield _join_crossed_quotes(keyed_quotes, max_lag_ms)


def _join_crossed_quotes(keyed_quotes: DataFrame, max_lag_ms: int) -> DataFrame:
    join_keys = ["symbol", "stretch", "bit", "higher_bits"]
    bids = keyed_quotes.filter("is_bid").select(*join_keys, col("quote").alias("buyer"))
    asks = keyed_quotes.filter(~col("is_bid")).select(
        *join_keys, col("quote").alias("seller")
    )
    buyer, seller = col("buyer"), col("seller")
    lag_ms = millis_between(buyer["event_timestamp"], seller["event_timestamp"])
    return (
        bids.join(asks, join_keys)
        .filter(
            (buyer["exchange"] != seller["exchange"]) & (F.abs(lag_ms) <= max_lag_ms)
        )
        .filter(buyer["is_new"] | seller["is_new"])
        .select(
            buyer["arrival_id"].alias("bid_arrival_id"),
            seller["arrival_id"].alias("ask_arrival_id"),
            "symbol",
            buyer["exchange"].alias("bid_exchange"),
            seller["exchange"].alias("ask_exchange"),
            buyer["price"].alias("bid"),
            seller["price"].alias("ask"),
            lag_ms.alias("lag_ms"),
        )
    )


def _bucket_quote_sides(quotes: DataFrame, max_lag_ms: int) -> DataFrame:
    """Explode each quote into an ask in its own bucket and a bid in both overlapping buckets."""

    def build_side(name: str, bucket: Column) -> Column:
        is_bid = lit(name == "bid").alias("is_bid")
        return struct(is_bid, bucket.alias("stretch"), col(name).alias("price"))

    buckets = _overlapping_buckets(max_lag_ms)
    sides = array(
        build_side("bid", buckets[0]),
        build_side("bid", buckets[1]),
        build_side("ask", _time_bucket(max_lag_ms)),
    )
    return quotes.select("*", inline(sides))


def _find_crossed_buckets(sides: DataFrame) -> DataFrame:
    """Return the buckets that contain a new quote and whose best bid exceeds their best ask."""
    is_bid, price = col("is_bid"), col("price")
    bucket_stats = sides.groupBy("symbol", "stretch").agg(
        F.max(when(is_bid, price)).alias("best_bid"),
        F.min(when(~is_bid, price)).alias("best_ask"),
        bool_or("is_new").alias("has_news"),
        length(F.bin(count("*"))).alias("bits"),
    )
    return bucket_stats.filter((col("best_bid") > col("best_ask")) & col("has_news"))


def _find_candidate_quotes(
    quotes: DataFrame, crossed_buckets: DataFrame, max_lag_ms: int
) -> DataFrame:
    """Return the bids above their bucket's best ask and the asks below its best bid.

    Each quote is joined once, on the first of its two overlapping buckets, and split into sides
    afterwards. The crossed buckets are duplicated instead, as they are the smaller join input.
    """
    is_bid = col("is_bid")
    price = col("price")
    crossed_bucket = col("crossed")
    bucket_lookup = crossed_buckets.withColumnRenamed("stretch", "crossed")
    bucket_lookup = bucket_lookup.withColumn(
        "first_reached", explode(array(crossed_bucket - 1, crossed_bucket))
    )
    bucketed = quotes.withColumn("first_reached", _overlapping_buckets(max_lag_ms)[0])
    sides = _bucket_quote_sides(
        bucketed.join(bucket_lookup, ["symbol", "first_reached"]), max_lag_ms
    )
    is_crossing = when(is_bid, price > col("best_ask")).otherwise(
        price < col("best_bid")
    )
    return sides.filter((col("stretch") == crossed_bucket) & is_crossing).drop(
        "first_reached", "crossed"
    )


def _with_join_keys(sides: DataFrame) -> DataFrame:
    """Rank bids and asks by price within each bucket, and derive join keys from the rank bits.

    Ranking runs in range blocks because a burst of quotes can skew one bucket. An ask outranks a
    bid of the same price.
    """
    bucket_keys = ["symbol", "stretch"]
    sort_keys = ["price", ~col("is_bid"), "arrival_id"]
    rank = {"rank": running_sum(lit(1))}
    blocks = compute_range_blocks(sides, [*bucket_keys, *sort_keys])
    return (
        with_running_aggregates(
            sides, rank, group=bucket_keys, order=sort_keys, blocks=blocks
        )
        .withColumn("bit", explode(sequence(lit(0), col("bits") - 1)))
        .filter((bit_get("rank", "bit") == 1) == col("is_bid"))
        .select(
            "symbol",
            "stretch",
            "bit",
            expr("shiftright(rank, bit + 1)").alias("higher_bits"),
            "is_bid",
            struct(
                "arrival_id", "event_timestamp", "exchange", "price", "is_new"
            ).alias("quote"),
        )
    )


def _time_bucket(max_lag_ms: int, offset_ms: int = 0) -> Column:
    return floor((unix_millis("event_timestamp") + offset_ms) / (2 * max_lag_ms))


def _overlapping_buckets(max_lag_ms: int) -> Column:
    """Return the two time buckets that overlap the interval within ``max_lag_ms`` of a quote."""
    return array(
        _time_bucket(max_lag_ms, -max_lag_ms), _time_bucket(max_lag_ms, max_lag_ms)
    )
