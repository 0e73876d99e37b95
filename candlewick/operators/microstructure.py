"""Market microstructure metrics that relate each tick to the surrounding ticks.

Order-dependent operators split the data into range blocks, so a skewed symbol, day or even
millisecond is still distributed across many tasks. Block boundaries are sampled from
``sampling_df``, a DataFrame with roughly the same symbols and times that is cheaper to scan, such
as the ticks before deduplication. It defaults to the ticks themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from candlewick.functions.numbers import relative_change, sum_or_zero
from candlewick.functions.times import millis_between, utc_date
from candlewick.operators.ordering import (
    compute_range_blocks,
    running_max,
    running_min,
    running_sum,
    with_neighbours,
    with_running_aggregates,
)
from candlewick.operators.ticks import TICK_ORDER, has_valid_quote, traded_volume, venue
from candlewick.schemas import BAR_KEY

TRADE_COLUMNS = ("arrival_id", "symbol", "event_timestamp", "price")


def compute_running_vwap(
    ticks: DataFrame, sampling_df: DataFrame | None = None
) -> DataFrame:
    """Compute the running volume, VWAP, high and low at each tick, per symbol and day."""
    price = col("price")
    measures = {
        "day_volume": running_sum(coalesce(traded_volume(), lit(0))),
        "day_value": running_sum(price * traded_volume()),
        "day_high": running_max(price),
        "day_low": running_min(price),
    }
    running_df = with_running_aggregates(
        _with_trade_date(ticks),
        measures,
        group=BAR_KEY,
        order=TICK_ORDER,
        blocks=compute_range_blocks(sampling_df or ticks, ["symbol", *TICK_ORDER]),
    )
    vwap = try_divide("day_value", "day_volume").alias("day_vwap")
    return running_df.select(
        *_trade_columns(), "day_volume", vwap, "day_high", "day_low"
    )


def with_benchmark_price(
    ticks: DataFrame, benchmark: str, sampling_df: DataFrame | None = None
) -> DataFrame:
    """As-of join each non-benchmark tick to the latest benchmark trade at or before its event time."""
    is_non_benchmark = col("symbol") != benchmark
    # Sort benchmark ticks first within a millisecond, so ticks with the same timestamp match them.
    order = ["event_timestamp", is_non_benchmark, "arrival_id"]
    measures = {
        "match": running_max(when(~is_non_benchmark, struct(*TICK_ORDER, "price")))
    }
    blocks = compute_range_blocks(sampling_df or ticks, order)
    matched_df = with_running_aggregates(
        ticks, measures, group=[], order=order, blocks=blocks
    )
    return matched_df.filter(is_non_benchmark).select(
        *_trade_columns(),
        col("match.price").alias("benchmark_price"),
        millis_between("match.event_timestamp", "event_timestamp").alias(
            "benchmark_age_ms"
        ),
    )


def find_price_outliers(
    ticks: DataFrame,
    sampling_df: DataFrame | None = None,
    window_radius: int = 10,
    min_neighbours: int = 5,
    max_deviation: float = 0.1,
) -> DataFrame:
    """Find ticks whose price deviates from their neighbours' median by more than ``max_deviation``.

    Neighbours are up to ``window_radius`` ticks on either side, for the same symbol and day.
    """
    price = col("price")
    neighbour_count = size("neighbours")
    neighbours_df = with_neighbours(
        _with_trade_date(ticks.select(*TRADE_COLUMNS)),
        "price",
        window_radius,
        group=BAR_KEY,
        order=TICK_ORDER,
        blocks=compute_range_blocks(sampling_df or ticks, ["symbol", *TICK_ORDER]),
    )

    # The median lies between the min and max, so skip the sort for ticks that are close to both.
    is_candidate = (relative_change(price, array_min("neighbours")) > max_deviation) | (
        relative_change(price, array_max("neighbours")) < -max_deviation
    )
    sorted_prices = sort_array("neighbours")
    lower_mid = shiftright(neighbour_count - 1, 1)
    upper_mid = shiftright(neighbour_count, 1)
    median = (get(sorted_prices, lower_mid) + get(sorted_prices, upper_mid)) / 2
    return (
        neighbours_df.filter((neighbour_count >= min_neighbours) & is_candidate)
        .select(*_trade_columns(), median.alias("median_price"))
        .withColumn("deviation", relative_change(price, col("median_price")))
        .filter(_exceeds_limit(col("deviation"), max_deviation))
    )


def find_price_jumps(
    trades: DataFrame, last_known_trades: DataFrame, min_change: float = 0.05
) -> DataFrame:
    """Find trades that move their symbol's latest price by more than ``min_change``.

    Trades are processed in arrival order, seeded with each symbol's row in ``last_known_trades``.
    A trade only updates the price if its event time is later than that of all preceding trades.
    """
    # The seed trade sorts first, so it has no predecessor and is never reported as a jump.
    seed_df = last_known_trades.withColumn("arrival_id", lit(-(2**63))).select(
        *TRADE_COLUMNS
    )
    running_df = with_running_aggregates(
        seed_df.union(trades.select(*TRADE_COLUMNS)),
        {"earlier": running_max(_recency_key())},
        group=["symbol"],
        order=["arrival_id"],
        blocks=compute_range_blocks(trades, ["symbol", "arrival_id"]),
        include_current=False,
    )
    previous_trade = col("earlier")
    return (
        running_df.filter(col("event_timestamp") > previous_trade["event_timestamp"])
        .select(*_trade_columns(), previous_trade["price"].alias("previous_price"))
        .withColumn(
            "price_change", relative_change(col("price"), col("previous_price"))
        )
        .filter(_exceeds_limit(col("price_change"), min_change))
    )


def get_latest_trades(trades: DataFrame) -> DataFrame:
    """Return each symbol's latest trade by event time, breaking ties by earliest arrival."""
    latest_trade = max_by(struct(*TRADE_COLUMNS), _recency_key())
    return trades.groupBy("symbol").agg(latest_trade.alias("trade")).select("trade.*")


def summarize_liquidity_by_venue(ticks: DataFrame) -> DataFrame:
    """Summarize quoted spread, volume share and buy/sell volume per symbol, day and venue."""
    price = col("price")
    bid = col("bid")
    ask = col("ask")
    is_quoted = has_valid_quote() & (bid < ask)
    day_volume = F.sum("volume").over(Window.partitionBy(*BAR_KEY))
    return (
        _with_trade_date(ticks)
        .groupBy(*BAR_KEY, venue())
        .agg(
            count("*").alias("tick_count"),
            count_if(is_quoted).alias("quoted_count"),
            avg(when(is_quoted, 10_000 * (ask - bid) / ((bid + ask) / 2))).alias(
                "spread_bps"
            ),
            sum_or_zero(traded_volume()).alias("volume"),
            sum_or_zero(when(is_quoted & (price >= ask), traded_volume())).alias(
                "buy_volume"
            ),
            sum_or_zero(when(is_quoted & (price <= bid), traded_volume())).alias(
                "sell_volume"
            ),
        )
        .withColumn("volume_share", try_divide("volume", day_volume))
    )


def _with_trade_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("trade_date", utc_date("event_timestamp"))


def _trade_columns() -> list[Column | str]:
    return ["arrival_id", "symbol", col("event_timestamp").alias("event_time"), "price"]


def _recency_key() -> Column:
    """Return a sort key whose maximum is the latest event time, with ties to the earliest arrival."""
    return struct(
        "event_timestamp", bitwise_not("arrival_id").alias("earliness"), "price"
    )


def _exceeds_limit(change: Column, limit: float) -> Column:
    """Check ``abs(change) > limit``, rounding to ignore floating-point error at the boundary."""
    return (F.abs(change) > limit) & (F.round(F.abs(change), 9) > limit)
