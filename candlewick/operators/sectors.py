"""Daily bars enriched with company attributes: portfolio, sector exposure, indices and movers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    product,
    row_number,
    try_divide,
    when,
)

from candlewick.functions.numbers import sum_or_zero
from candlewick.operators.as_of import (
    with_current_attributes,
    with_point_in_time_attributes,
)
from candlewick.operators.daily import select_returns, with_returns
from candlewick.schemas import BAR_KEY

UNKNOWN_SECTOR = "Unknown"
PORTFOLIO_ATTRIBUTES = ("sector", "industry", "market_cap")
PORTFOLIO_COLUMNS = (
    *BAR_KEY,
    "sector",
    "industry",
    "close",
    "daily_return",
    "volume",
    "vol_30d",
    "rsi_14",
    "avg_vol_30d",
    "market_cap",
)


def portfolio(bars_with_metrics: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the wide table of prices, risk metrics and current company attributes."""
    joined = with_current_attributes(bars_with_metrics, dimension, PORTFOLIO_ATTRIBUTES)
    return joined.select(*PORTFOLIO_COLUMNS)


def build_point_in_time_portfolio(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each bar and its daily return to the company attributes as of its trade date."""
    facts = with_returns(bars).select(*BAR_KEY, "close", "volume", "daily_return")
    return with_point_in_time_attributes(facts, dimension, PORTFOLIO_ATTRIBUTES)


def with_sector(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the current ``sector``, defaulting to ``UNKNOWN_SECTOR`` when it is missing."""
    return with_current_attributes(facts, dimension, ["sector"]).fillna(
        {"sector": UNKNOWN_SECTOR}
    )


def compute_sector_exposure(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute each sector's daily traded value and its share of the daily total."""
    traded_value = when(col("volume") > 0, col("close") * col("volume"))
    daily_total = F.sum("traded_value").over(Window.partitionBy("trade_date"))
    return (
        with_sector(bars, dimension)
        .groupBy("trade_date", "sector")
        .agg(
            count("*").alias("symbol_count"),
            sum_or_zero(traded_value).alias("traded_value"),
        )
        .withColumn("exposure", try_divide("traded_value", daily_total))
    )


def compute_sector_index(
    bars: DataFrame, dimension: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted index per sector from its point-in-time constituents."""
    daily_return = col("daily_return")
    sector_window = Window.partitionBy("sector").orderBy("trade_date")
    return (
        with_point_in_time_attributes(select_returns(bars), dimension, ["sector"])
        .filter(col("sector").isNotNull())
        .groupBy("sector", "trade_date")
        .agg(
            count("*").alias("members"),
            count_if(daily_return > 0).alias("advancers"),
            count_if(daily_return < 0).alias("decliners"),
            avg(daily_return).alias("sector_return"),
        )
        .withColumn(
            "index_level",
            base_level * product(1 + col("sector_return")).over(sector_window),
        )
    )


def find_top_movers(
    bars: DataFrame, dimension: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` gainers and ``top_n`` losers.

    Spark applies the rank limit in each task before the shuffle, so no single task receives all of
    a day's rows.
    """
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    movers = (
        with_returns(bars)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "GAINER").otherwise("LOSER"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
    )
    return with_current_attributes(movers, dimension, ["sector"]).select(
        "trade_date", "side", "mover_rank", "symbol", "close", "daily_return", "sector"
    )
