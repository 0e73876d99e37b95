"""Input readers and table seeding helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs.silver_prices import overwrite_month_partitions
from candlewick.operators.cleaning import clean_bars, cast_bars
from candlewick.operators.daily import filter_priced_bars
from candlewick.operators.ticks import clean_ticks
from candlewick.sources import layouts
from candlewick.sources.catalog import open_table
from candlewick.sources.readers import read_dataset, read_for_parsing
from candlewick.sources.store import BaseTable
from candlewick.sources.table import Table
from candlewick.workspace import create_scratch_dir

BENCHMARK = "ZZIDX"
PRICE_FILE_PREFIX = "bronze/ohlcv/"


def read_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical daily bars that have a valid close price."""
    return filter_priced_bars(read_dataset(spark, data_dir, "ohlcv_history"))


def read_typed_bronze_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Bronze daily bars and cast the columns to their target types."""
    return cast_bars(read_for_parsing(spark, data_dir, "bronze_ohlcv"))


def read_clean_bronze_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid Bronze bar for each symbol and trade date."""
    return clean_bars(read_for_parsing(spark, data_dir, "bronze_ohlcv"))


def silver_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze ticks, dropping invalid prices and duplicates."""
    return clean_ticks(read_dataset(spark, data_dir, "bronze_ticks"))


def export_json(
    spark: SparkSession, data_dir: str, dataset: str, output_dir: str
) -> str:
    """Write a dataset unchanged to a new directory as JSON Lines, the Bronze storage format."""
    read_for_parsing(spark, data_dir, dataset).write.json(output_dir)
    return output_dir


def create_history_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a Silver price table seeded with the full price history."""
    location = create_scratch_dir(spark, "silver-prices")
    overwrite_month_partitions(read_dataset(spark, data_dir, "ohlcv_history"), location)
    return Table(spark, location, layouts.SILVER_PRICES_LAYOUT)


def create_dimension_table(
    spark: SparkSession, data_dir: str, location: str
) -> BaseTable:
    """Create a company dimension table seeded from the ``company_dim`` dataset."""
    table = open_table(spark, location, layouts.COMPANY_DIMENSION_LAYOUT)
    table.overwrite(read_dataset(spark, data_dir, "company_dim"))
    return table
