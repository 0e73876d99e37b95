"""Readers for the lake's inputs. All reads use an explicit schema rather than schema inference."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.functions.times import parse_leading_date, utc_date
from candlewick.operators.ticks import with_broker_order, generate_arrival_id_base
from candlewick.sources import layouts
from candlewick.sources.catalog import open_table
from candlewick.sources.filesystem import StoragePath, list_input_files
from candlewick.sources.store import CATALOG_PREFIX, TableLayout
from candlewick.sources.table import (
    Table,
    get_bucket_count,
    is_table_directory,
    symbol_bucket,
)

BATCH_BYTES_SETTING = "spark.candlewick.bytesPerBatch"

_BATCH_BYTES_PER_CORE = 32 * 2**20
_MULTILINE_JSON_OPTIONS = {
    "multiLine": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet dataset ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` from ``data_dir``."""
    return spark.read.schema(schemas.DATASET_SCHEMAS[name]).parquet(
        get_dataset_path(data_dir, name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text dataset that is expensive to parse relative to its size.

    Inputs with fewer partitions than cores are repartitioned. Larger inputs are not shuffled.
    """
    df = read_dataset(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def read_stored(
    spark: SparkSession, location: str, layout: TableLayout, **options: str
) -> DataFrame:
    """Read a table written by this library, or plain files with the same format and schema.

    A location like ``catalog:silver.ohlcv`` refers to a table in the session catalog instead,
    regardless of its storage format.
    """
    if location.startswith(CATALOG_PREFIX) or is_table_directory(spark, location):
        return open_table(spark, location, layout).read().select(layout.schema.names)
    return spark.read.load(location, layout.file_format, layout.schema, **options)


def read_raw_bars(
    spark: SparkSession,
    *locations: str,
    multi_line: bool = False,
    since: date | None = None,
) -> DataFrame:
    """Read Bronze price records as string columns from one or more JSON directories.

    Plain files hold one record per line, or one record per file with ``multi_line``. If ``since``
    is set, only that date's month and later months are read.
    """

    def read_location(location: str) -> DataFrame:
        options = _MULTILINE_JSON_OPTIONS if multi_line else {}
        records = read_stored(spark, location, layouts.BRONZE_PRICES_LAYOUT, **options)
        if since:
            bar_date = parse_leading_date(col("date"))
            records = _filter_from_date(
                records, since.replace(day=1), bar_date, partition="bar_month"
            )
        return records.select(schemas.RAW_BAR_SCHEMA.names)

    return reduce(DataFrame.unionByName, map(read_location, locations))


def read_raw_profiles(
    spark: SparkSession, location: str, multi_line: bool = False
) -> DataFrame:
    """Read Bronze company profiles with vendor field names. See ``read_raw_bars`` for file layout."""
    options = _MULTILINE_JSON_OPTIONS if multi_line else {}
    profiles = read_stored(spark, location, layouts.BRONZE_PROFILES_LAYOUT, **options)
    return profiles.select(schemas.RAW_PROFILE_SCHEMA.names)


def is_file_sink_output(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is the output directory of a Structured Streaming file sink."""
    is_path = not location.startswith(CATALOG_PREFIX)
    return is_path and (StoragePath(spark, location) / "_spark_metadata").exists()


def read_landing(
    spark: SparkSession, location: str, symbol: str | None = None, avro: bool = False
) -> DataFrame:
    """Read ticks from a landing zone's committed batches, optionally filtered to one ``symbol``."""
    layout = layouts.AVRO_LANDING_LAYOUT if avro else layouts.LANDING_LAYOUT
    ticks = spark.read.load(location, layout.file_format, layout.schema)
    if symbol is None:
        return ticks
    num_buckets = get_bucket_count(
        spark, StoragePath(spark, location) / layouts.LANDING_BUCKETS_FILE
    )
    bucket_filter = col("symbol_bucket") == symbol_bucket(num_buckets, lit(symbol))
    return ticks.filter(bucket_filter & (col("symbol") == symbol))


def read_raw_ticks(
    spark: SparkSession, location: str, since: date | None = None
) -> DataFrame:
    """Read Bronze ticks, including duplicates and invalid prices.

    If ``since`` is set, only events on or after that date are read. Ticks from a landing zone are
    assigned arrival IDs in the order the broker received them.
    """
    is_landing_zone = is_file_sink_output(spark, location)
    ticks = read_stored(
        spark,
        location,
        layouts.LANDING_LAYOUT if is_landing_zone else layouts.BRONZE_TICKS_LAYOUT,
    )
    if since:
        event_date = utc_date(timestamp_millis("event_timestamp"))
        ticks = _filter_from_date(ticks, since, event_date, partition="event_date")
    if is_landing_zone:
        ticks = with_broker_order(ticks, generate_arrival_id_base())
    return ticks.select(schemas.RAW_TICK_SCHEMA.names)


def read_binary_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per file under ``directory``: ``object_key`` (path), ``modified_at``, ``body``.

    Spark lists empty files but does not scan them. They are added back with a null body by
    anti-joining the file listing with the scanned paths, which does not shuffle file contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    escaped_uri = replace(
        regexp_replace("uri", r"\A(\w+):///", "$1:/"), lit("+"), lit("%2B")
    )
    listed_df = list_input_files(files).select(
        url_decode(escaped_uri).alias("object_key")
    )
    scanned_df = files.select("path", "modificationTime", "content").toDF(
        *schemas.BINARY_FILE_SCHEMA.names
    )
    return scanned_df.unionByName(
        listed_df.join(scanned_df, "object_key", "anti"), allowMissingColumns=True
    )


def read_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read files like ``read_binary_files``, decoding each body as UTF-8 text."""
    text = make_valid_utf8(col("body").cast("string"))
    return read_binary_files(spark, directory).withColumn("body", text)


def read_raw_bar(
    spark: SparkSession, location: str, symbol: str, bar_date: date
) -> DataFrame:
    """Read the Bronze record for one symbol and date, pruning the scan to a single partition."""
    records = Table(spark, location, layouts.BRONZE_PRICES_LAYOUT).read_symbol(symbol)
    return records.filter(
        (col("bar_month") == bar_date.replace(day=1)) & (col("bar_date") == bar_date)
    )


def read_sector(spark: SparkSession, location: str, sector: str | None) -> DataFrame:
    """Read one sector's rows from the Gold portfolio table."""
    target_sector = lit(sector).cast("string")
    df = read_stored(spark, location, layouts.GOLD_PORTFOLIO_LAYOUT)
    partition_filter = col("sector_folder") == layouts.sector_partition_value(
        target_sector
    )
    return df.filter(partition_filter & col("sector").eqNullSafe(target_sector))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. The default scales with the core count."""
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def stream_files(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Stream files as they arrive in a directory, oldest first, in size-limited micro-batches."""
    reader = spark.readStream.format(file_format).schema(schema)
    if StoragePath(spark, location).is_file():
        # The file source only accepts directories and globs, so express a single file as a glob.
        parent, separator, file_name = location.rpartition("/")
        location = f"{parent}{separator}{{{file_name}}}"
    return reader.load(
        location, recursiveFileLookup=True, maxBytesPerTrigger=get_batch_bytes(spark)
    )


def _filter_from_date(
    df: DataFrame, start_date: date, date_col: Column, partition: str
) -> DataFrame:
    """Keep rows with ``date_col >= start_date``, pruning on ``partition`` if data is partitioned."""
    partition_filter = col(partition).isNull() | (col(partition) >= start_date)
    return df.filter(partition_filter & (date_col >= start_date))
