"""The tick topic, backed by Kafka or by a directory of Parquet files that emulates it.

Both read and write ``schemas.MESSAGE_SCHEMA`` rows. Kafka requires the ``spark-sql-kafka`` package.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import MESSAGE_SCHEMA, MESSAGE_POSITION_COLUMNS
from candlewick.sources.readers import stream_files

DEFAULT_PARTITIONS = 12

# Maps Spark's Kafka connector columns to their names in the data lake.
_KAFKA_COLUMN_MAPPING = {
    "partition": "topic_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "broker_time",
}


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic. Messages are ordered by offset within each partition."""

    location: str
    partitions: int = DEFAULT_PARTITIONS

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and newly arriving messages."""
        return stream_files(spark, self.location, MESSAGE_SCHEMA)

    def in_sending_order(self, df: DataFrame) -> DataFrame:
        """Give each file a contiguous offset range, which spreads a hot partition across files."""
        return df.repartitionByRange(*MESSAGE_POSITION_COLUMNS).sortWithinPartitions(
            *MESSAGE_POSITION_COLUMNS
        )

    def send(self, messages_df: DataFrame) -> None:
        """Append messages to the topic."""
        messages_df.select(MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.location
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``servers`` is a comma-separated list of ``host:port`` bootstrap servers."""

    servers: str
    name: str
    partitions: int = DEFAULT_PARTITIONS
    messages_per_batch: int = 10_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest retained offset."""
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        records_df = reader.load(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.messages_per_batch,
            # Split hot partitions into several offset ranges.
            minPartitions=spark.sparkContext.defaultParallelism,
        )
        return from_kafka_records(records_df)

    def in_sending_order(self, df: DataFrame) -> DataFrame:
        """Route each symbol to a single producer, since brokers assign offsets in arrival order."""
        return df.repartition("symbol").sortWithinPartitions("msg_offset")

    def send(self, messages_df: DataFrame) -> None:
        """Produce messages to the topic. Task retries send duplicates, which Silver removes."""
        writer = to_kafka_records(messages_df).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save(topic=self.name)


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, partitions: int = DEFAULT_PARTITIONS) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name``, otherwise a ``FolderTopic``."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), partitions)
    return FolderTopic(address, partitions)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records_df.withColumnsRenamed(_KAFKA_COLUMN_MAPPING).select(
        MESSAGE_SCHEMA.names
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. The broker assigns the offset and timestamp."""
    lake_to_kafka = {
        lake_name: kafka_name for kafka_name, lake_name in _KAFKA_COLUMN_MAPPING.items()
    }
    return messages_df.withColumnsRenamed(lake_to_kafka).select(
        "partition", "key", "value"
    )
