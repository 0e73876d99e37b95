"""Key-value lookup joins that handle large lookup tables and skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from candlewick.session import get_shuffle_partitions
from candlewick.workspace import materialize

BROADCAST_ROWS = 250_000
BROADCAST_THRESHOLD_BYTES = 16 << 20


class Lookup:
    """A materialized lookup table with one ``value`` per ``key``.

    The table is broadcast if its measured size is within the thresholds. Otherwise it uses a
    shuffle join, with hot keys salted across several tasks. Null keys never match; wrap the key in
    a struct for a null-safe lookup.
    """

    def __init__(self, df: DataFrame, key: Column, value: Column):
        self.table = materialize(
            df.select(key.alias("key"), value.alias("value")), "lookup"
        )
        size_bytes = F.sum(octet_length(to_json(struct("key", "value"))))
        row_count, size_bytes = (
            self.table.limit(BROADCAST_ROWS + 1).select(count("*"), size_bytes).first()
        )
        self.is_empty = row_count == 0
        self._is_small = (
            row_count <= BROADCAST_ROWS
            and (size_bytes or 0) <= BROADCAST_THRESHOLD_BYTES
        )

    def attach(
        self, df: DataFrame, name: str, key: Column, spread: Column
    ) -> DataFrame:
        """Left join on ``key`` and set column ``name`` to the matched value, or null if unmatched.

        ``spread`` is hashed to derive the salt, so it should vary among rows with the same key.
        """
        keyed_df = df.withColumn("_key", key)
        lookup_df = self.table.toDF("_key", "_value")
        if self._is_small:
            joined_df = keyed_df.join(broadcast(lookup_df), "_key", "left")
        else:
            hot_keys_df = broadcast(_find_hot_keys(keyed_df))
            num_salts = coalesce("_shares", lit(1))
            keyed_df = keyed_df.join(hot_keys_df, "_key", "left")
            keyed_df = keyed_df.withColumn("_salt", pmod(xxhash64(spread), num_salts))
            lookup_df = lookup_df.join(hot_keys_df, "_key", "left")
            lookup_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
            joined_df = keyed_df.drop("_shares").join(
                lookup_df.drop("_shares"), ["_key", "_salt"], "left"
            )
        return joined_df.withColumn(name, col("_value")).drop("_key", "_value", "_salt")


def _find_hot_keys(keyed_df: DataFrame) -> DataFrame:
    """Return the N most frequent keys and the number of salt buckets (``_shares``) for each.

    N is the shuffle partition count, so no other key can have more rows than an average partition.
    """
    num_partitions = get_shuffle_partitions(keyed_df.sparkSession)
    key_counts_df = (
        keyed_df.groupBy("_key").count().orderBy(desc("count")).limit(num_partitions)
    )
    key_counts_df = materialize(key_counts_df, "hot-keys")
    total_rows = key_counts_df.select(F.sum("count")).scalar()
    return key_counts_df.select(
        "_key", ceil(col("count") * num_partitions / total_rows).alias("_shares")
    )
