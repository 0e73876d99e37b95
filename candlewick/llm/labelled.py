"""Prepare labelled documents for model training and calibration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from candlewick.llm.frames import named, text_bytes


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping non-binary labels and ids with conflicts."""
    parsed_df = labels.select("doc_id", named(label_col).try_cast("int").alias("label"))
    return (
        parsed_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter(col("label") == col("greatest"))
        .drop("greatest")
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as UTF-8 ``text``, ``label`` and ``draw``.

    ``draw`` is a hash of the id and the lowest values are selected, so the sample is deterministic.
    Documents that share an id are deduplicated by keeping the lexicographically smallest text.
    """
    hashed_df = get_consistent_labels(labels, label_col).withColumn(
        "draw", xxhash64("doc_id")
    )
    sampled_df = broadcast(hashed_df.orderBy("draw", "doc_id").limit(max_rows))
    return (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(sampled_df, "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
