"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the dataset directory.
All stages except the last preserve their input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from candlewick.llm import bpe, credentials, mixing, quality_rules, simhash
from candlewick.llm.queries import (
    MAX_REPEATS,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    read_ranks,
    read_table,
)
from candlewick.session import build_session
from candlewick.sources.filesystem import StoragePath
from candlewick.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, which are calibrated per language."""
    return quality_rules.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document's text and recompute ``n_chars``."""
    return credentials.redact(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, share=MIX_SHARE, max_repeats=MAX_REPEATS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and token count. Fail if the ids do not round-trip."""
    encoded_df = bpe.encode(docs, read_ranks(), verify=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    return materialize(_run_final_stage(spark, sf_dir), "tokens")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job, writing the last stage directly to a new output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if StoragePath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    _run_final_stage(spark, args.data).write.parquet(args.output)


def _run_final_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()
