"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table.

``data_dir`` contains the Parquet datasets ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    stack,
    transform,
)

from candlewick.llm import (
    bpe,
    credentials,
    licenses,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    top_k,
    toxicity,
    url_rules,
)
from candlewick.llm.expressions import word_count
from candlewick.llm.license_templates import FAMILY_NAMES, TEMPLATES
from candlewick.sources.filesystem import StoragePath
from candlewick.sources.readers import get_dataset_path
from candlewick.workspace import materialize

QUERY_EVERY, NEIGHBOURS, VECTOR_SCALE = 50, 5, 256
FOLDS, HELD_OUT_FOLD = 4, 2
TOXIC_FROM, GOOD_FROM = 0.3, 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from ``data_dir``."""
    return spark.read.parquet(get_dataset_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and ``extra_cols``, repartitioning small inputs across all cores."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
    cores = spark.sparkContext.defaultParallelism
    size_bytes = StoragePath(spark, get_dataset_path(data_dir, "documents")).size()
    return docs if size_bytes >= cores * _MIN_SPLIT_BYTES else docs.repartition(cores)


def read_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    quantized = top_k.quantize(col("embedding"), VECTOR_SCALE).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    # Dense embeddings differ in every component, so only the smallest blocks have tight bounds.
    return top_k.search(query_vectors, vectors, NEIGHBOURS, rows_per_block=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(toxicity.score(docs, model), TOXIC_FROM)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir, "source")
    doc_sizes = materialize(
        docs.withColumn("size", word_count(col("text"))).drop("text"), "sized"
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    plan = mixing.plan_copies(
        doc_sizes, weights, share=MIX_SHARE, max_repeats=MAX_REPEATS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    docs = read_documents(spark, data_dir)
    model = quality_model.train(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(quality_model.score(docs, model), GOOD_FROM)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    counts_df = quality_rules.add_text_counts(
        read_documents(spark, data_dir, "lang")
    ).drop("text")
    evaluated = quality_rules.evaluate_quality(
        counts_df, read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reasons = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", reasons)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(read_documents(spark, data_dir), read_ranks()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    literals = [lit(value) for rule in URL_RULES for value in rule]
    rule_rows = stack(lit(len(URL_RULES)), *literals).alias("host", "path", "verdict")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(
        pages, spark.range(1, numPartitions=1).select(rule_rows)
    ).drop("url")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets in each document, with counts and a digest of the standalone kinds."""
    secrets = col("secrets")
    strong_kinds = credentials.STRONG_KINDS

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    candidates = credentials.find_candidates(read_documents(spark, data_dir)).drop(
        "text"
    )
    return credentials.link_candidates(
        materialize(candidates, "parts"), whole_assignments=True
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family mention positions, licences and best match score."""
    matches = col("matches")
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    mentions = F.filter(matches, lambda match: match["template"].isin(family_indices))

    def format_labels(license_matches: Column) -> Column:
        return array_join(sort_array(array_distinct(license_matches["label"])), ",")

    return licenses.scan(read_documents(spark, data_dir), TEMPLATES).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
