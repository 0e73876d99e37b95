"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

_SYLLABLES = "ka lo mi nu ra so ti ve wo zu po qui".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]
_FREQUENCIES = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

# Temporary column names used internally by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = (
    *"value key row block draw start label count stack identity stays group first".split(),
    *"stratum cutoffs has_weak copy weight _key _value _salt given_text".split(),
    "a.b",
    "back`tick",
)


def generate_text(seed: int, length: int = 120) -> str:
    """Generate ``length`` words from the synthetic vocabulary, twelve per line."""
    words = Random(seed).choices(VOCABULARY, _FREQUENCIES, k=length)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, length, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "\x00 nul\x00byte \x1c\x85 no\u00a0break \u2028 İstanbul ẞ ΣΑΣ \U0001f600 e\u0301 \ufeff",
    "same same same same same same\nsame same same same same same\r\n\n \n ",
    "x" * 50_000,
    generate_text(0, 70_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    n_chars = None if text is None else len(text)
    return (
        dict(zip(DOCUMENT_SCHEMA.names, (doc_id, text, "en", "web", n_chars)))
        | overrides
    )


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))


def make_documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents_df(
        spark, [make_document(*entry) for entry in enumerate(texts)]
    )


def make_labels_df(
    spark: SparkSession, column: str, labels: Iterable[tuple]
) -> DataFrame:
    rows = [{"doc_id": doc_id, column: label} for doc_id, label in labels]
    return spark.createDataFrame(pa.Table.from_pylist(rows, LABEL_SCHEMA))


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns``, each filled with its own name."""
    return df.select(
        "*",
        *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)],
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list[dict]:
    """Assert that ``CONFLICTING_COLUMNS`` are unchanged, then return the rows without them."""
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)
    return table.drop_columns(list(CONFLICTING_COLUMNS)).to_pylist()
