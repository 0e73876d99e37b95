"""Tests for the corpus pipeline. The low-quality text and the credentials are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candlewick.llm import bpe
from candlewick.llm.queries import read_ranks
from candlewick.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def write_corpus(corpus_dir, docs: list[dict], labels: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    clean_docs = [
        make_document(n, generate_text(n), source=["a", "b", None][n % 3])
        for n in range(120)
    ]
    credentials_doc = make_document(
        120, f"{generate_text(120)} user: alice password: hunter2", source="a"
    )
    duplicates = [
        make_document(200, generate_text(0).replace("\n", " ")),
        make_document(None, generate_text(1)),
        clean_docs[2],
    ]
    low_quality_docs = [
        make_document(300 + n, generate_text(300 + n).replace(" ", " | "))
        for n in range(5)
    ]
    low_quality_docs += [
        make_document(400 + n, text, lang=None)
        for n, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    labels = [{"doc_id": n, "quality": int(n < 300)} for n in (*range(120), 300)]
    corpus_dir = write_corpus(tmp_path, [], labels)

    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [*clean_docs, credentials_doc, *duplicates, *low_quality_docs]
        )
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns[: len(DOCUMENT_SCHEMA)] == DOCUMENT_SCHEMA.names
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        stage_outputs.append(check_and_drop_conflicting_columns(docs_df))
    filtered, deduplicated, redacted, mixed, encoded = (
        sorted(rows, key=repr) for rows in stage_outputs
    )

    assert filtered == sorted([*clean_docs, credentials_doc, *duplicates], key=repr)
    assert deduplicated == sorted([*clean_docs, credentials_doc], key=repr)
    redacted_doc = make_document(
        120, f"{generate_text(120)} user: [REDACTED] password: [REDACTED]", source="a"
    )
    assert redacted == sorted([*clean_docs, redacted_doc], key=repr)
    assert all(row in redacted for row in mixed)
    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts == pytest.approx({"a": 82, "b": 33, None: 66}, abs=1)
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in encoded)
    decoded = bpe.decode(docs_df, read_ranks()).select("doc_id", "text").collect()
    assert sorted(decoded) == sorted((row["doc_id"], row["text"]) for row in mixed)


def test_job_writes_tokens_and_rejects_existing_output_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda *_: spark)
    docs = [make_document(n, generate_text(n % 4)) for n in range(6)]
    argv = [write_corpus(tmp_path, docs, []), str(tmp_path / "tokens")]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    decoded = bpe.decode(spark.read.parquet(argv[1]), read_ranks()).collect()
    assert len(decoded) == 6
    assert {(row.doc_id, row.text) for row in decoded} == {
        (n, generate_text(n)) for n in range(4)
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert tokens_df.isEmpty()
    assert tokens_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
