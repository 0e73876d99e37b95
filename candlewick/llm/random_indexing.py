"""Random indexing word vectors, and pooling into one vector per text.

Each word has a fixed sparse random index vector. Its word vector is the sum of its neighbours'
index vectors across the corpus, so words in similar contexts get similar vectors. Words are hashed
into a fixed number of slots, which bounds the table size regardless of vocabulary size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from candlewick.llm.frames import slice_batches, text_bytes, values

HASH_SLOTS = 1 << 15
DIMENSIONS = 64
NONZEROS = 4
POOLED_SIZE = DIMENSIONS + 4

_STRIPES = 256
_WORDS_PER_CHUNK = 1 << 15


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word to a slot. Case and attached punctuation are preserved as quality signals."""
    hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    return (hashes % HASH_SLOTS).astype(np.intp)


def build_index_entries() -> list[tuple[np.ndarray, int]]:
    """Return a (dimension per slot, sign) pair for each nonzero entry of the index vectors."""
    permutations = (
        np.random.default_rng(0)
        .random((HASH_SLOTS, DIMENSIONS), np.float32)
        .argsort(axis=1)
    )
    return [
        (permutations[:, entry].astype(np.int16), (-1) ** entry)
        for entry in range(NONZEROS)
    ]


def compute_context_sums(docs: DataFrame) -> np.ndarray:
    """Sum the index vectors of adjacent words for each slot, over every document's full ``text``.

    Each task builds a partial table. These are merged by stripe, using integers so sums are exact.
    """
    broadcast_entries = docs.sparkSession.sparkContext.broadcast(build_index_entries())

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(HASH_SLOTS * DIMENSIONS, np.int64)
        for batch in slice_batches(batches):
            doc_slots = [hash_words(text) for text in values(batch, "text")]
            left = np.concatenate([slots[:-1] for slots in doc_slots])
            right = np.concatenate([slots[1:] for slots in doc_slots])
            for row_offsets, neighbours in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                for dimensions, sign in broadcast_entries.value:
                    np.add.at(sums, row_offsets + dimensions[neighbours], sign)
        stripes = sums.reshape(_STRIPES, -1)
        if len(nonzero_ids := np.flatnonzero(stripes.any(axis=1))):
            yield pa.record_batch(
                {
                    "stripe": nonzero_ids,
                    "sums": [stripes[n].tobytes() for n in nonzero_ids],
                }
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in slice_batches(batches):
            for stripe, sums in zip(batch["stripe"].to_pylist(), values(batch, "sums")):
                totals[stripe] = totals.get(stripe, 0) + np.frombuffer(sums, np.int64)
        for stripe, sums in totals.items():
            yield pa.record_batch({"stripe": [stripe], "sums": [sums.tobytes()]})

    schema = "stripe long, sums binary"
    partial_sums = docs.select(text_bytes().alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    table = np.zeros((_STRIPES, HASH_SLOTS * DIMENSIONS // _STRIPES), np.int64)
    for stripe, sums in (
        partial_sums.repartition("stripe")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        table[stripe] = np.frombuffer(sums, np.int64)
    return table.reshape(HASH_SLOTS, DIMENSIONS)


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return L2-normalized context sums, with the common direction from frequent words removed."""
    sums = compute_context_sums(docs).astype(np.float64)
    common_direction = _l2_normalize(sums.sum(axis=0))
    return _l2_normalize(
        sums - np.outer(sums @ common_direction, common_direction)
    ).astype(np.float32)


def pool(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Return the mean word vector, followed by four summary features that mean pooling misses.

    The features are the norm of the mean, the similarity of adjacent words, the fraction of
    distinct slots and the log of the word count. A text without words returns zeros.
    """
    slots = hash_words(text)
    total, similarity = np.zeros(DIMENSIONS), 0.0
    for start in range(0, len(slots), _WORDS_PER_CHUNK):
        rows = vectors.take(slots[start : start + _WORDS_PER_CHUNK + 1], axis=0)
        total += rows[:_WORDS_PER_CHUNK].sum(axis=0)
        similarity += float(np.vdot(rows[:-1], rows[1:]))
    count = max(len(slots), 1)
    num_distinct = np.count_nonzero(np.diff(np.sort(slots), prepend=-1))
    features = np.array([np.linalg.norm(total), similarity, num_distinct]) / count
    return np.concatenate(
        [total / count, features, [math.log(count)]], dtype=np.float32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
