import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from candlewick.llm import simhash
from candlewick.operators import lookups
from candlewick.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    split_words,
)


def plain_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((int(left) ^ int(right)) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_clusters(texts) -> list[tuple[int, int]]:
    """Return each text's fingerprint and the lowest index in its connected component.

    Two texts share an edge if their fingerprints are within Hamming distance 2.
    """
    fingerprints = list(map(plain_fingerprint, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return list(
        zip(
            fingerprints,
            map(reference_connected_components(doc_ids, edges).get, doc_ids),
        )
    )


def generate_similar_fingerprints(count: int, bit_positions: range) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few of ``bit_positions`` in earlier ones."""
    rng = Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(set(fingerprints)) < count:
        flipped_bits = rng.sample(bit_positions, rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.array(list(set(fingerprints)), np.uint64).view(np.int64)


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts that each differ from the previous one by a single word."""
    words = generate_text(seed, 400).split()
    texts = []
    for i in Random(seed).sample(range(len(words)), count):
        words[i] = "edited"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    fingerprints = generate_similar_fingerprints(300, range(64))
    fingerprints[5] = fingerprints[4]
    bucket_sizes = np.array([1, 2, 61, 64, 1, 171])
    bucket_ends = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
    pairs = [(i, j) for i in range(300) for j in range(i + 1, bucket_ends[i])]
    expected = [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    assert expected
    assert (
        sorted(zip(*simhash.find_close_pairs(fingerprints, bucket_ends, radius)))
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_similar_fingerprints(500, range(44, 64)).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        edges = simhash.build_spanning_edges(
            fingerprints_df, radius=2, max_bucket=16
        ).collect()
    brute_force_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert all(hamming_distance(*edge) <= 2 for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, brute_force_edges)


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_near_duplicates_are_grouped_transitively(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    texts = [*EDGE_CASE_TEXTS, "two\twords", *[generate_text(3)] * 40]
    texts += generate_near_duplicates(1, 40) + generate_near_duplicates(2, 40)
    Random(0).shuffle(texts)
    docs_df = add_conflicting_columns(
        make_documents_from_texts(spark, texts), "fingerprint", "component_id"
    )
    rows = sorted(
        check_and_drop_conflicting_columns(simhash.group_near_duplicates(docs_df)),
        key=lambda row: row["doc_id"],
    )
    expected = reference_clusters(texts)
    assert [
        (row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    ] == expected
    assert any(
        hamming_distance(fingerprint, expected[component_id][0]) > 2
        for fingerprint, component_id in expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    unique_docs = [
        make_document(1, generate_text(1)),
        make_document(1, generate_text(2)),
        make_document(2, None),
    ]
    unique_docs += [
        make_document(None, generate_text(3)),
        make_document(None, generate_text(4)),
        make_document(9, EDGE_CASE_TEXTS[-1]),
    ]
    duplicates = [
        make_document(None, generate_text(1)),
        make_document(5, generate_text(2).upper()),
        make_document(3, ""),
        *unique_docs[:4],
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, duplicates + unique_docs), "fingerprint"
    )
    actual = check_and_drop_conflicting_columns(simhash.drop_near_duplicates(docs_df))
    expected = [row | {"fingerprint": "fingerprint"} for row in unique_docs]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_empty_output(spark):
    assert simhash.drop_near_duplicates(make_documents_from_texts(spark, [])).isEmpty()
