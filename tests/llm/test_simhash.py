import random

import numpy as np
import pytest
import xxhash

from forecourt.llm import plans
from forecourt.llm.simhash import drop_near_duplicates, find_near_copies, hamming_edges
from tests.llm.corpora import (
    sort_rows,
    create_corpus,
    id_order,
    make_edge_case_docs,
    generate_text,
)


def fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(docs):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_components(fingerprints, find_close_pairs(fingerprints, 2))
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in doc_fingerprints if other in components[value]),
                key=id_order,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def make_near_duplicates():
    words = generate_text(9, 400).split()
    return [(n, " ".join([*words[:n], "EDIT", *words[n + 1 :]])) for n in range(300)]


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_limit"),
    [(2, 2, 32), (2, 2, 1), (3, 3, 4), (1, 4, 1000)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, distance, segments, bucket_limit
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        bits = rng.choice([range(64), range(32), range(40, 64)])
        for _ in range(50):
            value ^= sum(
                1 << bit for bit in rng.sample(bits, rng.randint(1, distance + 1))
            )
            fingerprints.add(value - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = hamming_edges(fingerprints_df, distance, segments, bucket_limit).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_and_edge_cases_match_brute_force(spark):
    docs = [
        *make_near_duplicates(),
        *make_edge_case_docs(),
        (950, "ONE"),
        (951, "two words"),
    ]
    actual = find_near_copies(create_corpus(spark, docs)).collect()
    assert sort_rows(
        (i, value % 2**64, cluster_id) for i, value, cluster_id in actual
    ) == sort_rows(brute_force(docs))


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    corpus_df = create_corpus(
        spark,
        [
            *make_edge_case_docs(),
            (950, "ONE"),
            (951, generate_text(5, 60_000) + " more"),
        ],
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.schema == corpus_df.schema
    actual = deduplicated_df.collect()
    expected_ids = [None, None, -7, 903, 904, 905, 906, 906]
    assert sorted((row.doc_id for row in actual), key=id_order) == expected_ids
    assert set(actual) <= set(corpus_df.collect())


def test_empty_corpus(spark):
    assert find_near_copies(create_corpus(spark, [])).collect() == []


def test_sample_corpus(spark, sample_dir, sample_docs):
    expected = [
        (i, f"{value:016x}", cluster_id)
        for i, value, cluster_id in brute_force(sample_docs)
    ]
    assert sort_rows(plans.near_copies(spark, sample_dir).collect()) == sort_rows(
        expected
    )
