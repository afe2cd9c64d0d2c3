import hashlib
from collections import defaultdict

import pytest

from forecourt.llm import exact_dedup, plans
from forecourt.llm.exact_dedup import (
    MAX_FILTER_BYTES,
    drop_exact_duplicates,
    find_exact_copies,
)
from tests.llm.corpora import sort_rows, create_corpus, id_order, make_edge_case_docs

CASES = [
    (1, "A Text"),
    (5, "a text"),
    (3, "A TEXT"),
    (4, "a text "),
    (6, "É"),
    (7, "é"),
]


def brute_force(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    sorted_groups = {
        digest: sorted(ids, key=id_order) for digest, ids in groups.items()
    }
    return sort_rows(
        (doc_id, ids[-1], len(ids), rank == len(ids), digest)
        for digest, ids in sorted_groups.items()
        for rank, doc_id in enumerate(ids, 1)
    )


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 1])
def test_result_is_independent_of_prefilter_size(spark, filter_bytes):
    docs = [
        *CASES,
        *make_edge_case_docs(),
        *[(1000 + n, f"text {n % 1500}") for n in range(2000)],
    ]
    actual = find_exact_copies(create_corpus(spark, docs), filter_bytes).collect()
    assert sort_rows((*row[:4], row.digest.hex()) for row in actual) == brute_force(
        docs
    )


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    df = create_corpus(
        spark,
        [*CASES, *make_edge_case_docs(), *[(1000 + n, "hot") for n in range(3000)]],
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.schema == df.schema
    expected_ids = [None, -7, 4, 5, 6, 7, 901, 902, 903, 904, 905, 906, 906, 3999]
    actual = deduplicated_df.collect()
    assert sorted((row.doc_id for row in actual), key=id_order) == expected_ids
    assert set(actual) <= set(df.collect())


def test_prefilter_has_low_false_positive_rate(spark):
    docs = spark.range(50_000).selectExpr("id AS doc_id", "string(id % 45000) AS text")
    digests, may_be_duplicate = exact_dedup._build_duplicate_prefilter(
        docs, MAX_FILTER_BYTES
    )
    assert 10_000 <= may_be_duplicate(digests.toArrow()["digest"]).sum() < 10_500


def test_empty_corpus(spark):
    assert find_exact_copies(create_corpus(spark, [])).collect() == []
    assert drop_exact_duplicates(create_corpus(spark, [])).collect() == []


def test_sample_corpus(spark, sample_dir, sample_docs):
    assert sort_rows(plans.exact_copies(spark, sample_dir).collect()) == brute_force(
        sample_docs
    )
