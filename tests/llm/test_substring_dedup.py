import hashlib
import random

import pytest

from forecourt.llm import plans
from forecourt.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    sort_rows,
    create_corpus,
    make_edge_case_docs,
    generate_text,
)


def brute_force(docs, k):
    """Deduplicate k-word windows; return (ID, word count, removed count, retained words) per document."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        words, removed_indices = text.encode().split(), set()
        for start in range(len(words) - k + 1):
            window = b" ".join(words[start : start + k])
            if window in seen:
                removed_indices.update(range(start, start + k))
            seen.add(window)
        retained_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results.append((doc_id, len(words), len(removed_indices), retained_words))
    return results


@pytest.mark.parametrize(
    ("k", "m", "vocabulary"), [(1, 8, 400), (9, 3, 2), (20, 8, 5000)]
)
def test_deduplication_matches_brute_force(spark, k, m, vocabulary):
    rng = random.Random(k)
    sources = [generate_text(seed, 60, vocabulary).split() for seed in range(6)]
    sources += [["loop"] * 60, ["tick", "tock"] * 30]

    def sample_excerpt():
        start = rng.randrange(30)
        return " ".join(rng.choice(sources)[start : start + rng.randrange(45)])

    docs = [
        (n, " ".join(sample_excerpt() for _ in range(rng.randrange(4))))
        for n in range(80)
    ]
    rows = remove_repeated_passages(create_corpus(spark, docs), k, m).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force(docs, k))


def test_reports_spans_and_preserves_whitespace_and_edge_case_docs(spark):
    passage = generate_text(11, 20)
    short_passage = generate_text(12, 19)
    docs = [
        (1, f"{passage} and {short_passage}"),
        (2, f"  Before\tit\n{passage.replace(' ', '  ')}\nafter {short_passage} "),
        (3, passage.upper()),
        (4, "new " + generate_text(5, 60_000)),
        *make_edge_case_docs(),
    ]
    expected_changes = {
        2: (f"  Before\tit\nafter {short_passage} ", [(2, 22)]),
        4: ("new ", [(1, 60_001)]),
    }
    rows = remove_repeated_passages(create_corpus(spark, docs)).collect()
    assert sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.spans))) for row in rows
    ) == sort_rows(
        (doc_id, *expected_changes.get(doc_id, (text or "", [])))
        for doc_id, text in docs
    )


def test_keeps_only_first_occurrence_of_passage_shared_by_all_docs(
    spark, no_broadcast, many_partitions
):
    docs = [(n, f"head{n} {generate_text(0, 55)} tail{n}") for n in range(2000)]
    removed_counts_df = remove_repeated_passages(create_corpus(spark, docs)).select(
        "doc_id", "n_removed"
    )
    assert dict(removed_counts_df.collect()) == {n: 55 if n else 0 for n in range(2000)}


def test_empty_corpus(spark):
    assert remove_repeated_passages(create_corpus(spark, [])).collect() == []


def test_sample_corpus(spark, sample_dir, sample_docs):
    expected = [
        (*id_and_counts, hashlib.sha256(b" ".join(retained_words)).hexdigest())
        for *id_and_counts, retained_words in brute_force(sample_docs, 20)
    ]
    assert sort_rows(
        plans.deduplicated_passages(spark, sample_dir).collect()
    ) == sort_rows(expected)
