import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from forecourt.llm.line_dedup import remove_repeated_lines, within_edit_distance
from tests.llm.corpora import (
    sort_rows,
    create_corpus,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force(docs, max_edits, min_words):
    def is_duplicate(left, right):
        long_enough = min(len(left), len(right)) >= min_words
        return left == right or (
            long_enough and edit_distance(left, right) <= max_edits
        )

    seen_lines, results = [], []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), []
        for index, words in enumerate(line.encode().split() for line in lines):
            if words and any(
                is_duplicate(words, seen_line) for seen_line in seen_lines
            ):
                removed_indices.append(index)
            seen_lines.append(words)
        remaining = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (doc_id, remaining, len(lines), len(removed_indices), removed_indices)
        )
    return sort_rows(results)


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 1), (1, 4), (2, 7)])
def test_matches_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)

    def generate_line():
        return " ".join(rng.choices("abc", k=rng.randrange(min_words + 5)))

    docs = [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(60)
    ]
    actual = remove_repeated_lines(
        create_corpus(spark, docs), max_edits, min_words
    ).collect()
    assert sort_rows(actual) == brute_force(docs, max_edits, min_words)


def test_handles_all_edit_types_and_edge_cases(spark):
    footer = "posted on the third of may by our own staff"
    lines = [
        footer.replace("third", "ninth"),
        footer.replace("own ", ""),
        f"{footer} writer",
        footer.replace(" ", " \t"),
        footer.replace("third of", "of third"),
        "",
        "read more",
        "read less",
    ]
    long_near_duplicate = (3, generate_text(5, 60_000) + " more")
    docs = [
        (1, f"{footer}\n\nread more"),
        (2, "\n".join(lines)),
        long_near_duplicate,
    ] * 2 + make_edge_case_docs()
    result = remove_repeated_lines(create_corpus(spark, docs))
    changed_texts = {2: "\n".join([lines[4], "", "read less"]), 3: ""}
    expected = [
        (doc_id, changed_texts.get(doc_id, text or "")) for doc_id, text in docs
    ]
    assert sort_rows(result.select("doc_id", "text").collect()) == sort_rows(expected)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_keeps_only_first_of_many_templated_lines(spark, no_broadcast, many_partitions):
    docs = [
        (n, f"this page was viewed {n} times in the last week") for n in range(3000)
    ]
    unchanged_df = remove_repeated_lines(create_corpus(spark, docs)).filter(
        "n_removed = 0"
    )
    assert [row.doc_id for row in unchanged_df.collect()] == [0]


def test_empty_corpus(spark):
    assert remove_repeated_lines(create_corpus(spark, [])).collect() == []


def test_within_edit_distance_matches_reference(spark):
    lines = [list(words) for size in range(5) for words in product("ab", repeat=size)]
    pairs = spark.createDataFrame(
        list(product(lines, lines)), "x array<string>, y array<string>"
    )
    predicates = [
        within_edit_distance(F.col("x"), F.col("y"), max_edits)
        for max_edits in range(3)
    ]
    for x, y, *actual in pairs.select("x", "y", *predicates).collect():
        assert actual == [edit_distance(x, y) <= max_edits for max_edits in range(3)]
