import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm import plans
from forecourt.llm.decision_lists import Rule, Threshold, learn_rules
from forecourt.llm.quality_rules import (
    drop_low_quality_documents,
    fit_quality_rules,
    evaluate_quality,
)
from tests.llm.corpora import (
    sort_rows,
    create_corpus,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
)

SYMBOL_RULE = Rule((Threshold("symbols_per_word", True, 0.5),))
UPPERCASE_RULE = Rule(
    (Threshold("upper_case_share", True, 0.1), Threshold("digit_share", False, 0.9))
)
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(doc_id, text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "c#\t", "\n", " \n", "\r\n", "<é> "]
    docs = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    docs += [*make_edge_case_docs(), (999, "again " * 100_000)]
    quality_df = evaluate_quality(create_corpus(spark, docs), [])
    assert sort_rows(row[:7] for row in quality_df.collect()) == sort_rows(
        brute_force(*doc) for doc in docs
    )
    assert "Python" not in get_physical_plan(
        quality_df
    ) and "Arrow" not in get_physical_plan(quality_df)


def test_applies_base_filter_and_first_matching_rule(spark):
    half_repeated_text = (
        f"{generate_text(1, 15)} x {generate_text(1, 15)} {generate_text(2, 29)}"
    )
    docs = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 49)),
        (3, half_repeated_text),
        (4, half_repeated_text.rpartition(" ")[0]),
        (5, generate_text(1, 50).upper()),
        (6, generate_text(1, 50).upper().replace(" ", "# ")),
    ]
    df = create_corpus(spark, docs)
    quality_df = evaluate_quality(df, [SYMBOL_RULE, UPPERCASE_RULE]).select(
        "doc_id", "kept", "rule"
    )
    assert sort_rows(quality_df.collect()) == [
        (1, True, None),
        (2, False, None),
        (3, True, None),
        (4, False, None),
        (5, False, "upper_case_share > 0.1 AND digit_share <= 0.9"),
        (6, False, "symbols_per_word > 0.5"),
    ]
    filtered_df = drop_low_quality_documents(df, [SYMBOL_RULE, UPPERCASE_RULE])
    assert sort_rows(filtered_df.collect()) == sort_rows(
        df.filter("doc_id IN (1, 3)").collect()
    )


@pytest.mark.parametrize("noise", [0, 0.03])
def test_sequential_covering_recovers_ground_truth_rules(noise):
    rng = np.random.default_rng(5)

    def generate_dataset():
        features = {name: rng.random(4000) for name in "abcd"}
        return features, (features["a"] > 0.85) | (
            (features["b"] > 0.6) & (features["c"] <= 0.3)
        )

    train_features, train_labels = generate_dataset()
    rules = learn_rules(train_features, train_labels ^ (rng.random(4000) < noise))
    test_features, test_labels = generate_dataset()
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
        )
        > 0.98
    )
    assert sum(len(rule.thresholds) for rule in rules) <= 8


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(6)
    features = {name: rng.random(3000) for name in "ab"}
    assert learn_rules(features, rng.random(3000) < 0.2) == []


def test_handles_edge_case_labels_and_empty_tables(spark):
    docs = [
        (n, generate_text(n, 60).upper() if n % 2 else generate_text(n, 60))
        for n in range(30)
    ]
    df = create_corpus(spark, [*docs, *make_edge_case_docs()])
    labels = [(n, 1 - n % 2) for n in range(30)] + [
        (None, 0),
        (2, None),
        (3, 1),
        (900, 0),
        (77, 0),
    ]
    (rule,) = fit_quality_rules(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert str(rule).startswith("upper_case_share >")
    assert fit_quality_rules(df, spark.createDataFrame([], LABELS_SCHEMA)) == []
    assert (
        fit_quality_rules(
            create_corpus(spark, []), spark.createDataFrame(labels, LABELS_SCHEMA)
        )
        == []
    )
    assert evaluate_quality(create_corpus(spark, []), [rule]).collect() == []


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        plans.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    predictions_df = evaluate_quality(docs, rules).join(labels, "doc_id")
    rows = predictions_df.filter("doc_id % 2 = 1 AND NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.98
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.1


def test_sample_corpus(spark, sample_dir, sample_docs):
    rows = plans.quality_verdicts(spark, sample_dir).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        brute_force(*doc) for doc in sample_docs
    )
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in rows)
