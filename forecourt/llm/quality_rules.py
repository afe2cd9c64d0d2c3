"""Filter out low-quality documents using interpretable rules learned from labelled examples.

Statistics and rule checks use built-in Spark expressions in a single scan, with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import let
from forecourt.llm.decision_lists import Rule, first_match, learn_rules
from forecourt.llm.text_statistics import COUNT_FIELDS, RATIOS, text_counts, text_ratios

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that reject low-quality documents, marked by `quality` 0 in `labels`.

    Samples up to `max_examples` labelled documents by id hash and collects only their statistics.
    Label rows with a null are ignored, and the lowest quality is used when an id has several
    labels. Returns no rules if no low-quality example passes the base rules.
    """
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min(F.col("quality").cast("int")) == 0).alias("poor"))
        .orderBy(hash_order)
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    ratios = [ratio.alias(name) for name, ratio in text_ratios(F.col("counts")).items()]
    rows = (
        labelled_df.select("doc_id", "poor", _counts_as_generator())
        .filter(~_fails_base_rules(F.col("counts")))
        .select("doc_id", "poor", *ratios)
        .orderBy(*hash_order, *RATIOS)
        .take(max_examples)
    )
    features = {name: np.array([row[name] for row in rows]) for name in RATIOS}
    return learn_rules(
        features, np.array([row["poor"] for row in rows], bool), min_precision
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate each text independently and return one quality result per input row.

    Returns `doc_id`, the `COUNT_FIELDS` of `text_counts`, `base_failed` (fewer than `MIN_WORDS`
    words, including null text, or over `MAX_REPEAT_PERCENT` percent repeated words), `kept`, and
    `rule`, the description of the first rule that rejects the document.
    """
    counts = F.col("counts")
    return docs.select("doc_id", _counts_as_generator()).select(
        "doc_id",
        *[counts[name].alias(name) for name in COUNT_FIELDS],
        _fails_base_rules(counts).alias("base_failed"),
        _passes_quality_rules(counts, rules).alias("kept"),
        first_match(rules, text_ratios(counts)).alias("rule"),
    )


def drop_low_quality_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the input rows that `evaluate_quality` would mark as `kept`, unchanged."""
    return docs.filter(
        let(text_counts(), lambda counts: _passes_quality_rules(counts, rules))
    )


def _counts_as_generator() -> Column:
    """Wrap `counts` in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(text_counts())).alias("counts")


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _passes_quality_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    return ~_fails_base_rules(counts) & first_match(rules, text_ratios(counts)).isNull()
