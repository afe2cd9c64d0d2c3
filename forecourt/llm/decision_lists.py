"""Ordered threshold rules, learned by sequential covering and applied as one CASE expression.

Each rule is grown on two thirds of the examples, then pruned and validated on the remaining third.
The examples it covers are then removed (Cohen, "Fast Effective Rule Induction", 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """The predicate `statistic > value` if `above`, otherwise `statistic <= value`."""

    statistic: str
    above: bool
    value: float

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        """Evaluate the predicate on Spark columns or NumPy arrays."""
        feature = features[self.statistic]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        """Evaluate the rule on Spark columns or NumPy arrays."""
        return reduce(
            and_, [threshold.holds(features) for threshold in self.thresholds]
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Return the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_covered: int = 3,
) -> list[Rule]:
    """Learn rules that predict the positive `labels`. Examples must be in random order.

    Training stops when the next rule would cover fewer than `min_covered` positive examples, or
    have precision below `min_precision`, either overall or on the holdout set.
    """
    holdout = np.zeros(len(labels), bool)
    for class_mask in (labels, ~labels):
        holdout[np.flatnonzero(class_mask)[2::3]] = True
    rules, uncovered = [], np.ones(len(labels), bool)
    while thresholds := _grow_rule(examples, labels, uncovered & ~holdout):
        rule = _prune_rule(thresholds, examples, labels, uncovered & holdout)
        covered = rule.holds(examples) & uncovered
        eval_masks = (covered, covered & holdout)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum() for mask in eval_masks
        )
        if not meets_precision or labels[covered].sum() < min_covered:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain threshold until only positive examples remain."""
    thresholds = []
    while labels[mask].any() and not labels[mask].all():
        candidates = [
            _best_threshold(name, above, values[mask], labels[mask])
            for name, values in examples.items()
            for above in (True, False)
        ]
        (gain, _), threshold = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        thresholds.append(threshold)
        mask = mask & threshold.holds(examples)
    return thresholds


def _best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Threshold]:
    """Return `((gain, margin), threshold)` for the highest FOIL gain; the margin is a tiebreaker."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(labels[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gaps = np.abs(np.diff(values))
    gains = np.where(gaps > 0, true_positives * np.log2(precision / labels.mean()), 0)
    best = gains.argmax()
    score = gains[best], gaps[best] / (np.ptp(values) or 1)
    return score, Threshold(name, above, float(values[best : best + 2].mean()))


def _prune_rule(
    thresholds: list[Threshold],
    examples: Examples,
    labels: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the highest accuracy on the examples in `mask`."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[rule.holds(examples) & mask]
        return covered_labels.sum() - (~covered_labels).sum()

    return max(
        (Rule(tuple(thresholds[: n + 1])) for n in range(len(thresholds))),
        key=score_rule,
    )
