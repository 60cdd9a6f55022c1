"""Interpretable quality rules: two fixed heuristics and a decision list learned from labels.

The list is learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994;
Cohen, 1995): grow a conjunction on two thirds of the examples, prune it on the other third, remove
the covered examples, and repeat while rule precision exceeds 50%.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from netweft.llm.labelled import (
    MAX_TRAINING_ROWS,
    sample_labelled_documents,
    collect_training_arrays,
)
from netweft.llm.text_statistics import quality_signals, with_text_counts
from netweft.llm.words import select_texts

_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20
_MIN_RULE_COVERAGE = 2


@dataclass(frozen=True)
class Condition:
    signal: str
    above: bool
    threshold: float

    def holds(self, signals: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        value = signals[self.signal]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.signal} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rejection rule that matches documents satisfying all of its conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, signals: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        return reduce(and_, (condition.holds(signals) for condition in self.conditions))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> list[Rule]:
    """Learn rules that reject documents labelled 0, using at most `max_training_rows` examples.

    Returns an empty list unless both classes are present.
    """
    signals = quality_signals()
    sample = with_text_counts(
        sample_labelled_documents(documents, labels, label, max_training_rows)
    )
    features, is_good = collect_training_arrays(sample, list(signals.values()))
    return fit_sequential_covering(dict(zip(signals, features.T)), ~is_good)


def apply_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, the text counts, `base_failed`, `kept` and `rejected_by` for each row.

    The fixed rules reject texts with under 10 words (including null or empty texts) or with over
    20% of their words in repeated n-grams. `rejected_by` is the first matching learned rule, if
    any. Rows are evaluated independently without a shuffle, and other columns are ignored.
    """
    is_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < _MIN_WORDS) | is_repetitive
    rejected_by = first_matching_rule(rules, quality_signals())
    return with_text_counts(select_texts(documents)).select(
        "*",
        base_failed.alias("base_failed"),
        (~base_failed & rejected_by.isNull()).alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def first_matching_rule(rules: Sequence[Rule], signals: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(signals), str(rule))
    return case_expr


def fit_sequential_covering(
    signals: Mapping[str, np.ndarray], is_bad: np.ndarray
) -> list[Rule]:
    """Fit an ordered rule list covering the `is_bad` examples. Examples must be in random order."""
    rules, remaining = [], np.ones(len(is_bad), bool)
    while True:
        prune_mask = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        conditions = _grow_rule(signals, is_bad, remaining & ~prune_mask)
        if not conditions:
            return rules
        prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
        rule = max(
            prefixes,
            key=lambda rule: _score_rule(is_bad[rule.holds(signals) & prune_mask]),
        )
        covered = rule.holds(signals) & remaining
        is_valid = (
            _score_rule(is_bad[covered]) > 0
            and _score_rule(is_bad[covered & prune_mask]) >= 0
        )
        if not is_valid or is_bad[covered].sum() < _MIN_RULE_COVERAGE:
            return rules
        rules.append(rule)
        remaining &= ~covered


def _score_rule(covered_is_bad: np.ndarray) -> float:
    """Return true positives minus false positives, divided by the smoothed coverage."""
    return (2 * covered_is_bad.sum() - len(covered_is_bad)) / (len(covered_is_bad) + 2)


def _grow_rule(
    signals: Mapping[str, np.ndarray], is_bad: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until no good example is covered."""
    conditions = []
    while is_bad[mask].any() and not is_bad[mask].all():
        candidates = [
            _find_best_threshold(name, above, values[mask], is_bad[mask])
            for name, values in signals.items()
            for above in (True, False)
            if np.ptp(values[mask]) > 0
        ]
        gain, condition = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(signals)
    return conditions


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition]:
    """Return the best information gain and its condition, splitting midway between two values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    coverage = np.cumsum(np.bincount(inverse))[:-1]
    true_positives = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    if above:
        coverage = len(is_bad) - coverage
        true_positives = is_bad.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / coverage / is_bad.mean()
    )
    best = np.argmax(gains)
    midpoint = min(
        (unique_values[best] + unique_values[best + 1]) / 2,
        np.nextafter(unique_values[best + 1], -np.inf),
    )
    return gains[best], Condition(name, above, float(midpoint))
