"""Quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's strength is a weighted sum of its features, and the probability that it is preferred to
another is the logistic function of their strength difference. Preferences only determine strengths
up to an additive constant, so the filtering threshold is a quantile of the corpus's strengths.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, exp, greatest, least, lit

from netweft.llm.labelled import (
    MAX_TRAINING_ROWS,
    sample_labelled_documents,
    logistic,
    collect_training_arrays,
)
from netweft.llm.runtime import materialize_to_storage
from netweft.llm.text_statistics import quality_signals, with_text_counts
from netweft.llm.words import select_texts

_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)
RampFeature = 3
# Strengths are quantized to this step and clipped to this limit to bound the histogram size.
_STRENGTH_STEP = 0.001
_STRENGTH_LIMIT = 50.0


@dataclass(frozen=True)
class Ramp:
    """A feature that increases linearly from 0 to 1 as a signal goes from `low` to `high`."""

    signal: str
    low: float
    high: float

    def of_arrays(self, signals: Mapping[str, np.ndarray]) -> np.ndarray:
        return np.clip((signals[self.signal] - self.low) / (self.high - self.low), 0, 1)

    def of_columns(self, signals: Mapping[str, Column]) -> Column:
        return _clip(
            (signals[self.signal] - self.low) / (self.high - self.low), 0.0, 1.0
        )


@dataclass(frozen=True)
class Ranker:
    """Feature weights, plus the `slope` and `offset` that map strength to quality log-odds."""

    weights: Mapping[Ramp, float]
    slope: float = 1.0
    offset: float = 0.0

    def strength(self, signals: Mapping[str, Column]) -> Column:
        terms = [
            weight * ramp.of_columns(signals) for ramp, weight in self.weights.items()
        ]
        return aggregate(array(lit(0.0), *terms), lit(0.0), lambda acc, x: acc + x)


def fit_pairwise_ranker(
    signals: Mapping[str, np.ndarray], winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    """Fit a Bradley-Terry ranker on pairs where row `winners[i]` is preferred to `losers[i]`."""
    ramps = [
        Ramp(name, low, high)
        for name, values in signals.items()
        for low, high in pairwise(np.quantile(values, _KNOT_QUANTILES).tolist())
        if low < high
    ]
    if not ramps:
        return Ranker({})
    features = np.column_stack([ramp.of_arrays(signals) for ramp in ramps])
    weights = _minimize_logistic_loss(features[winners] - features[losers], penalty=1.0)
    return Ranker(dict(zip(ramps, weights.tolist())))


def train_ranker(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> Ranker:
    """Train a ranker on random pairs sampled from up to `max_training_rows` documents.

    Label 1 is preferred to label 0. If either class is missing, all documents get equal strength.
    """
    signal_columns = quality_signals()
    sample = with_text_counts(
        sample_labelled_documents(documents, labels, label, max_training_rows)
    )
    signal_values, is_positive = collect_training_arrays(
        sample, list(signal_columns.values())
    )
    if is_positive.all() or not is_positive.any():
        return Ranker({})
    signals = dict(zip(signal_columns, signal_values.T))
    rng = np.random.default_rng(seed)
    winners, losers = (
        rng.choice(np.flatnonzero(class_mask), RampFeature * len(is_positive))
        for class_mask in (is_positive, ~is_positive)
    )
    weights = fit_pairwise_ranker(signals, winners, losers).weights
    intercept = np.ones(len(is_positive))
    terms = (weight * ramp.of_arrays(signals) for ramp, weight in weights.items())
    strengths = sum(terms, np.zeros(len(is_positive)))
    signed_features = (
        np.column_stack([strengths, intercept]) * np.where(is_positive, 1, -1)[:, None]
    )
    return Ranker(
        weights, *_minimize_logistic_loss(signed_features, penalty=1e-3).tolist()
    )


def score_quality(
    documents: DataFrame, ranker: Ranker, drop_fraction: float | None = None
) -> DataFrame:
    """Return `doc_id`, `strength` and `score` per row; documents to keep score at least 0.5.

    The score is the probability of being preferred to a document at the `drop_fraction` quantile.
    That fraction defaults to the ranker's estimate of the low-quality fraction of the corpus. Tied
    rows all fall on whichever side of the threshold best matches the fraction, and if all rows tie,
    all are kept. Null texts are treated as empty, duplicate rows are counted separately, and other
    columns are ignored.
    """
    signals = with_text_counts(select_texts(documents)).withColumns(quality_signals())
    strength = ranker.strength({name: col(name) for name in signals.columns})
    bucket = F.round(
        _clip(strength, -_STRENGTH_LIMIT, _STRENGTH_LIMIT) / _STRENGTH_STEP
    )
    doc_strengths = materialize_to_storage(
        signals.select("doc_id", (bucket * _STRENGTH_STEP).alias("strength"))
    )
    histogram = sorted(doc_strengths.groupBy("strength").count().collect())
    strengths, counts = np.array(histogram, float).reshape(-1, 2).T
    if len(histogram) < 2:
        threshold = strengths.sum()
    else:
        if drop_fraction is None:
            low_quality_probs = logistic(-ranker.slope * strengths - ranker.offset)
            drop_fraction = np.average(low_quality_probs, weights=counts)
        threshold = _find_quantile_threshold(strengths, counts, drop_fraction)
    return doc_strengths.withColumn(
        "score", 1 / (1 + exp(float(threshold) - col("strength")))
    )


def _find_quantile_threshold(
    values: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the midpoint between adjacent histogram values that best approximates `quantile`."""
    cumulative_counts = np.cumsum([0, *counts])
    padded = np.array([values[0] - 1, *values, values[-1] + 1])
    split_index = np.argmin(
        np.abs(cumulative_counts - quantile * cumulative_counts[-1])
    )
    return (padded[split_index] + padded[split_index + 1]) / 2


def _minimize_logistic_loss(signed_features: np.ndarray, penalty: float) -> np.ndarray:
    """Return the weights that minimize L2-regularized logistic loss, using damped Newton steps.

    Every row is treated as a positive example.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(signed_features @ weights)).sum()
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(100):
        error_probs = logistic(-(signed_features @ weights))
        hessian = (
            signed_features.T * (error_probs * (1 - error_probs))
        ) @ signed_features
        ridge = penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian + ridge, signed_features.T @ error_probs - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
