"""Toxicity scoring with calibrated gradient-boosted trees over a small set of dense features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from netweft.llm.boosting import Classifier, fit_classifier
from netweft.llm.labelled import (
    MAX_TRAINING_ROWS,
    sample_labelled_documents,
    collect_training_arrays,
)
from netweft.llm.lexicon import (
    SEED_TERMS,
    find_first_match,
    learn_terms,
    normalize_words,
)
from netweft.llm.runtime import ship_library
from netweft.llm.words import Words, iter_slice_bounds, split_words

FEATURES = (
    "log_words",
    "seed_density",
    "learned_density",
    "hit_density",
    "hits",
    "distinct_hits",
    "distinct_hit_density",
    "second_person_rate",
    "addressed_hit_share",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_share",
)
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_WORDS = (
    "u ur you you're your yours yourself dein deine dich dir du euch "
    "tes toi ton tu vos votre vous tú tus usted ustedes vosotros"
).split()
_SECOND_PERSON_WINDOW = 4


class ToxicityModel(NamedTuple):
    learned_terms: Sequence[str]
    classifier: Classifier


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Learn a lexicon and fit a calibrated classifier on at most `max_training_rows` documents.

    If there are no toxic training examples, the model scores every document 0.
    """
    ship_library(documents.sparkSession)
    sample_df = sample_labelled_documents(documents, labels, label, max_training_rows)
    sample_df = sample_df.withColumn("text", make_valid_utf8("text"))
    learned_terms = learn_terms(sample_df)

    @arrow_udf(", ".join(f"{name} double" for name in FEATURES))
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(build_feature_matrix(texts, learned_terms).T), FEATURES
        )

    features_df = sample_df.withColumn("features", extract_features("text"))
    feature_matrix, is_toxic = collect_training_arrays(
        features_df, [col("features")[name] for name in FEATURES]
    )
    return ToxicityModel(learned_terms, fit_classifier(feature_matrix, is_toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that `text` as a whole is toxic.

    Only `text` is read, and null is treated as empty. Scoring is row-wise and needs no shuffle.
    """
    ship_library(documents.sparkSession)
    return documents.withColumn("score", _predict_probability(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    ship_library(documents.sparkSession)
    return documents.where(_predict_probability(model) < threshold)


def build_feature_matrix(texts: pa.Array, learned_terms: Sequence[str]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    matrix = np.zeros((len(FEATURES), len(texts)))
    for start, stop in iter_slice_bounds(texts):
        features = _compute_features(split_words(texts[start:stop]), learned_terms)
        matrix[:, start:stop] = [features[name] for name in FEATURES]
    return matrix.T


def _predict_probability(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.classifier.predict(build_feature_matrix(texts, model.learned_terms))
        )

    return predict_batch(make_valid_utf8("text"))


def _compute_features(
    raw_words: Words, learned_terms: Sequence[str]
) -> dict[str, np.ndarray]:
    words, is_obfuscated = normalize_words(raw_words)
    is_seed, is_learned, is_second_person = (
        find_first_match(words.vocabulary, terms) < len(terms)
        for terms in (SEED_TERMS, learned_terms, _SECOND_PERSON_WORDS)
    )
    hit_indices = np.flatnonzero((is_seed | is_learned)[words.codes])
    hits = words._replace(codes=words.codes[hit_indices], rows=words.rows[hit_indices])
    offsets = np.arange(-_SECOND_PERSON_WINDOW, _SECOND_PERSON_WINDOW + 1)
    context_indices = (hit_indices[:, None] + offsets).clip(0, len(words.codes) - 1)
    is_addressed = is_second_person[words.codes[context_indices]] & (
        words.rows[context_indices] == hits.rows[:, None]
    )
    n_words = np.maximum(words.counts(), 1)
    n_hits = np.maximum(hits.counts(), 1)

    def compute_hit_share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(hits.rows[mask], minlength=words.n_rows) / n_hits

    has_punctuation = pc.match_substring_regex(raw_words.vocabulary, "[!?]")
    return {
        "log_words": np.log(n_words),
        "seed_density": hits.total(is_seed) / n_words,
        "learned_density": hits.total(is_learned) / n_words,
        "hit_density": hits.counts() / n_words,
        "hits": hits.counts(),
        "distinct_hits": hits.distinct().counts(),
        "distinct_hit_density": hits.distinct().counts() / n_words,
        "second_person_rate": words.total(is_second_person) / n_words,
        "addressed_hit_share": compute_hit_share(is_addressed.any(axis=1)),
        "capitals_rate": raw_words.total(pc.utf8_is_upper(raw_words.vocabulary))
        / n_words,
        "punctuation_rate": raw_words.total(has_punctuation) / n_words,
        "obfuscation_rate": raw_words.total(is_obfuscated) / n_words,
        "obfuscated_hit_share": compute_hit_share(
            is_obfuscated[raw_words.codes[hit_indices]]
        ),
    }
