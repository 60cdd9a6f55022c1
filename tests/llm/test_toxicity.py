"""Test toxicity features against hand-computed values and the model on held-out data."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from netweft.llm import jobs
from netweft.llm.boosting import fit_classifier, fit_isotonic
from netweft.llm.toxicity import (
    FEATURES,
    drop_toxic,
    build_feature_matrix,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import make_documents_df, labels, prose


def test_features_match_hand_computed_values():
    # An insult made up for the test.
    insult = "YOU are an 1d10t! one two three four grumblewart stuuupid."
    features = build_feature_matrix(pa.array(["you", insult, None, ""]), ["grumble*"])
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        {
            "log_words": np.log(10),
            "seed_density": 0.2,
            "learned_density": 0.1,
            "hit_density": 0.3,
            "hits": 3,
            "distinct_hits": 3,
            "distinct_hit_density": 0.3,
            "second_person_rate": 0.1,
            "addressed_hit_share": 1 / 3,
            "capitals_rate": 0.1,
            "punctuation_rate": 0.1,
            "obfuscation_rate": 0.2,
            "obfuscated_hit_share": 2 / 3,
        }
    )
    assert not features[2:].any()


def test_isotonic_regression_pools_violators_and_ties():
    knots, levels = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 0, 1], bool)
    )
    assert np.interp([0, 2, 3, 3.5, 9], knots, levels) == pytest.approx(
        [0, 1 / 3, 1 / 3, 2 / 3, 1]
    )


def test_boosted_probabilities_are_calibrated_on_feature_interaction():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.6), 0.8, 0.1)
    classifier = fit_classifier(features[:4000], rng.random(4000) < true_probs[:4000])
    assert np.abs(classifier.predict(features[4000:]) - true_probs[4000:]).mean() < 0.03


def test_learns_unknown_stem_and_scores_edge_case_rows(spark):
    def make_toxic_text(n: int) -> str:
        # Words that begin with "grumble" stand in for abuse in another language.
        return f"{prose(n)} " + " ".join(
            f"grumble{word}" for word in prose(n + 1000, 4).split()
        )

    rows = [(n, make_toxic_text(n) if n % 5 == 0 else prose(n)) for n in range(150)]
    label_rows = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    model = train_toxicity_model(
        make_documents_df(spark, rows, "label"), labels(spark, "toxic", label_rows)
    )

    test_rows = [
        (1, make_toxic_text(500)),
        (2, prose(501)),
        (3, None),
        (4, ""),
        (None, prose(502, 200_000)),
    ]
    test_df = make_documents_df(spark, test_rows + test_rows[:2], "score")
    scores = [row.score for row in score_toxicity(test_df, model).collect()]
    assert [round(score) for score in scores] == [1, 0, 0, 0, 0, 1, 0]
    non_toxic = drop_toxic(test_df, model).collect()
    assert [(row.doc_id, row.score) for row in non_toxic] == [
        (n, "score") for n in (2, 3, 4, None, 2)
    ]


def test_model_trained_without_labels_scores_zero(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), labels(spark, "toxic", [])
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, prose(1))]), model).first().score
        == 0
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    scored_df = jobs.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    held_out = scored_df.where("held_out").collect()
    assert all(crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert (
        np.mean([row.predicted for row in held_out if row.toxic and row.quality]) > 0.99
    )
    # Some garbled texts are labeled toxic even though they no longer contain any abusive words.
    assert np.mean([row.predicted == row.toxic for row in held_out]) > 0.99
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.005
