"""Test text statistics against a Python reference and both quality models on held-out data."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from netweft.llm import jobs
from netweft.llm.quality_ranking import (
    Ramp,
    Ranker,
    fit_pairwise_ranker,
    train_ranker,
    score_quality,
)
from netweft.llm.quality_rules import (
    Condition,
    Rule,
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)
from tests.llm.corpus import make_documents_df, labels, prose, split_words
from tests.support import collect_by_key

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n \n",
    "a\xa0b 😀 <x>",
    "x\r\nx\nx\n \n ",
    "a " * 6,
    prose(1, 200_000),
]


def brute_force_quality_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def base_columns(row) -> tuple:
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    return tuple(row[column] for column in columns)


def test_edge_case_statistics_match_brute_force(spark):
    five_gram = "a b c d e"
    boundary_texts = [
        f"{five_gram} {' '.join(map(str, range(n)))} {five_gram}" for n in (39, 40)
    ]
    texts = dict(enumerate(EDGE_CASE_TEXTS + boundary_texts)) | {None: prose(2)}
    docs_df = make_documents_df(
        spark, [*texts.items(), (3, texts[3])], "n_words", "kept"
    )
    actual = apply_rules(docs_df, []).collect()
    assert len(actual) == len(texts) + 1
    assert all(
        base_columns(row) == brute_force_quality_stats(texts[row.doc_id])
        for row in actual
    )
    assert {row.doc_id for row in actual if row.kept} == {6, 8, None}


def test_sample_statistics_match_brute_force(spark, sample_dir, sample_texts):
    rows = jobs.quality_verdicts(spark, sample_dir).collect()
    actual = {row.doc_id: base_columns(row) for row in rows}
    assert actual == {
        doc_id: brute_force_quality_stats(text) for doc_id, text in sample_texts.items()
    }


def test_sequential_covering_recovers_conjunction_and_disjunction_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = dict(zip("xyzw", rng.random((4, 3000))))
    is_low_quality = (features["x"] > 0.6) & (features["y"] <= 0.5) | (
        features["z"] > 0.9
    )
    rules = fit_sequential_covering(
        features, is_low_quality ^ (rng.random(3000) < 0.02)
    )
    assert len(rules) <= 4
    assert (
        np.mean(
            np.any([rule.holds(features) for rule in rules], axis=0) == is_low_quality
        )
        > 0.99
    )


def test_rejected_by_reports_first_matching_rule(spark):
    uppercase_rule = Rule(
        (Condition("upper_word_share", True, 0.5), Condition("n_words", False, 100))
    )
    symbol_rule = Rule((Condition("symbols_per_word", True, 0.1),))
    symbol_text = prose(1, 40).replace(" ", "| ")
    docs_df = make_documents_df(
        spark, enumerate([prose(1), symbol_text, symbol_text.upper()])
    )
    assert collect_by_key(
        apply_rules(docs_df, [uppercase_rule, symbol_rule]),
        "doc_id",
        "kept",
        "rejected_by",
    ) == {
        0: (True, None),
        1: (False, "symbols_per_word > 0.1"),
        2: (False, "upper_word_share > 0.5 and n_words <= 100"),
    }


def test_rules_generalize_to_held_out_documents(spark, sample_dir, sample_labels):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions_df = apply_rules(
        docs_df, learn_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    kept_by_id = collect_by_key(
        predictions_df.where("doc_id % 2 = 1 and not base_failed"), "doc_id", "kept"
    )
    labelled_ids = kept_by_id.keys() & sample_labels
    assert (
        np.mean(
            [
                kept_by_id[doc_id] == sample_labels[doc_id]["quality"]
                for doc_id in labelled_ids
            ]
        )
        > 0.97
    )


def test_pairwise_ranker_recovers_latent_scores():
    rng = np.random.default_rng(2)
    features = dict(zip("xy", rng.random((2, 400))))
    latent_scores, (a, b) = 6 * features["x"] - 3 * features["y"], rng.integers(
        400, size=(2, 5000)
    )
    a_wins = latent_scores[a] - latent_scores[b] > rng.logistic(size=5000)
    ranker = fit_pairwise_ranker(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a)
    )
    learned_scores = sum(
        weight * ramp.of_arrays(features) for ramp, weight in ranker.weights.items()
    )
    assert np.std(learned_scores - latent_scores) < 0.25


def test_quantile_threshold_does_not_split_ties(spark):
    length_ranker = Ranker({Ramp("n_words", 0, 10): 5.0})
    texts = [None, "", *("w " * n for n in (1, 2, 2, 2, 3, 4, 5, 6))]
    scored_df = score_quality(
        make_documents_df(spark, enumerate(texts), "score", "strength"),
        length_ranker,
        0.4,
    )
    assert {row.doc_id for row in scored_df.collect() if row.score < 0.5} == {0, 1, 2}


def test_ranker_generalizes_to_held_out_documents(spark, sample_dir, sample_labels):
    rows = [
        row for row in jobs.quality_scores(spark, sample_dir).collect() if row.held_out
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labelled_rows = [row for row in rows if row.doc_id in sample_labels]
    assert (
        np.mean(
            [
                row.predicted == sample_labels[row.doc_id]["quality"]
                for row in labelled_rows
            ]
        )
        > 0.96
    )


def test_models_reject_nothing_without_valid_labels_or_documents(spark):
    docs_df = make_documents_df(
        spark, [(1, prose(1)), (1, prose(1)), (2, None), (None, "x")]
    )
    invalid_labels_df = labels(spark, "quality", [(1, None), (7, 0), (None, 0)])
    ranker = train_ranker(docs_df, invalid_labels_df)
    assert learn_rules(docs_df, invalid_labels_df) == []
    assert [row.score for row in score_quality(docs_df, ranker).collect()] == [0.5] * 4
    assert score_quality(make_documents_df(spark, []), ranker).collect() == []
    assert apply_rules(make_documents_df(spark, []), []).collect() == []
