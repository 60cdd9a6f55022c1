"""Tests for the ML models, including evaluation on held-out data."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from netweft import jobs
from netweft.learning.incident_risk import DEFAULT_TEST_FROM
from netweft.plain_sql import plain_sql
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    make_valid_network,
    incident,
    poll,
    run_sql,
)


@pytest.fixture(scope="module")
def risks(spark, sample_dir):
    return jobs.incident_risk_model(spark, sample_dir).collect()


def test_risk_model_meets_auc_threshold_on_test_split(risks):
    test_rows = [row for row in risks if row.split == "test"]
    positive_scores = np.array([row.risk for row in test_rows if row.had_incident])
    negative_scores = np.array([row.risk for row in test_rows if not row.had_incident])
    assert min(len(positive_scores), len(negative_scores)) >= 30
    assert (positive_scores[:, None] > negative_scores[None, :]).mean() >= 0.8


def test_risk_model_does_not_leak_future_data(spark, sample_dir, sources, risks):
    def read_records(source, ts_column=None):
        before_cutoff = ts_column and pc.field(ts_column) < DEFAULT_TEST_FROM
        return pq.read_table(
            f"{sample_dir}/{source}.parquet", filters=before_cutoff
        ).to_pylist()

    pre_cutoff_dir = sources(
        devices=read_records("devices"),
        interfaces=read_records("interfaces"),
        incidents=read_records("incidents", "opened_ts"),
        interface_polls=read_records("interface_polls", "metric_ts"),
        syslog_events=read_records("syslog_events", "event_ts"),
    )
    pre_cutoff_rows = jobs.incident_risk_model(spark, pre_cutoff_dir).collect()
    full_data_scores = {
        row[:2]: row.risk for row in risks if row.score_hour <= DEFAULT_TEST_FROM
    }
    assert {row[:2]: row.risk for row in pre_cutoff_rows} == pytest.approx(
        full_data_scores, abs=1e-6
    )


def test_every_polled_device_hour_has_label_and_probability(spark, odd_dir):
    scored_rows = jobs.incident_risk_model(spark, odd_dir).collect()
    expected = run_sql(odd_dir, plain_sql("device_hour_outcomes")).fetchall()
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    assert all(0 <= row.risk <= 1 for row in scored_rows)


def test_risk_model_falls_back_to_base_rate_without_incidents(spark, sources):
    scored_df = jobs.incident_risk_model(
        spark, sources(**{**make_valid_network(), "incidents": []})
    )
    assert scored_df.collect() == [("DEV-1", at("10:00"), "train", False, 1 / 3)]


def test_classifier_meets_accuracy_threshold_on_test_split(spark, sample_dir):
    test_rows = (
        jobs.root_cause_classifier(spark, sample_dir).where("split = 'test'").collect()
    )
    assert len(test_rows) >= 100
    assert (
        np.mean(
            [row.predicted_category == row.root_cause_category for row in test_rows]
        )
        >= 0.7
    )


def test_classifier_predicts_known_category_for_any_description(spark, sources):
    training_labels = {
        "fibre cut": "carrier",
        "fan failed": "hardware",
        "回線 切断": "carrier",
    }
    descriptions = [
        "FIBRE Cut",
        "fibre cut",
        "切断",
        "filler " * 5000 + "fan",
        "",
        None,
    ]
    incidents = [
        incident(str(n), short_description=text) for n, text in enumerate(descriptions)
    ] + [
        incident(
            text, "2024-01-01", short_description=text, root_cause_category=category
        )
        for text, category in training_labels.items()
    ]
    classified_df = jobs.root_cause_classifier(spark, sources(incidents=incidents))
    predictions = collect_by_key(
        classified_df, "incident_number", "predicted_category", "confidence"
    )
    assert predictions["0"] == predictions["1"]
    assert [predictions[number][0] for number in "123"] == [
        "carrier",
        "carrier",
        "hardware",
    ]
    assert all(
        label in training_labels.values() and 0 <= p <= 1
        for label, p in predictions.values()
    )


def test_classifier_predicts_null_without_labels(spark, sources):
    classified_df = jobs.root_cause_classifier(
        spark, sources(incidents=[incident("a")])
    )
    assert classified_df.collect() == [("a", "unlabelled", None, None, None)]


def test_classifier_trained_on_one_category_always_predicts_it(spark, sources):
    incidents = [
        incident("a", "2024-01-01", root_cause_category="carrier"),
        incident("b"),
    ]
    classified_df = jobs.root_cause_classifier(spark, sources(incidents=incidents))
    assert (
        classified_df.select("predicted_category", "confidence").collect()
        == [("carrier", 1)] * 2
    )


def test_load_clusters_converge_with_low_within_cluster_variance(spark, sample_dir):
    reference_rows = run_sql(sample_dir, plain_sql("daily_load_profiles")).fetchall()
    rows = sorted(jobs.interface_load_clusters(spark, sample_dir).collect())
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in reference_rows])

    profiles = np.array([row[2] for row in sorted(reference_rows)])
    cluster_ids, assignments = np.unique(
        [row.cluster_id for row in rows], return_inverse=True
    )
    centroids = np.array(
        [
            profiles[assignments == index].mean(axis=0)
            for index in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None, :], axis=2)
    reported_distances = np.array([row.centre_distance for row in rows])
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert reported_distances == pytest.approx(
        distances[np.arange(len(rows)), assignments]
    )
    assert (distances.argmin(axis=1) == assignments).all()
    assert (reported_distances**2).sum() <= 0.35 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clustering_requires_complete_nonzero_daily_load_profile(spark, sources):
    def make_hourly_polls(number, load, hours):
        return [poll(f"{hour:02}:30", load, on=number) for hour in range(hours)]

    polls = (
        make_hourly_polls(1, 40, 24)
        + make_hourly_polls(2, 40, 23)
        + make_hourly_polls(3, 0, 24)
        + make_hourly_polls(4, None, 24)
    )
    clustered_df = jobs.interface_load_clusters(spark, sources(interface_polls=polls))
    assert clustered_df.collect() == [("IF-1", 40, 0, 0)]


def test_clustering_keeps_interface_with_nan_reading(spark, sources):
    polls = [
        poll(f"{hour:02}:00", 10, on=number) for hour in range(24) for number in (1, 2)
    ]
    polls[-1]["utilization_pct_out"] = float("nan")
    assert_same_rows(
        jobs.interface_load_clusters(spark, sources(interface_polls=polls)).collect(),
        [("IF-1", 10.0, 0, 0.0), ("IF-2", float("nan"), 0, float("nan"))],
    )


def test_classifier_rejects_too_many_categories_before_fitting(spark, sources):
    incidents = [
        incident(name, "2024-01-01", root_cause_category=name) for name in "abc"
    ]
    with pytest.raises(ValueError, match="3 root-cause categories"):
        jobs.root_cause_classifier(
            spark, sources(incidents=incidents), max_categories=2
        )
