"""Tests that each job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from netweft.jobs import JOBS
from netweft.plain_sql import stated_in_sql
from tests.support import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in stated_in_sql()]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, as a job on small tables uses about one core."""
    source_dirs = {"sample": sample_dir, "odd": odd_dir}

    def compare(name: str, dataset: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.crossJoin.enabled", "false")
        if dataset == "odd":
            # Disable automatic broadcasts so the small edge-case tables are planned like large ones.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert_matches_sql(
            JOBS[name](session, source_dirs[dataset]), name, source_dirs[dataset]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_approximate_and_ml_jobs_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_REFERENCE_SQL) == {
        "approx_distinct_alerting_devices",
        "approx_latency_percentiles",
        "approx_noisy_syslog_sources",
        "incident_risk_model",
        "interface_load_clusters",
        "relay_message_templates",
        "root_cause_classifier",
        "syslog_template_mining",
    }
