"""Tests for incident correlation: lookback and change window boundaries, and the query plan."""

from __future__ import annotations

import pytest

from netweft import jobs
from netweft.plans.correlation.model import correlate_incidents, get_severe_incidents
from netweft.plans.staging.models import Staged
from netweft.session import session_options
from netweft.settings import Settings
from tests.support import (
    collect_by_key,
    change,
    device,
    event,
    final_plan,
    incident,
    interface,
    poll,
    write_sources,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("sources"),
        devices=[device(1)],
        interfaces=[interface(1), interface(2), interface(3, is_monitored=None)],
        interface_polls=[
            poll("08:59:59.999999", 99),
            poll("09:00", 20, in_errors=1, out_errors=2),
            poll("09:30", 99, on=3),
            poll("09:40", None, poll_status=None),
            poll("09:55", 80, on=2, in_errors=5, poll_status="partial"),
            poll("10:00", 79.75),
        ],
        syslog_events=[
            event(1, "09:00", 3),
            *[event(2, "09:10", 4)] * 2,
            event(3, "10:00", None),
        ],
        change_requests=[
            change("CHG1", "10:00", "11:00", risk="medium"),
            change("CHG2", "2024-01-01", "10:00", " SW-1.net.example", risk="high"),
            change("CHG3", "12:00", None),
        ],
        incidents=[
            incident("ten"),
            incident("eleven", "11:00", severity="S2"),
            incident("quiet", "15:00"),
            incident("undated", None),
            incident("minor", severity="S3"),
            incident("unresolved", ci="?"),
        ],
    )


@pytest.fixture(scope="module")
def rows(spark, folder):
    correlated = jobs.incident_telemetry_correlation(spark, folder).collect()
    return {row.incident_number: row for row in correlated}


def test_includes_only_severe_incidents_matched_to_a_device(rows):
    assert set(rows) == {"ten", "eleven", "quiet", "undated"}


def test_lookback_window_includes_start_and_excludes_end(rows):
    row = rows["ten"]
    assert (row.avg_util_out_prior_window, row.peak_util_out_prior_window) == (50, 80)
    assert (row.errors_prior_window, row.failed_polls_prior_window) == (3, 1)
    assert row.monitored_interfaces_observed == 2
    assert (row.syslog_events_prior_window, row.critical_events_prior_window) == (3, 1)


def test_metrics_are_null_without_telemetry_and_zero_without_failures(rows):
    assert rows["eleven"].failed_polls_prior_window == 0
    assert rows["eleven"].critical_events_prior_window == 0
    for name in ("quiet", "undated"):
        metric_values = {
            value for column, value in rows[name].asDict().items() if "prior" in column
        }
        assert metric_values == {None}
        assert rows[name].opened_during_change_window is False


def test_utilization_is_elevated_at_or_above_80_percent(rows):
    flags = [rows[name].had_elevated_utilization for name in ("ten", "eleven", "quiet")]
    assert flags == [True, False, None]


def test_change_windows_are_inclusive_and_max_number_and_risk_are_independent(rows):
    def get_overlapping_change(name):
        return rows[name].overlapping_change_number, rows[name].overlapping_change_risk

    assert get_overlapping_change("ten") == ("CHG2", "medium")
    assert get_overlapping_change("eleven") == ("CHG1", "medium")


def test_lookback_and_severities_are_configurable(spark, folder):
    settings = Settings(lookback_hours=1.5, severities=("S3",))
    correlated = jobs.incident_telemetry_correlation(spark, folder, settings=settings)
    assert collect_by_key(
        correlated, "incident_number", "peak_util_out_prior_window"
    ) == {"minor": 99}


def test_plans_use_only_equi_joins_and_built_in_functions(spark, folder):
    staged = Staged.open(spark, folder)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = final_plan(jobs.ci_resolved(spark, folder))
        plans += final_plan(correlate_incidents(get_severe_incidents(staged), staged))
    for forbidden in ("NestedLoop", "Cartesian", "Python", "in_octets", "raw_message"):
        assert forbidden not in plans
