"""Tests for incident, change and issue reports against hand-calculated results."""

from __future__ import annotations

import pytest

from netweft import jobs
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    change,
    device,
    incident,
    interface,
    poll,
)


@pytest.fixture
def network(sources):
    """Return a source factory with three devices; the first two have a monitored interface."""
    interfaces = [interface(1), interface(2, on_device=2)]
    inventory = {"devices": [*map(device, (1, 2, 3))], "interfaces": interfaces}
    return lambda **tables: sources(**inventory, **tables)


def test_scorecard_counts_each_change_and_incident_once(spark, network):
    changes = [
        change("late", "09:00", "10:00", actual_end_ts=at("10:30"), outcome="failed"),
        change(
            "on time", "10:00", "11:00", actual_end_ts=at("11:00"), outcome="backed_out"
        ),
        change("quiet", "12:00", "13:00", outcome="Failed"),
        change("undated", None, None),
        change("risky", "09:00", "11:00", "sw-2", risk="high"),
    ]
    incidents = [incident(time, time) for time in ("10:00", "10:15", "11:00", "11:01")]
    assert_same_rows(
        jobs.change_scorecard(
            spark, network(change_requests=changes, incidents=incidents)
        ).collect(),
        [
            (None, None, None, 4, 2, 1, 2, 3, 0.5),
            (None, None, "high", 1, 0, 0, 0, 0, 0.0),
        ],
    )


def test_impact_compares_hour_before_and_after_change(spark, network):
    polls = [
        poll("09:00", 10, in_errors=1, out_errors=2),
        poll("09:59", 30),
        poll("12:00", 70),
    ]
    polls += [poll(time, 99) for time in ("08:59:59", "10:00", "11:00", "12:00:01")]
    changes = [change("c", "10:00", "11:00"), change("reversed", "11:00", "10:00")]
    source_dir = network(change_requests=changes, interface_polls=polls)
    impact_df = jobs.change_telemetry_impact(spark, source_dir)
    assert impact_df.collect() == [("c", "DEV-1", 2, 1, 20.0, 70.0, 3, None)]


def test_collisions_count_other_changes_in_progress_at_start(spark, network):
    changes = [
        change("first", "09:00", "10:00"),
        change("second", "09:30", "12:00", "sw-1.net.example"),
        change("third", "10:00", "10:05"),
        change("after", "12:01", "13:00"),
        change("elsewhere", "09:45", "10:00", "sw-2"),
    ]
    collisions_df = jobs.change_collisions(spark, network(change_requests=changes))
    assert collect_by_key(collisions_df, "change_number", "other_changes") == {
        "second": 1,
        "third": 2,
    }


def test_lift_baseline_excludes_all_incident_windows(spark, network):
    polls = [poll("09:00", 60), poll("10:00", 10), poll("11:30", 90), poll("15:00", 30)]
    polls += [poll("16:00", None), poll("09:30", 50, on=2)]
    incidents = [incident("a"), incident("b", "12:00"), incident("c", ci="sw-2")]
    incidents += [incident("no reading", "05:00")]
    lift_df = jobs.precursor_lift(
        spark, network(incidents=incidents, interface_polls=polls)
    )
    assert collect_by_key(
        lift_df, "incident_number", "window_avg", "baseline_polls", "lift"
    ) == {
        "a": (60, 2, 3),
        "b": (90, 2, 4.5),
        "c": (50, 0, None),
    }


def test_precursor_signal_weights_incidents_equally_and_rounds_half_up(spark, network):
    polls = [
        poll("09:10", 80, in_errors=2, out_errors=0),
        poll("09:20", 20),
        poll("13:30", 79.9),
    ]
    polls += [poll("11:30", 90.5, in_errors=1, out_errors=2)]
    incidents = [incident(time, time) for time in ("10:00", "12:00", "14:00", "20:00")]
    signal_df = jobs.precursor_signal(
        spark, network(incidents=incidents, interface_polls=polls)
    )
    assert_same_rows(
        signal_df.collect(), [(True, 2, 70.3, 3.0), (False, 1, 79.9, None)]
    )


def test_incidents_without_telemetry_get_first_matching_gap_reason(spark, network):
    opened_by_reason = {
        "no_opened_time": None,
        "before_telemetry": "06:00",
        "no_polls": "09:00",
    }
    incidents = [incident(reason, time) for reason, time in opened_by_reason.items()]
    incidents += [
        incident("no_readings"),
        incident("no_monitored_interface", "01:00", "sw-3"),
    ]
    source_dir = network(
        incidents=[*incidents, incident("covered", "06:30")],
        interface_polls=[poll("06:00"), poll("09:30", None)],
    )
    gaps = jobs.telemetry_gap_reasons(spark, source_dir).collect()
    assert {row.incident_number for row in gaps} == {
        row["incident_number"] for row in incidents
    }
    assert all(row.gap_reason == row.incident_number for row in gaps)
    last_readings = {
        row.gap_reason: row.last_reading_ts for row in gaps if row.last_reading_ts
    }
    assert last_readings == {"no_polls": at("06:00"), "no_readings": at("06:00")}


def test_backlog_counts_open_incidents_at_start_of_each_hour(spark, network):
    incidents = [
        incident("severe", "09:30", resolved_ts=at("11:00")),
        incident("minor", "10:00", severity="S4"),
        incident("reversed", "11:10", resolved_ts=at("08:00"), assignment_group="wan"),
    ]
    counts = {None: [(0, 0), (2, 1), (1, 0)], "wan": [(0, 0)] * 3}
    hours = [at("09:00"), at("10:00"), at("11:00")]
    assert_same_rows(
        jobs.open_incident_backlog(spark, network(incidents=incidents)).collect(),
        [
            (group, hour, *pair)
            for group in counts
            for hour, pair in zip(hours, counts[group])
        ],
    )


def test_follow_up_is_complete_only_when_no_issue_is_open(spark, network):
    def make_issue(key, incident_number, created, resolved):
        timestamps = {
            "created_ts": created and at(created),
            "resolved_ts": resolved and at(resolved),
        }
        return {
            "issue_key": key,
            "linked_incident_number": incident_number,
            **timestamps,
        }

    issues = [
        make_issue("N-1", "a", None, "15:00"),
        make_issue("N-2", "a", "12:00", "13:00"),
    ]
    issues += [
        make_issue("N-4", "b", "12:00", None),
        make_issue("N-3", "b", "12:00", "13:00"),
    ]
    issues += [make_issue("N-5", "C", None, None)]
    source_dir = network(incidents=[*map(incident, "abc")], issues=issues)
    assert_same_rows(
        jobs.incident_followup_issues(spark, source_dir).drop("device_id").collect(),
        [
            ("a", 2, 0, "N-2", at("12:00"), at("15:00")),
            ("b", 2, 1, "N-3", at("12:00"), None),
            ("c", 0, 0, None, None, None),
        ],
    )
