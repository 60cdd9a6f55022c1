"""Tests for data quality and inventory reports, with hand-computed results for invalid data."""

from __future__ import annotations

import pytest

from netweft.jobs import JOBS
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    change,
    device,
    event,
    incident,
    interface,
    poll,
    write_sources,
)

JANUARY = at("2024-01-01")
FEBRUARY = at("2024-02-01")
TODAY = at("2024-02-02")
EXPECTED = {
    "check_unique": [
        ("stage_syslog_event", "event_id", "1", 2),
        ("dim_device", "hostname", "sw-1", 2),
    ],
    "check_not_null": [
        ("stage_interface", "device_id", "IF-4"),
        ("stage_interface", "is_monitored", "IF-2"),
        ("stage_interface", "is_monitored", "IF-4"),
        ("stage_incident", "opened_ts", "undated"),
    ],
    "check_accepted_values": [
        ("stage_interface_metric", "poll_status", "OK", 2),
        ("stage_incident", "incident_severity", "s1", 1),
        ("stage_change_request", "change_outcome", "", 1),
    ],
    "check_relationships": [
        ("stage_device", "site_code", "DEV-2", "a"),
        ("stage_interface", "device_id", "IF-3", "DEV-404"),
    ],
    "check_accepted_range": [
        ("stage_interface_metric", "utilization_pct_out", "IF-9", at("10:00"), 100.5),
        *[("stage_syslog_event", "syslog_severity", "1", at("09:00"), 8.0)] * 2,
    ],
    "check_unique_combination": [("stage_interface_metric", "IF-1", at("10:00"), 2)],
    "polling_mismatches": [
        ("IF-2", "DEV-1", "not_marked_monitored", 1, at("10:05")),
        ("IF-3", "DEV-404", "never_polled", 0, None),
        ("IF-9", None, "not_in_inventory", 1, at("10:00")),
    ],
    "device_name_history": [
        ("DEV-1", "old", JANUARY, JANUARY, "renamed"),
        ("DEV-1", "sw-1", FEBRUARY, TODAY, "in_use"),
        ("DEV-2", "sw-1", TODAY, TODAY, "in_use"),
        ("DEV-7", "sw-7", JANUARY, FEBRUARY, "deleted"),
    ],
}


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("faulty"),
        sites=[{"site_code": "A", "region": "north"}],
        devices=[
            device(1, site_code="A"),
            device(2, " SW-1 ", site_code="a"),
            device(3, ""),
        ],
        device_exports=[
            device(1, "OLD", exported_ts=JANUARY),
            device(1, exported_ts=FEBRUARY),
            *(device(7, exported_ts=month) for month in (JANUARY, FEBRUARY)),
        ],
        interfaces=[
            interface(1),
            interface(2, is_monitored=None),
            interface(3, on_device=404),
            {"interface_id": "IF-4"},
        ],
        interface_polls=[
            poll("10:00", 0, poll_status="OK"),
            poll("10:00", 100, poll_status="OK"),
            poll("10:00:00.000001", None, poll_status=None),
            poll("10:05", on=2),
            poll("10:00", 100.5, on=9),
        ],
        syslog_events=[
            *[event(1, "09:00", 8)] * 2,
            event(2, "09:00", 7),
            event(3, "09:00", None),
        ],
        incidents=[
            incident("undated", None, severity=None),
            incident("lower", severity="s1"),
        ],
        change_requests=[
            change("blank", None, None, outcome=""),
            change("open", None, None),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_exactly_the_expected_rows(spark, faulty, name):
    assert_same_rows(JOBS[name](spark, faulty).collect(), EXPECTED[name])


def test_dim_device_keeps_all_devices_and_counts_only_matching_interfaces(
    spark, faulty
):
    interface_columns = (
        "interface_count",
        "monitored_interface_count",
        "is_monitored_device",
    )
    dimension = JOBS["dim_device"](spark, faulty)
    assert collect_by_key(
        dimension, "device_id", "hostname", "site_region", *interface_columns
    ) == {
        "DEV-1": ("sw-1", "north", 2, 1, True),
        "DEV-2": ("sw-1", None, 0, 0, False),
        "DEV-3": ("", None, 0, 0, False),
    }
