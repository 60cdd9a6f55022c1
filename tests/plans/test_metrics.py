"""Tests for metrics against hand-computed values, time spine range and freshness thresholds."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

import pytest

from netweft import jobs
from netweft.plans.metrics.definitions import INCIDENT_METRICS, Metrics
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    device,
    make_df,
    incident,
    interface,
    poll,
)


@pytest.fixture
def incidents(spark):
    facts = make_df(
        spark,
        "device_id string, opened_ts timestamp_ntz, is_open boolean, minutes_to_resolve bigint,"
        "opened_during_change_window boolean",
        [
            ("a", at("2024-03-30"), False, 30, True),
            ("a", at("2024-03-31"), False, 60, False),
            ("a", at("2024-03-31"), False, 120, False),
            ("a", at("2024-04-01"), True, None, False),
            ("b", None, True, None, True),
        ],
    )
    devices = make_df(
        spark,
        "device_id string, site_region string, site_code string, device_class string,"
        "vendor string, owning_team string, environment string",
        [("a", "north"), ("b", None)],
    )
    return Metrics(INCIDENT_METRICS, facts, devices)


def test_mean_time_to_resolve_excludes_open_incidents(incidents):
    ratio_metrics = ("mean_time_to_resolve", "pct_incidents_during_change_window")
    by_region = collect_by_key(
        incidents.by(["site_region"]), "site_region", *ratio_metrics
    )
    assert by_region == {"north": (70, 0.25), None: (None, 1)}


def test_ratio_metric_is_recomputed_at_each_grain(incidents):
    trend = incidents.where("site_region = 'north'").by(grains=["day", "week"])
    assert_same_rows(
        trend.select("grain", "period_start", "mean_time_to_resolve").collect(),
        [
            ("day", at("2024-03-30"), 30.0),
            ("day", at("2024-03-31"), 90.0),
            ("day", at("2024-04-01"), None),
            ("week", at("2024-03-25"), 70.0),
            ("week", at("2024-04-01"), None),
        ],
    )


def test_rejects_unknown_grain_dimension_and_metric(incidents):
    with pytest.raises(ValueError, match="unknown grain 'hour'"):
        incidents.by(grains=["hour"])
    with pytest.raises(ValueError, match="unknown dimension 'colour'"):
        incidents.by_each(["colour"])
    with pytest.raises(ValueError, match="unknown metric 'total_errors'"):
        Metrics(INCIDENT_METRICS, incidents.rows, incidents.devices, ["total_errors"])


def test_time_spine_has_no_gaps_or_duplicates_around_leap_day(spark, sources):
    spine = jobs.time_spine_hourly(spark, sources(), as_of=at("2024-02-29 13:45"))
    hours = sorted(row.date_hour for row in spine.collect())
    assert (hours[0], hours[-1]) == (at("2019-02-28 13:00"), at("2024-03-30 12:00"))
    assert {later - earlier for earlier, later in pairwise(hours)} == {
        timedelta(hours=1)
    }


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark, sources):
    expected = {
        at("2024-03-30 23:00"): "pass",
        at("12:00"): "pass",
        at("12:00:00.000001"): "warn",
        at("2024-04-01 00:00"): "warn",
        at("2024-04-01 00:01"): "error",
    }
    report = jobs.source_freshness(
        spark, sources(interface_polls=[poll("00:00")]), as_of=expected
    )
    assert (
        collect_by_key(
            report.where("source_name = 'interface_polls'"), "as_of", "status"
        )
        == expected
    )
    assert {row.status for row in report.where("latest_ts IS NULL").collect()} == {
        "error"
    }


def test_gap_fill_covers_all_region_periods_and_drops_facts_outside_spine(
    spark, sources
):
    folder = sources(
        sites=[{"site_code": "A", "region": "north"}],
        devices=[device(1, site_code="A"), device(2)],
        interfaces=[interface(1)],
        interface_polls=[poll("09:30", 40, in_errors=1, out_errors=2)],
        incidents=[
            incident(
                "first hour", "2019-03-31 09:00", resolved_ts=at("2019-03-31 09:30")
            ),
            incident("just before", "2019-03-31 08:59:59"),
            incident("undated", None),
        ],
    )
    rows = jobs.gap_filled_metrics(spark, folder, grains=["month"]).collect()
    assert len(rows) == len({row[:3] for row in rows}) == 2 * 62
    assert {
        str(row.period_start): row[2:] for row in rows if row[3:] != (0, *[None] * 4)
    } == {
        "2019-03-01": ("north", 1, 30, 0, None, None),
        "2024-03-01": ("north", 0, None, None, 40, 3),
    }
