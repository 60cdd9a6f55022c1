"""Data quality check suites for the raw sources, staging models and downstream models."""

from __future__ import annotations

from netweft.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Suite,
    Unique,
    UniqueCombination,
)
from netweft.plans.resolution.resolver import MATCH_METHODS, UNRESOLVED

# Values and ranges expected from the source systems.
POLL_STATUSES = ("ok", "timeout", "partial")
INCIDENT_SEVERITIES = ("S1", "S2", "S3", "S4")
CHANGE_OUTCOMES = ("successful", "backed_out", "failed")
PERCENT_RANGE = (0, 100)
SYSLOG_SEVERITY_RANGE = (0, 7)

POLL_UTILIZATION_IN_RANGE = AcceptedRange("utilization_pct_out", *PERCENT_RANGE)
POLL_STATUS_IS_VALID = AcceptedValues("poll_status", POLL_STATUSES)
_DEVICE_FOREIGN_KEY = Relationship("device_id", parent="stage_device")


def primary_key_checks(column: str) -> tuple[Check, Check]:
    """Return the unique and not-null checks for a primary key column."""
    return Unique(column), NotNull(column)


SOURCE_CHECKS: Suite = {
    "sites": primary_key_checks("site_code"),
    "devices": (
        *primary_key_checks("device_id"),
        NotNull("hostname"),
        Relationship("site_code", parent="sites"),
    ),
    "interfaces": (*primary_key_checks("interface_id"), NotNull("device_id")),
    "incidents": primary_key_checks("incident_number"),
    "change_requests": primary_key_checks("change_number"),
    "issues": primary_key_checks("issue_key"),
}

STAGING_CHECKS: Suite = {
    "stage_site": primary_key_checks("site_code"),
    "stage_device": (
        *primary_key_checks("device_id"),
        NotNull("hostname"),
        Relationship("site_code", parent="stage_site"),
    ),
    "stage_interface": (
        *primary_key_checks("interface_id"),
        NotNull("device_id"),
        NotNull("is_monitored"),
        _DEVICE_FOREIGN_KEY,
    ),
    "stage_interface_metric": (
        NotNull("interface_id"),
        NotNull("metric_ts"),
        POLL_UTILIZATION_IN_RANGE,
        POLL_STATUS_IS_VALID,
    ),
    "stage_device_health": (NotNull("device_id"),),
    "stage_syslog_event": (
        *primary_key_checks("event_id"),
        AcceptedRange("syslog_severity", *SYSLOG_SEVERITY_RANGE),
    ),
    "stage_incident": (
        *primary_key_checks("incident_number"),
        NotNull("opened_ts"),
        AcceptedValues("incident_severity", INCIDENT_SEVERITIES),
    ),
    "stage_change_request": (
        *primary_key_checks("change_number"),
        AcceptedValues("change_outcome", CHANGE_OUTCOMES),
    ),
    "stage_issue": primary_key_checks("issue_key"),
}

_HOURLY_CHECKS = (
    UniqueCombination(("interface_id", "metric_hour")),
    NotNull("interface_id"),
    NotNull("metric_hour"),
    AcceptedRange("peak_utilization_pct_out", *PERCENT_RANGE),
)

MART_CHECKS: Suite = {
    "ci_resolved": (
        *primary_key_checks("incident_number"),
        _DEVICE_FOREIGN_KEY,
        AcceptedValues("match_method", (*MATCH_METHODS, UNRESOLVED)),
    ),
    "interface_metric_hourly": _HOURLY_CHECKS,
    "dim_device": (
        *primary_key_checks("device_id"),
        *primary_key_checks("hostname"),
        NotNull("site_region"),
        AcceptedRange("monitored_interface_count", 0),
    ),
    "interface_performance_hourly": (*_HOURLY_CHECKS, _DEVICE_FOREIGN_KEY),
    "incident_telemetry_correlation": (
        *primary_key_checks("incident_number"),
        NotNull("device_id"),
        NotNull("opened_ts"),
        NotNull("opened_during_change_window"),
        _DEVICE_FOREIGN_KEY,
        AcceptedValues("match_method", MATCH_METHODS),
        AcceptedRange("peak_util_out_prior_window", *PERCENT_RANGE),
        AcceptedRange("worst_severity_prior_window", *SYSLOG_SEVERITY_RANGE),
    ),
    "time_spine_hourly": primary_key_checks("date_hour"),
}

# Expect one reading per entity and timestamp. Collector retries cause duplicates, so violations
# are reported but do not fail the build.
GRAIN_CHECKS: Suite = {
    "stage_interface_metric": (UniqueCombination(("interface_id", "metric_ts")),),
    "stage_device_health": (UniqueCombination(("device_id", "metric_ts")),),
}
