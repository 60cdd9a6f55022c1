"""Column names and types of the raw tables, in their stored order."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

Columns = Mapping[str, str]

SITE = {
    "site_code": "string",
    "city": "string",
    "region": "string",
    "country": "string",
    "tier": "int",
    "timezone": "string",
}

DEVICE = {
    "device_id": "string",
    "hostname": "string",
    "fqdn": "string",
    "device_class": "string",
    "vendor": "string",
    "model": "string",
    "site_code": "string",
    "environment": "string",
    "owning_team": "string",
    "lifecycle_state": "string",
    "install_date": "date",
    "last_modified_ts": "timestamp_ntz",
}

INTERFACE = {
    "interface_id": "string",
    "device_id": "string",
    "if_name": "string",
    "if_description": "string",
    "speed_mbps": "bigint",
    "is_monitored": "boolean",
    "circuit_id": "string",
}

POLL = {
    "interface_id": "string",
    "metric_ts": "timestamp_ntz",
    "in_octets": "bigint",
    "out_octets": "bigint",
    "in_errors": "bigint",
    "out_errors": "bigint",
    "in_discards": "bigint",
    "out_discards": "bigint",
    "utilization_pct_in": "double",
    "utilization_pct_out": "double",
    "latency_ms_p50": "double",
    "latency_ms_p95": "double",
    "packet_loss_pct": "double",
    "poll_status": "string",
}

HEALTH_READING = {
    "device_id": "string",
    "metric_ts": "timestamp_ntz",
    "cpu_pct": "double",
    "memory_pct": "double",
    "temperature_c": "double",
    "fan_state": "string",
    "uptime_seconds": "bigint",
    "bgp_peers_established": "int",
}

SYSLOG_EVENT = {
    "event_id": "bigint",
    "device_id": "string",
    "event_ts": "timestamp_ntz",
    "facility": "string",
    "severity": "int",
    "mnemonic": "string",
    "raw_message": "string",
}

RELAY_MESSAGE = {"message_id": "bigint", "device_id": "string", "raw_message": "string"}

INCIDENT = {
    "incident_number": "string",
    "opened_ts": "timestamp_ntz",
    "resolved_ts": "timestamp_ntz",
    "closed_ts": "timestamp_ntz",
    "severity": "string",
    "assignment_group": "string",
    "short_description": "string",
    "cmdb_ci": "string",
    "close_code": "string",
    "root_cause_category": "string",
    "linked_change_number": "string",
}

CHANGE_REQUEST = {
    "change_number": "string",
    "planned_start_ts": "timestamp_ntz",
    "planned_end_ts": "timestamp_ntz",
    "actual_start_ts": "timestamp_ntz",
    "actual_end_ts": "timestamp_ntz",
    "risk": "string",
    "change_type": "string",
    "implementer_group": "string",
    "outcome": "string",
    "cmdb_ci": "string",
}

ISSUE = {
    "issue_key": "string",
    "issue_type": "string",
    "summary": "string",
    "status": "string",
    "created_ts": "timestamp_ntz",
    "resolved_ts": "timestamp_ntz",
    "assignee": "string",
    "epic_key": "string",
    "component": "string",
    "linked_incident_number": "string",
}

_ARRIVAL_COLUMNS = {"received_ts": "timestamp_ntz"}

SCHEMAS: Mapping[str, Columns] = {
    "sites": SITE,
    "devices": DEVICE,
    "device_exports": {**DEVICE, "exported_ts": "timestamp_ntz"},
    "interfaces": INTERFACE,
    "interface_polls": {**POLL, **_ARRIVAL_COLUMNS},
    "device_health": HEALTH_READING,
    "syslog_events": {**SYSLOG_EVENT, **_ARRIVAL_COLUMNS},
    "incidents": INCIDENT,
    "incident_updates": {"update_id": "bigint", **_ARRIVAL_COLUMNS, **INCIDENT},
    "change_requests": CHANGE_REQUEST,
    "issues": ISSUE,
    "relay_messages": {**RELAY_MESSAGE, **_ARRIVAL_COLUMNS},
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
}

# Columns that must be non-null for a reading to be valid.
REQUIRED_COLUMNS = {
    "interface_polls": ("interface_id", "metric_ts"),
    "device_health": ("device_id", "metric_ts"),
}


class FeedTimeColumns(NamedTuple):
    """Names of a feed's event-time column and, when partitioned, its date partition column."""

    ts: str
    partition: str


TELEMETRY_FEEDS = {
    "interface_polls": FeedTimeColumns("metric_ts", "metric_date"),
    "device_health": FeedTimeColumns("metric_ts", "metric_date"),
    "syslog_events": FeedTimeColumns("event_ts", "event_date"),
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
