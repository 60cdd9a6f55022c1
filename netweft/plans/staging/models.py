"""The nine staging models. They rename and derive columns but never filter or deduplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from netweft.functions.text import blank_to_null, normalize_name
from netweft.functions.times import minute_boundaries_between
from netweft.sources.raw import RawSources, SourceLocation

SUCCESSFUL_POLL_STATUS = "ok"
# Syslog severities range from 0 (most severe) to 7. Values at or below this one are critical.
CRITICAL_SEVERITY = 3


def clean_sites(sites: DataFrame) -> DataFrame:
    """Prefix `tier` and `timezone` with `site_` to avoid ambiguity when joined to devices."""
    return sites.withColumnsRenamed({"tier": "site_tier", "timezone": "site_timezone"})


def clean_devices(devices: DataFrame) -> DataFrame:
    """Normalize `hostname` and `fqdn` once, so that all match rules compare them consistently."""
    return devices.withColumns(
        {name: normalize_name(name) for name in ("hostname", "fqdn")}
    )


def clean_interfaces(interfaces: DataFrame) -> DataFrame:
    """Rename `if_*` to `interface_*` and convert blank descriptions, which are common, to null."""
    cleaned = interfaces.withColumn("if_description", blank_to_null("if_description"))
    return cleaned.withColumnsRenamed(
        {"if_name": "interface_name", "if_description": "interface_description"}
    )


def clean_polls(polls: DataFrame) -> DataFrame:
    """Add the poll date and a success flag, which is null if the status is null."""
    with_date = _insert_columns_after(
        polls, "metric_ts", metric_date=col("metric_ts").cast("date")
    )
    is_successful = col("poll_status") == SUCCESSFUL_POLL_STATUS
    return with_date.drop("received_ts").withColumn("is_successful_poll", is_successful)


def clean_health(readings: DataFrame) -> DataFrame:
    """Add the date of each reading."""
    return _insert_columns_after(
        readings, "metric_ts", metric_date=col("metric_ts").cast("date")
    )


def clean_syslog(events: DataFrame) -> DataFrame:
    """Flag critical events. Unparsed events have no severity, so their flag is null."""
    is_critical = col("severity") <= CRITICAL_SEVERITY
    flagged = _insert_columns_after(events, "severity", is_critical_event=is_critical)
    return flagged.drop("received_ts").withColumnRenamed("severity", "syslog_severity")


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Add the opened date, minutes to resolve, open flag and normalized configuration item."""
    enriched = _insert_columns_after(
        incidents,
        "closed_ts",
        opened_date=col("opened_ts").cast("date"),
        minutes_to_resolve=minute_boundaries_between("opened_ts", "resolved_ts"),
        is_open=col("resolved_ts").isNull(),
    )
    return _with_clean_ci(enriched).withColumnRenamed("severity", "incident_severity")


def clean_changes(changes: DataFrame) -> DataFrame:
    """Add the effective start and end times, each falling back from actual to planned."""
    enriched = _insert_columns_after(
        changes,
        "actual_end_ts",
        effective_start_ts=coalesce("actual_start_ts", "planned_start_ts"),
        effective_end_ts=coalesce("actual_end_ts", "planned_end_ts"),
    )
    return _with_clean_ci(enriched).withColumnsRenamed(
        {"risk": "change_risk", "outcome": "change_outcome"}
    )


def clean_issues(issues: DataFrame) -> DataFrame:
    """Return issues unchanged. They are staged so that every source has a view."""
    return issues


# Maps each staging model to its raw source and cleaning function.
STAGING_MODELS: Mapping[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "stage_site": ("sites", clean_sites),
    "stage_device": ("devices", clean_devices),
    "stage_interface": ("interfaces", clean_interfaces),
    "stage_interface_metric": ("interface_polls", clean_polls),
    "stage_device_health": ("device_health", clean_health),
    "stage_syslog_event": ("syslog_events", clean_syslog),
    "stage_incident": ("incidents", clean_incidents),
    "stage_change_request": ("change_requests", clean_changes),
    "stage_issue": ("issues", clean_issues),
}


class Staged:
    """The staging models for one set of raw sources. Each source is loaded on first access."""

    def __init__(self, raw: RawSources) -> None:
        self.raw = raw
        self._models: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: SourceLocation) -> Staged:
        return cls(RawSources(spark, location))

    def model(self, name: str) -> DataFrame:
        if name not in self._models:
            source, clean_fn = STAGING_MODELS[name]
            self._models[name] = clean_fn(self.raw[source])
        return self._models[name]

    @property
    def sites(self) -> DataFrame:
        return self.model("stage_site")

    @property
    def devices(self) -> DataFrame:
        return self.model("stage_device")

    @property
    def interfaces(self) -> DataFrame:
        return self.model("stage_interface")

    @property
    def polls(self) -> DataFrame:
        return self.model("stage_interface_metric")

    @property
    def health(self) -> DataFrame:
        return self.model("stage_device_health")

    @property
    def syslog(self) -> DataFrame:
        return self.model("stage_syslog_event")

    @property
    def incidents(self) -> DataFrame:
        return self.model("stage_incident")

    @property
    def changes(self) -> DataFrame:
        return self.model("stage_change_request")

    @property
    def issues(self) -> DataFrame:
        return self.model("stage_issue")

    @property
    def monitored_interfaces(self) -> DataFrame:
        """The `interface_id` and `device_id` of interfaces with monitoring enabled."""
        return self.interfaces.where("is_monitored").select("interface_id", "device_id")


def _insert_columns_after(
    df: DataFrame, after_col: str, **new_cols: Column
) -> DataFrame:
    existing_cols = df.columns
    position = existing_cols.index(after_col) + 1
    aliased_cols = (column.alias(name) for name, column in new_cols.items())
    return df.select(
        *existing_cols[:position], *aliased_cols, *existing_cols[position:]
    )


def _with_clean_ci(tickets: DataFrame) -> DataFrame:
    cleaned = _insert_columns_after(
        tickets, "cmdb_ci", cmdb_ci_clean=normalize_name("cmdb_ci")
    )
    return cleaned.withColumnRenamed("cmdb_ci", "cmdb_ci_raw")
