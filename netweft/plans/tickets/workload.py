"""Ticket workload metrics: open backlog, follow-up issues and repeat incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from netweft.functions.times import HOUR, MICROSECOND, truncate
from netweft.operators.measures import count_measure
from netweft.operators.series import fill_missing_hours, find_sessions
from netweft.plans.correlation.model import get_severe_incidents
from netweft.plans.resolution.resolver import match_devices
from netweft.plans.staging.models import Staged
from netweft.settings import DEFAULTS, Settings


def open_incident_backlog(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open incidents per assignment group at each hour boundary.

    Uses a running sum of deltas (+1 when opened, -1 when resolved), so a ticket that stays open
    for months costs no more to process than any other.
    """
    opened_ts = col("opened_ts")
    resolved_ts = col("resolved_ts")
    incidents = Staged.open(spark, source_dir).incidents.where(opened_ts.isNotNull())
    open_delta = (resolved_ts.isNull() | (resolved_ts > opened_ts)).cast("int")

    def build_delta(ts: Column, delta: Column) -> Column:
        hour_ceiling = truncate(ts - lit(MICROSECOND), "hour") + lit(HOUR)
        return struct(hour_ceiling.alias("date_hour"), delta.alias("change"))

    deltas = array(
        build_delta(opened_ts, open_delta), build_delta(resolved_ts, -open_delta)
    )
    is_severe = col("incident_severity").isin(*settings.severities)
    hourly_deltas = (
        incidents.select("*", inline(deltas))
        .groupBy("assignment_group", "date_hour")
        .agg(
            F.sum("change").alias("open_count"),
            F.sum(when(is_severe, col("change"))).alias("severe_open_count"),
        )
    )
    opened_hours = incidents.select(truncate(opened_ts, "hour").alias("date_hour"))
    cumulative_window = Window.partitionBy("assignment_group").orderBy("date_hour")
    count_cols = ["open_count", "severe_open_count"]
    return (
        fill_missing_hours(
            hourly_deltas, "assignment_group", "date_hour", spanning=opened_hours
        )
        .fillna(0, count_cols)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in count_cols})
    )


def incident_followup_issues(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize linked engineering issues per severe incident, including incidents with no issues."""
    staged = Staged.open(spark, source_dir)
    created_ts = col("created_ts")
    first_issue = F.min(
        struct(created_ts.isNull().alias("undated"), created_ts, "issue_key")
    )
    open_issue_count = count_if(col("resolved_ts").isNull())
    issue_stats = staged.issues.groupBy(
        col("linked_incident_number").alias("incident_number")
    ).agg(
        count("*").alias("issue_count"),
        open_issue_count.alias("open_issue_count"),
        first_issue["issue_key"].alias("first_issue_key"),
        first_issue["created_ts"].alias("first_issue_ts"),
        when(open_issue_count == 0, F.max("resolved_ts")).alias("all_resolved_ts"),
    )
    return (
        get_severe_incidents(staged, settings)
        .select("incident_number", "device_id")
        .join(issue_stats, "incident_number", "left")
        .fillna(0, ["issue_count", "open_issue_count"])
    )


def repeat_incidents(
    spark: SparkSession,
    source_dir: str,
    *,
    quiet_hours: float = 24,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find sessions of two or more incidents on a device, which suggest an unresolved root cause.

    A session ends after `quiet_hours` without a new incident on the device.
    """
    staged = Staged.open(spark, source_dir)
    device_matches = match_devices(staged.incidents, staged.devices)
    measures = {
        "incident_count": count_measure(),
        "severe_count": count_measure(
            col("incident_severity").isin(*settings.severities)
        ),
        "open_count": count_measure(col("is_open")),
    }
    incidents = staged.incidents.join(device_matches, "incident_number")
    sessions = find_sessions(
        incidents, "device_id", "opened_ts", quiet_hours * HOUR, measures
    )
    return sessions.where(col("incident_count") > 1)
