"""Change impact analysis: incidents during changes, and utilization before and after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from netweft.functions.times import HOUR, MICROSECOND
from netweft.operators.intervals import (
    join_interval_aggregates,
    join_intervals,
    semi_join_intervals,
)
from netweft.operators.joins import full_outer_join_all
from netweft.operators.lookback import Windows
from netweft.operators.measures import count_measure, total
from netweft.plans.correlation.model import (
    utilization_measures,
    mean_utilization,
    build_monitored_poll_events,
    find_overlapping_changes,
    get_severe_incidents,
)
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.rollup import poll_errors
from netweft.plans.tickets.change_windows import (
    join_device_aliases,
    change_windows,
    get_device_aliases,
)
from netweft.settings import DEFAULTS, Settings
from netweft.sources.scratch import materialize

UNSUCCESSFUL_OUTCOMES = ("backed_out", "failed")


def change_overlap(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per severe incident that opened during a change."""
    staged = Staged.open(spark, source_dir)
    return find_overlapping_changes(get_severe_incidents(staged, settings), staged)


def change_window_matches(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the changes in progress when each severe incident opened, flagging the linked one."""
    staged = Staged.open(spark, source_dir)
    links = staged.incidents.select("incident_number", "linked_change_number")
    incidents = get_severe_incidents(staged, settings).join(links, "incident_number")
    incident_aliases = join_device_aliases(incidents, staged.devices)
    windows = change_windows(staged.changes)
    matches = join_intervals(
        incident_aliases, "opened_ts", windows, "cmdb_ci_clean", overlapping=True
    )
    return matches.select(
        "incident_number",
        "change_number",
        "device_id",
        "opened_ts",
        "effective_start_ts",
        "effective_end_ts",
        "change_type",
        "change_risk",
        "change_outcome",
        col("linked_change_number").eqNullSafe(col("change_number")).alias("is_linked"),
    )


def change_scorecard(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score implementer groups by how often their changes fail, overrun or overlap an incident.

    Matching changes and incidents are counted separately to avoid a many-to-many join.
    """
    staged = Staged.open(spark, source_dir)
    group_cols = ["implementer_group", "change_type", "change_risk"]
    incident_aliases = join_device_aliases(
        get_severe_incidents(staged, settings), staged.devices
    )
    windows = change_windows(
        staged.changes.select(
            "change_number",
            *group_cols,
            "cmdb_ci_clean",
            "effective_start_ts",
            "effective_end_ts",
        )
    )
    matched_changes = semi_join_intervals(
        incident_aliases, "opened_ts", windows, "cmdb_ci_clean"
    )
    matched_incidents = join_interval_aggregates(
        incident_aliases,
        "opened_ts",
        windows,
        "cmdb_ci_clean",
        {"changes": count_measure()},
        by=group_cols,
    )
    change_stats = staged.changes.groupBy(*group_cols).agg(
        count("*").alias("change_count"),
        count_if(col("change_outcome").isin(*UNSUCCESSFUL_OUTCOMES)).alias(
            "unsuccessful_count"
        ),
        count_if(col("actual_end_ts") > col("planned_end_ts")).alias("overrun_count"),
    )
    matched_change_counts = matched_changes.groupBy(*group_cols).agg(
        count("*").alias("with_incident_count")
    )
    incident_counts = matched_incidents.groupBy(*group_cols).agg(
        count_distinct("incident_number").alias("incident_count")
    )
    return (
        full_outer_join_all(
            [change_stats, matched_change_counts, incident_counts], group_cols
        )
        .fillna(0, ["with_incident_count", "incident_count"])
        .withColumn("incident_rate", col("with_incident_count") / col("change_count"))
    )


def change_telemetry_impact(
    spark: SparkSession, source_dir: str, *, window_hours: float = 1
) -> DataFrame:
    """Compare a device's utilization and errors immediately before and after each change."""
    staged = Staged.open(spark, source_dir)
    duration = window_hours * HOUR
    start = col("effective_start_ts")
    end = col("effective_end_ts")
    monitored = staged.monitored_interfaces.select("device_id").distinct()
    polled_devices = staged.devices.join(monitored, "device_id")
    window_ends = (
        staged.changes.where(start <= end)
        .join(get_device_aliases(polled_devices), "cmdb_ci_clean")
        # Shift by a microsecond so the "after" window covers (end, end + duration].
        .withColumns({"before": start, "after": end + lit(duration + MICROSECOND)})
        .unpivot(
            ["change_number", "device_id"], ["before", "after"], "side", "window_end"
        )
    )
    windows = Windows(materialize(window_ends), "device_id", "window_end", duration)
    measures = {
        **utilization_measures(),
        "polls": count_measure(),
        "errors": total(poll_errors()),
    }

    def pivot_by_side(name: str, value: Column) -> list[Column]:
        return [
            F.max(when(col("side") == side, value)).alias(f"{name}_{side}")
            for side in ("before", "after")
        ]

    return (
        windows.aggregate(build_monitored_poll_events(staged, measures))
        .where(col("polls") > 0)
        .groupBy("change_number", "device_id")
        .agg(
            *pivot_by_side("polls", col("polls")),
            *pivot_by_side("avg_util", mean_utilization()),
            *pivot_by_side("errors", col("errors")),
        )
        .fillna(0, ["polls_before", "polls_after"])
    )
