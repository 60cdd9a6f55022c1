"""Correlate severe incidents with preceding device telemetry and syslog, and in-progress changes.

If a device has no polls or no syslog in the window, those columns are null rather than zero, to
distinguish missing data from an absence of problems.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from netweft.functions.times import timestamp
from netweft.operators.intervals import join_interval_aggregates
from netweft.operators.lookback import Events, Windows
from netweft.operators.measures import (
    Measures,
    combine_aggregates,
    max_measure,
    min_measure,
    count_measure,
    total,
)
from netweft.plans.resolution.resolver import with_resolved_device
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.rollup import poll_errors, poll_failed
from netweft.plans.tickets.change_windows import join_device_aliases, change_windows
from netweft.settings import DEFAULTS, Settings
from netweft.sources.scratch import materialize, scratch_scope
from netweft.sources.tables import Table, TableSpec, Warehouse

# Daily ticket volume is far lower than poll volume, so partition by month and cluster by day.
CORRELATION = TableSpec(
    "incident_telemetry_correlation",
    keys=("incident_number",),
    cluster_by="opened_date",
    partition_by="opened_month",
    grain="month",
    rows_move=True,
)

_INCIDENT_COLUMNS = (
    "incident_number",
    "device_id",
    "match_method",
    "opened_ts",
    "resolved_ts",
    "opened_date",
    "minutes_to_resolve",
    "is_open",
    "incident_severity",
    "assignment_group",
    "short_description",
)


def get_severe_incidents(
    staged: Staged, settings: Settings = DEFAULTS, resolved: DataFrame | None = None
) -> DataFrame:
    """Return the incidents that have a configured severity and are matched to a device.

    Devices come from `resolved` if the resolution model has already been built. The result is
    materialized eagerly because every caller reads it several times.
    """
    severe = staged.incidents.where(col("incident_severity").isin(*settings.severities))
    if resolved is None:
        matched = with_resolved_device(severe, staged.devices)
    else:
        matched = severe.join(
            resolved.drop("opened_ts", "cmdb_ci_raw"), "incident_number"
        )
    return materialize(
        matched.where(col("device_id").isNotNull()).select(*_INCIDENT_COLUMNS)
    )


def build_lookback_windows(incidents: DataFrame, settings: Settings) -> Windows:
    """Build the half-open window `[opened_ts - lookback, opened_ts)` for each incident."""
    return Windows(incidents, "device_id", "opened_ts", settings.lookback)


def build_monitored_poll_events(
    staged: Staged, measures: Measures, count_as: str | None = None
) -> Events:
    """Build device-level events from the polls of each device's monitored interfaces."""
    interfaces = staged.monitored_interfaces
    return Events(
        staged.polls, "interface_id", "metric_ts", measures, interfaces, count_as
    )


def build_syslog_events(staged: Staged, measures: Measures) -> Events:
    """Build device-level events from syslog rows, including duplicate deliveries."""
    return Events(staged.syslog, "device_id", "event_ts", measures)


def utilization_measures() -> Measures:
    """Return the sum and count for `mean_utilization`, since means cannot be re-aggregated."""
    reading = col("utilization_pct_out")
    return {
        "load_sum": total(reading),
        "load_readings": count_measure(reading.isNotNull()),
    }


def mean_utilization() -> Column:
    """Compute the mean outbound utilization from the results of `utilization_measures`."""
    return try_divide("load_sum", "load_readings")


def poll_precursors(staged: Staged, count_interfaces: bool = False) -> Events:
    """Build poll events with precursor measures. `count_interfaces` doubles the work per poll."""
    measures = {
        **utilization_measures(),
        "peak_util_out_prior_window": max_measure("utilization_pct_out"),
        "errors_prior_window": total(poll_errors()),
        "peak_latency_p95_prior_window": max_measure("latency_ms_p95"),
        "peak_loss_prior_window": max_measure("packet_loss_pct"),
        "failed_polls_prior_window": count_measure(poll_failed()),
    }
    count_as = "monitored_interfaces_observed" if count_interfaces else None
    return build_monitored_poll_events(staged, measures, count_as)


def syslog_precursors(staged: Staged) -> Events:
    """Build syslog events with measures for message volume and severity."""
    measures = {
        "syslog_events_prior_window": count_measure(),
        "critical_events_prior_window": count_measure(col("is_critical_event")),
        "worst_severity_prior_window": min_measure("syslog_severity"),
    }
    return build_syslog_events(staged, measures)


def with_precursors(windows: Windows, *sources: Events) -> DataFrame:
    """Aggregate `poll_precursors` and any additional sources over each window."""
    return (
        windows.aggregate(*sources)
        .withColumn("load_sum", mean_utilization())
        .withColumnRenamed("load_sum", "avg_util_out_prior_window")
        .drop("load_readings")
    )


def find_overlapping_changes(incidents: DataFrame, staged: Staged) -> DataFrame:
    """Return one row per incident that opened while a change to its device was in progress.

    Number, type and risk are each the lexicographic maximum over those changes, so they may come
    from different changes when several overlap.
    """
    measures = {
        f"overlapping_{name}": max_measure(name)
        for name in ("change_number", "change_type", "change_risk")
    }
    incident_aliases = join_device_aliases(incidents, staged.devices)
    overlaps = join_interval_aggregates(
        incident_aliases,
        "opened_ts",
        change_windows(staged.changes),
        "cmdb_ci_clean",
        measures,
    )
    return overlaps.groupBy("incident_number").agg(*combine_aggregates(measures))


def with_overlapping_changes(incidents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Join `find_overlapping_changes` output and add a non-null `opened_during_change_window`."""
    joined = incidents.join(overlaps, "incident_number", "left")
    during_change = col("overlapping_change_number").isNotNull()
    return joined.withColumn("opened_during_change_window", during_change)


def with_elevated_flag(df: DataFrame, settings: Settings) -> DataFrame:
    """Add `had_elevated_utilization`, which is null when there are no utilization readings."""
    is_elevated = col("peak_util_out_prior_window") >= settings.elevated_utilization_pct
    return df.withColumn("had_elevated_utilization", is_elevated)


def correlate_incidents(
    incidents: DataFrame, staged: Staged, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the correlation rows for the given severe incidents.

    Polls, syslog and changes are each aggregated before they are joined, to avoid fan-out.
    """
    sources = poll_precursors(staged, count_interfaces=True), syslog_precursors(staged)
    precursors = with_precursors(build_lookback_windows(incidents, settings), *sources)
    changes = find_overlapping_changes(incidents, staged)
    return with_elevated_flag(with_overlapping_changes(precursors, changes), settings)


def correlate_batch(
    incidents: DataFrame, staged: Staged, settings: Settings
) -> DataFrame:
    """Run `correlate_incidents` on a small batch, reading only the telemetry periods it needs."""
    periods = build_lookback_windows(incidents, settings).periods()
    pruned_sources = staged.raw.during(periods, "interface_polls", "syslog_events")
    return correlate_incidents(incidents, Staged(pruned_sources), settings)


def refresh_correlation(
    warehouse: Warehouse,
    staged: Staged,
    settings: Settings = DEFAULTS,
    full_refresh: bool = False,
    resolved: DataFrame | None = None,
) -> Table:
    """Incrementally load the incidents that opened after the table's high-water mark.

    Existing rows are not reprocessed, so backdated tickets and later resolutions require a full
    refresh. The streaming version of this model handles both.
    """
    table = warehouse.table(CORRELATION)
    high_water_mark = None if full_refresh else table.high_water_mark("opened_ts")
    with scratch_scope(warehouse.spark):
        if high_water_mark is None:
            df = correlate_incidents(
                get_severe_incidents(staged, settings, resolved), staged, settings
            )
        else:
            new_incidents = get_severe_incidents(
                _filter_opened_after(staged, high_water_mark), settings, resolved
            )
            df = correlate_batch(new_incidents, staged, settings)
        return table.replace(df) if full_refresh else table.merge(df)


def incident_scope(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the incidents in scope for correlation: severe incidents matched to a device."""
    return get_severe_incidents(Staged.open(spark, source_dir), settings)


def incident_telemetry_correlation(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a full refresh of the incident correlation table and return its contents."""
    warehouse = Warehouse(spark, warehouse_dir)
    staged = Staged.open(spark, source_dir)
    return refresh_correlation(warehouse, staged, settings, full_refresh=True).read()


def _filter_opened_after(staged: Staged, high_water_mark: datetime) -> Staged:
    new_incidents = staged.raw["incidents"].where(
        col("opened_ts") > timestamp(high_water_mark)
    )
    return Staged(staged.raw.replacing(incidents=new_incidents))
