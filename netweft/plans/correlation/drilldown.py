"""Per-incident drilldowns by interface, syslog message type and device health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from netweft.operators.lookback import Events, Windows
from netweft.operators.measures import max_measure, min_measure, count_measure, total
from netweft.plans.correlation.model import (
    build_syslog_events,
    utilization_measures,
    mean_utilization,
    build_monitored_poll_events,
    build_lookback_windows,
    get_severe_incidents,
)
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.health import health_measures
from netweft.plans.telemetry.rollup import poll_errors, poll_failed
from netweft.settings import DEFAULTS, Settings


def precursor_telemetry(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each severe incident's lookback window by interface, ranked by peak utilization."""
    staged = Staged.open(spark, source_dir)
    windows = _build_lookback_windows(staged, settings)
    measures = {
        **utilization_measures(),
        "poll_count": count_measure(),
        "failed_poll_count": count_measure(poll_failed()),
        "peak_util_out": max_measure("utilization_pct_out"),
        "total_errors": total(poll_errors()),
    }
    rank_window = Window.partitionBy("incident_number").orderBy(
        desc_nulls_last("peak_util_out"), "interface_id"
    )
    return windows.break_down(
        build_monitored_poll_events(staged, measures), by=["interface_id"]
    ).select(
        "incident_number",
        "interface_id",
        "poll_count",
        "failed_poll_count",
        mean_utilization().alias("avg_util_out"),
        "peak_util_out",
        "total_errors",
        row_number().over(rank_window).alias("interface_rank"),
    )


def precursor_syslog(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the device's syslog by message type over each severe incident's lookback window."""
    staged = Staged.open(spark, source_dir)
    windows = _build_lookback_windows(staged, settings)
    group_cols = ["facility", "mnemonic"]
    measures = {
        "event_count": count_measure(),
        "critical_count": count_measure(col("is_critical_event")),
        "worst_severity": min_measure("syslog_severity"),
        "first_event_ts": min_measure("event_ts"),
        "last_event_ts": max_measure("event_ts"),
    }
    message_stats = windows.break_down(
        build_syslog_events(staged, measures), by=group_cols
    )
    return message_stats.select("incident_number", *group_cols, *measures)


def incident_health_correlation(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report a device's worst CPU, memory, temperature, fan and routing state before incidents."""
    staged = Staged.open(spark, source_dir)
    windows = _build_lookback_windows(staged, settings)
    measures = health_measures()
    health_stats = windows.aggregate(
        Events(staged.health, "device_id", "metric_ts", measures)
    )
    return health_stats.select("incident_number", "device_id", *measures)


def _build_lookback_windows(staged: Staged, settings: Settings) -> Windows:
    incidents = get_severe_incidents(staged, settings)
    return build_lookback_windows(
        incidents.select("incident_number", "device_id", "opened_ts"), settings
    )
