"""Correlation diagnostics: telemetry coverage, signal strength and lookback sensitivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from netweft.functions.numbers import percentage
from netweft.functions.times import HOUR, MICROSECOND, bucket_start
from netweft.operators.joins import join_lookup
from netweft.operators.lookback import Windows
from netweft.operators.measures import combine_aggregates, partial_aggregates
from netweft.operators.series import join_as_of
from netweft.plans.correlation.model import (
    utilization_measures,
    mean_utilization,
    build_monitored_poll_events,
    poll_precursors,
    build_lookback_windows,
    get_severe_incidents,
    syslog_precursors,
    with_elevated_flag,
    with_precursors,
)
from netweft.plans.staging.models import Staged
from netweft.settings import DEFAULTS, Settings
from netweft.sources.scratch import materialize

_PEAK_UTILIZATION_COLUMN = "peak_util_out_prior_window"


def telemetry_coverage(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of severe incidents with a utilization reading in their lookback window."""
    total_count = count("*")
    covered_count = count(_PEAK_UTILIZATION_COLUMN)
    return _measure_incident_precursors(Staged.open(spark, source_dir), settings).agg(
        total_count.alias("rows_total"),
        covered_count.alias("with_telemetry"),
        percentage(covered_count, total_count, 1).alias("pct_with_telemetry"),
    )


def telemetry_gap_reasons(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the gap reason and last prior reading time for severe incidents without readings."""
    staged = Staged.open(spark, source_dir)
    monitored = staged.monitored_interfaces
    uncovered = join_lookup(
        _measure_incident_precursors(staged, settings).where(
            col(_PEAK_UTILIZATION_COLUMN).isNull()
        ),
        monitored.select("device_id", lit(True).alias("is_monitored")).distinct(),
        ["device_id"],
        "left",
    )
    # The target reading is followed by a full lookback window with no readings, so it must be the
    # last in its lookback-sized bucket. The as-of join can skip all other readings.
    bucket = bucket_start("metric_ts", settings.lookback).alias("bucket")
    reading_ts = when(col("utilization_pct_out").isNotNull(), col("metric_ts"))
    buckets = materialize(
        staged.polls.groupBy("interface_id", bucket).agg(
            F.min("metric_ts").alias("first_poll_ts"),
            F.max(reading_ts).alias("last_reading_ts"),
        )
    )
    opened_ts = col("opened_ts")
    first_poll_ts = buckets.agg(F.min("first_poll_ts")).scalar()
    reason = (
        when(opened_ts.isNull(), "no_opened_time")
        .when(col("is_monitored").isNull(), "no_monitored_interface")
        .when(opened_ts <= first_poll_ts, "before_telemetry")
        .when(col("failed_polls_prior_window").isNull(), "no_polls")
        .otherwise("no_readings")
    )
    gap_reasons = uncovered.select(
        "incident_number",
        "device_id",
        reason.alias("gap_reason"),
        (opened_ts - lit(MICROSECOND)).alias("just_before"),
    )
    last_readings = (
        buckets.where(col("last_reading_ts").isNotNull())
        .join(monitored, "interface_id")
        .groupBy("device_id", "bucket")
        .agg(F.max("last_reading_ts").alias("last_reading_ts"))
        .drop("bucket")
    )
    return join_as_of(
        materialize(gap_reasons),
        "just_before",
        materialize(last_readings),
        "last_reading_ts",
        on=["device_id"],
    ).drop("just_before")


def precursor_signal(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare utilization and errors before incidents with and without elevated utilization.

    Incidents are weighted equally, regardless of their poll count.
    """
    precursors = _measure_incident_precursors(Staged.open(spark, source_dir), settings)
    return (
        with_elevated_flag(
            precursors.where(col(_PEAK_UTILIZATION_COLUMN).isNotNull()), settings
        )
        .groupBy("had_elevated_utilization")
        .agg(
            count("*").alias("incidents"),
            F.round(avg("avg_util_out_prior_window"), 1).alias("avg_util"),
            F.round(avg("errors_prior_window")).alias("avg_errors"),
        )
    )


def precursor_lift(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the ratio of utilization before each severe incident to its device's baseline.

    The baseline uses all polls outside the lookback windows of the device's severe incidents.
    """
    staged = Staged.open(spark, source_dir)
    windows = build_lookback_windows(get_severe_incidents(staged, settings), settings)
    polls = build_monitored_poll_events(staged, utilization_measures())
    window_stats = windows.aggregate(polls).where(col("load_readings") > 0)
    window_stats = window_stats.select(
        "incident_number", "device_id", mean_utilization().alias("window_avg")
    )
    baselines = (
        windows.exclude(polls)
        .groupBy("interface_id")
        .agg(*partial_aggregates(polls.measures))
        .join(staged.monitored_interfaces, "interface_id")
        .groupBy("device_id")
        .agg(*combine_aggregates(polls.measures))
    )
    return join_lookup(window_stats, baselines, ["device_id"], "left").select(
        *window_stats.columns,
        coalesce("load_readings", lit(0)).alias("baseline_polls"),
        mean_utilization().alias("baseline_avg"),
        try_divide("window_avg", mean_utilization()).alias("lift"),
    )


def lookback_sensitivity(
    spark: SparkSession,
    source_dir: str,
    *,
    hours: Sequence[int] = (1, 2, 6),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each severe incident's precursor metrics for several lookbacks in a single pass."""
    staged = Staged.open(spark, source_dir)
    lookback_hours = explode(lit(sorted(set(hours)))).alias("lookback_hours")
    incident_lookbacks = get_severe_incidents(staged, settings).select(
        "incident_number", "device_id", "opened_ts", lookback_hours
    )
    duration = lit(HOUR) * col("lookback_hours")
    windows = Windows(
        incident_lookbacks,
        "device_id",
        "opened_ts",
        min(hours) * HOUR,
        own_length=duration,
    )
    precursors = with_precursors(
        windows, poll_precursors(staged), syslog_precursors(staged)
    )
    return with_elevated_flag(precursors, settings).select(
        "incident_number",
        "lookback_hours",
        "avg_util_out_prior_window",
        _PEAK_UTILIZATION_COLUMN,
        "errors_prior_window",
        "failed_polls_prior_window",
        "syslog_events_prior_window",
        "critical_events_prior_window",
        "had_elevated_utilization",
    )


def _measure_incident_precursors(staged: Staged, settings: Settings) -> DataFrame:
    windows = build_lookback_windows(get_severe_incidents(staged, settings), settings)
    return with_precursors(windows, poll_precursors(staged))
