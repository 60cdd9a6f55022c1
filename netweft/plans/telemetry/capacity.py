"""Link capacity analysis: congestion, utilization forecasts and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    row_number,
    stddev_samp,
    trunc,
    try_divide,
)

from netweft.functions.times import (
    HOUR,
    MICROSECOND,
    bucket_start,
    hours_between,
    period_index,
)
from netweft.operators.intervals import Intervals, semi_join_intervals
from netweft.operators.joins import fits_broadcast, join_lookup
from netweft.operators.measures import max_measure, count_measure
from netweft.operators.quantiles import nearest_rank_percentile
from netweft.operators.series import find_runs
from netweft.plans.correlation.model import get_severe_incidents
from netweft.plans.inventory.dimension import enrich_devices_with_site
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.availability import MISSED_POLL_GAP
from netweft.plans.telemetry.rollup import compute_performance, aggregate_hourly
from netweft.settings import DEFAULTS, Settings
from netweft.sources.scratch import materialize

# Below this standard deviation, even tiny fluctuations produce extreme z-scores.
_MIN_BASELINE_STDDEV = 0.001
_LATENCY_QUANTILES = {"latency_q50": 0.5, "latency_q95": 0.95, "latency_q99": 0.99}


def busiest_interfaces(
    spark: SparkSession,
    source_dir: str,
    *,
    top: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each region's most congested interfaces per day to identify upgrade candidates."""
    hourly_peak = col("peak_utilization_pct_out")
    partition_cols = ["site_region", "metric_date"]
    interface_cols = ["interface_id", "device_id", "hostname"]
    daily = (
        compute_performance(Staged.open(spark, source_dir))
        .groupBy(*partition_cols, *interface_cols)
        .agg(
            count_if(hourly_peak >= settings.elevated_utilization_pct).alias(
                "elevated_hours"
            ),
            F.max(hourly_peak).alias("peak_utilization"),
            F.sum("total_errors").alias("total_errors"),
        )
        .where(col("peak_utilization").isNotNull())
    )
    # Spark applies the top-N limit within each task before shuffling for the window.
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("elevated_hours"), desc("peak_utilization"), "interface_id"
    )
    rank = row_number().over(rank_window).alias("interface_rank")
    ranked = daily.select(*partition_cols, rank, *daily.drop(*partition_cols).columns)
    return ranked.where(col("interface_rank") <= top)


def circuit_p95_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each circuit's exact monthly p95 outbound utilization across all its interfaces."""
    staged = Staged.open(spark, source_dir)
    circuit_interfaces = staged.interfaces.where(col("circuit_id").isNotNull())
    value_col = "utilization_pct_out"
    group_cols = ["circuit_id", "month_start"]
    counts = materialize(
        staged.polls.where(col(value_col).isNotNull())
        .groupBy(
            "interface_id",
            trunc("metric_date", "month").alias("month_start"),
            value_col,
        )
        .agg(count("*").alias("polls"))
        .join(circuit_interfaces.select("interface_id", "circuit_id"), "interface_id")
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum("polls").alias("reading_count"),
        count_distinct("interface_id").alias("interface_count"),
        F.max(value_col).alias("peak_utilization"),
    )
    p95 = nearest_rank_percentile(
        counts, group_cols, value_col, "polls", percent=95, usual_range=(0, 100)
    )
    return totals.join(p95, group_cols).select(
        *group_cols,
        "reading_count",
        "interface_count",
        col(value_col).alias("p95_utilization"),
        "peak_utilization",
    )


def congestion_episodes(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group consecutive elevated readings into episodes and flag those followed by an incident.

    An incident qualifies if it is severe and opened on the same device after the episode started,
    no later than `settings.lookback` after it ended.
    """
    staged = Staged.open(spark, source_dir)
    is_elevated = col("utilization_pct_out") >= settings.elevated_utilization_pct
    polls = staged.polls.where(col("utilization_pct_out").isNotNull()).withColumn(
        "slot", bucket_start("metric_ts", MISSED_POLL_GAP)
    )
    # A normal reading can split an episode only if it shares a time bucket with an elevated one.
    elevated_buckets = (
        polls.where(is_elevated).select("interface_id", "slot").distinct()
    )
    readings = (
        join_lookup(polls, elevated_buckets, ["interface_id", "slot"], "left_semi")
        .groupBy("interface_id", "metric_ts")
        .agg(F.max("utilization_pct_out").alias("utilization_pct_out"))
    )
    measures = {
        "reading_count": count_measure(),
        "peak_utilization": max_measure("utilization_pct_out"),
    }
    runs = find_runs(
        readings, "interface_id", "metric_ts", is_elevated, MISSED_POLL_GAP, measures
    )
    episodes = materialize(runs.join(staged.monitored_interfaces, "interface_id"))

    correlation_intervals = Intervals(
        episodes,
        start=col("start_ts") + lit(MICROSECOND),
        end=col("end_ts") + lit(settings.lookback),
    )
    incidents = get_severe_incidents(staged, settings)
    matched_episodes = semi_join_intervals(
        incidents, "opened_ts", correlation_intervals, on="device_id"
    ).select("interface_id", "start_ts", lit(True).alias("followed_by_incident"))
    return (
        episodes.select("interface_id", "start_ts", "end_ts", "device_id", *measures)
        .join(matched_episodes, ["interface_id", "start_ts"], "left")
        .fillna({"followed_by_incident": False})
    )


def utilization_anomalies(
    spark: SparkSession,
    source_dir: str,
    *,
    baseline_hours: int = 24,
    min_baseline_hours: int = 12,
    min_z_score: float = 3,
) -> DataFrame:
    """Return hours where an interface's utilization has a high z-score against its trailing baseline."""
    utilization = col("avg_utilization_pct_out")
    baseline_window = (
        Window.partitionBy("interface_id")
        .orderBy(period_index("metric_hour", HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    return (
        _drop_null_utilization(
            _compute_hourly_utilization(Staged.open(spark, source_dir))
        )
        .withColumns(
            {
                "baseline_hours": count(utilization).over(baseline_window),
                "baseline_mean": avg(utilization).over(baseline_window),
                "baseline_stddev": stddev_samp(utilization).over(baseline_window),
            }
        )
        .withColumn(
            "z_score", try_divide(utilization - col("baseline_mean"), "baseline_stddev")
        )
        .where(col("baseline_hours") >= min_baseline_hours)
        .where(col("baseline_stddev") > _MIN_BASELINE_STDDEV)
        .where(col("z_score") > min_z_score)
    )


def utilization_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    horizon_hours: int = 24,
    min_hours: int = 24,
) -> DataFrame:
    """Forecast each interface's utilization with a least-squares fit of its hourly averages."""
    hourly = materialize(_compute_hourly_utilization(Staged.open(spark, source_dir)))
    last_hour = hourly.agg(F.max("metric_hour")).scalar()
    observations = _drop_null_utilization(hourly).withColumn(
        "hours_ahead", hours_between(last_hour, "metric_hour")
    )
    trends = observations.groupBy("interface_id").agg(
        count("*").alias("hours_used"),
        regr_intercept("avg_utilization_pct_out", "hours_ahead").alias("trend_now"),
        regr_slope("avg_utilization_pct_out", "hours_ahead").alias("slope"),
    )
    return trends.where(col("hours_used") >= min_hours).select(
        "interface_id",
        "hours_used",
        "trend_now",
        (last_hour + lit(horizon_hours * HOUR)).alias("forecast_hour"),
        (col("trend_now") + col("slope") * horizon_hours).alias("forecast_utilization"),
    )


def approx_latency_percentiles(
    spark: SparkSession, source_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily latency percentiles by region and device class using mergeable sketches.

    Each estimate's rank error is at most `rank_error` times the number of readings.
    """
    staged = Staged.open(spark, source_dir)
    group_cols = ["site_region", "device_class", "metric_date"]
    estimates = percentile_approx(
        "latency_ms_p95",
        list(_LATENCY_QUANTILES.values()),
        accuracy=round(1 / rank_error),
    )
    quantile_cols = (
        col("estimates")[index].alias(name)
        for index, name in enumerate(_LATENCY_QUANTILES)
    )
    return (
        staged.polls.where(col("latency_ms_p95").isNotNull())
        .join(_get_interface_attributes(staged), "interface_id")
        .groupBy(*group_cols)
        .agg(count("*").alias("reading_count"), estimates.alias("estimates"))
        .select(*group_cols, "reading_count", *quantile_cols)
    )


def _get_interface_attributes(staged: Staged) -> DataFrame:
    """Return region and device class for at least the polled interfaces, broadcast if small enough."""
    enriched = staged.interfaces.join(enrich_devices_with_site(staged), "device_id")
    attributes = materialize(
        enriched.select("interface_id", "site_region", "device_class")
    )
    if fits_broadcast(attributes):
        return broadcast(attributes)
    # Most interfaces are never polled. Filtering them out costs a scan but may avoid a shuffle.
    polled_ids = staged.polls.select("interface_id").distinct()
    attributes = materialize(attributes.join(polled_ids, "interface_id"))
    return broadcast(attributes) if fits_broadcast(attributes) else attributes


def _compute_hourly_utilization(staged: Staged) -> DataFrame:
    return aggregate_hourly(staged.polls).select(
        "interface_id", "metric_hour", "avg_utilization_pct_out"
    )


def _drop_null_utilization(hourly: DataFrame) -> DataFrame:
    return hourly.where(col("avg_utilization_pct_out").isNotNull())
