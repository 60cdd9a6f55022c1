"""Predefined metric reports, computed from the sources without requiring a built warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from netweft.operators.joins import full_outer_join_all
from netweft.plans.correlation.model import (
    correlate_incidents,
    find_overlapping_changes,
    get_severe_incidents,
    with_overlapping_changes,
)
from netweft.plans.inventory.dimension import enrich_devices_with_site
from netweft.plans.metrics.definitions import (
    DEVICE_DIMENSIONS,
    DEVICE_METRICS,
    INCIDENT_METRICS,
    INTERFACE_METRICS,
    Metrics,
)
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.rollup import compute_performance
from netweft.settings import DEFAULTS, Settings


def device_metrics(staged: Staged) -> Metrics:
    """Bind the device count metric to the current inventory."""
    devices = enrich_devices_with_site(staged)
    return Metrics(DEVICE_METRICS, devices, devices)


def interface_metrics(staged: Staged) -> Metrics:
    """Bind the interface metrics to the hourly rollup of the polls."""
    return Metrics(
        INTERFACE_METRICS, compute_performance(staged), enrich_devices_with_site(staged)
    )


def ticket_metrics(
    staged: Staged, settings: Settings, metric_names: Sequence[str] | None = None
) -> Metrics:
    """Build the incident metrics without telemetry, which is only needed for one dimension."""
    incidents = get_severe_incidents(staged, settings)
    incidents = with_overlapping_changes(
        incidents, find_overlapping_changes(incidents, staged)
    )
    return Metrics(
        INCIDENT_METRICS, incidents, enrich_devices_with_site(staged), metric_names
    )


def metric_totals(
    spark: SparkSession,
    source_dir: str,
    *,
    where: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report all nine metrics in one row, for the whole network or devices matching `where`."""
    staged = Staged.open(spark, source_dir)
    marts = (
        device_metrics(staged),
        interface_metrics(staged),
        ticket_metrics(staged, settings),
    )
    return full_outer_join_all([mart.where(where).by() for mart in marts], keys=[])


def device_count_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count devices by each device dimension and by installation month."""
    devices = device_metrics(Staged.open(spark, source_dir))
    month = substring_index(col("period_start").cast("date").cast("string"), "-", 2)
    monthly = devices.by(grains=["month"]).select(
        lit("installed_at"), month, "device_count"
    )
    return devices.by_each(DEVICE_DIMENSIONS).union(monthly)


def interface_metrics_by_dimension(
    spark: SparkSession,
    source_dir: str,
    *,
    dimensions: Sequence[str] = ("site_region", "device_class", "owning_team"),
    grains: Sequence[str] = ("hour", "day", "week"),
    where: str | None = None,
) -> DataFrame:
    """Report peak utilization and total errors by the given dimensions, at each grain."""
    return (
        interface_metrics(Staged.open(spark, source_dir))
        .where(where)
        .by(dimensions, grains)
    )


def incident_metrics_by_dimension(
    spark: SparkSession,
    source_dir: str,
    *,
    metrics: Sequence[str] | None = None,
    dimensions: Sequence[str] = INCIDENT_METRICS.dimensions,
    where: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the incident metrics by each incident and device dimension separately."""
    staged = Staged.open(spark, source_dir)
    incidents = correlate_incidents(
        get_severe_incidents(staged, settings), staged, settings
    )
    incident_metrics = Metrics(
        INCIDENT_METRICS, incidents, enrich_devices_with_site(staged), metrics
    )
    return incident_metrics.where(where).by_each(dimensions)


def incident_metrics_by_time(
    spark: SparkSession,
    source_dir: str,
    *,
    grains: Sequence[str] = INCIDENT_METRICS.grains,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the incident metrics over time per region, at each grain."""
    trend = ticket_metrics(Staged.open(spark, source_dir), settings).by(
        ["site_region"], grains
    )
    return trend.withColumn("period_start", col("period_start").cast("date"))


def incident_metrics_cube(
    spark: SparkSession,
    source_dir: str,
    *,
    where: str | None = "environment = 'prod'",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the incident metrics with every subtotal over region, device class and severity."""
    incidents = ticket_metrics(Staged.open(spark, source_dir), settings).where(where)
    return incidents.cube(["site_region", "device_class", "incident_severity"])


def cross_fact_metrics(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join incident and interface metrics by site and day.

    Each mart is aggregated before the join to avoid fan-out.
    """
    staged = Staged.open(spark, source_dir)
    marts = (
        ticket_metrics(staged, settings, ["incident_count", "mean_time_to_resolve"]),
        interface_metrics(staged),
    )
    daily = [
        mart.by(["site_code"], ["day"])
        .withColumn("metric_date", col("period_start").cast("date"))
        .drop("grain", "period_start")
        for mart in marts
    ]
    return full_outer_join_all(daily, ["site_code", "metric_date"]).fillna(
        {"incident_count": 0}
    )
