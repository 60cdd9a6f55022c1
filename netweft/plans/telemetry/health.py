"""Hourly rollup and reboot detection for device health readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from netweft.functions.times import HOUR, bucket_start
from netweft.operators.intervals import join_interval_aggregates
from netweft.operators.measures import (
    Measures,
    max_measure,
    min_measure,
    partial_aggregates,
    count_measure,
)
from netweft.operators.series import find_transitions
from netweft.plans.inventory.dimension import enrich_devices_with_site
from netweft.plans.staging.models import Staged
from netweft.plans.tickets.change_windows import join_device_aliases, change_windows
from netweft.sources.scratch import materialize

HEALTHY_FAN_STATE = "ok"


def health_measures() -> Measures:
    """Return the count and worst-case measures for a group of health readings."""
    return {
        "reading_count": count_measure(),
        "peak_cpu_pct": max_measure("cpu_pct"),
        "peak_memory_pct": max_measure("memory_pct"),
        "peak_temperature_c": max_measure("temperature_c"),
        "min_bgp_peers": min_measure("bgp_peers_established"),
        "min_uptime_seconds": min_measure("uptime_seconds"),
        "fan_fault_count": count_measure(col("fan_state") != HEALTHY_FAN_STATE),
    }


def device_health_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate health readings by hour for known devices, enriched with class, team and region."""
    staged = Staged.open(spark, source_dir)
    hourly = staged.health.groupBy(
        "device_id", bucket_start("metric_ts", HOUR).alias("metric_hour")
    ).agg(avg("cpu_pct").alias("avg_cpu_pct"), *partial_aggregates(health_measures()))
    return hourly.join(enrich_devices_with_site(staged), "device_id").select(
        "device_id",
        "metric_hour",
        "device_class",
        "owning_team",
        "site_region",
        "reading_count",
        "avg_cpu_pct",
        "peak_cpu_pct",
        "peak_memory_pct",
        "peak_temperature_c",
        "min_bgp_peers",
        "fan_fault_count",
    )


def device_reboots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect reboots from decreases in uptime and flag those within a change window."""
    staged = Staged.open(spark, source_dir)
    key_cols = ["device_id", "metric_ts"]
    uptimes = (
        staged.health.where(col("uptime_seconds").isNotNull())
        .groupBy(*key_cols)
        .agg(F.min("uptime_seconds").alias("uptime_seconds"))
    )
    uptime_decreased = col("uptime_seconds") < col("previous.uptime_seconds")
    reboots = materialize(
        find_transitions(
            uptimes, "device_id", "metric_ts", ["uptime_seconds"], uptime_decreased
        ).select(
            *uptimes.columns,
            col("previous.metric_ts").alias("previous_ts"),
            col("previous.uptime_seconds").alias("previous_uptime_seconds"),
        )
    )
    change_matches = join_interval_aggregates(
        join_device_aliases(reboots.select(*key_cols), staged.devices),
        "metric_ts",
        change_windows(staged.changes),
        on="cmdb_ci_clean",
        measures={"changes": count_measure()},
    )
    planned_reboots = change_matches.select(
        *key_cols, lit(True).alias("during_change")
    ).distinct()
    return reboots.join(planned_reboots, key_cols, "left").fillna(
        {"during_change": False}
    )
