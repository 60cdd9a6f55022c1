"""The device dimension: one row per device, with site attributes and interface counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from netweft.plans.staging.models import Staged
from netweft.sources.tables import TableSpec, Warehouse

DEVICE_DIMENSION = TableSpec("dim_device", keys=("device_id",))


def enrich_devices_with_site(staged: Staged) -> DataFrame:
    """Add site attributes to each device, leaving them null if the site is unknown."""
    sites = staged.sites.withColumnsRenamed(
        {name: f"site_{name}" for name in ("city", "region", "country")}
    )
    device_columns = staged.devices.drop("site_code", "last_modified_ts").columns
    return staged.devices.join(sites, "site_code", "left").select(
        *device_columns, *sites.columns
    )


def count_interfaces(interfaces: DataFrame) -> DataFrame:
    """Count total and monitored interfaces for each device ID that has interfaces."""
    return (
        interfaces.where(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            count("*").alias("interface_count"),
            count_if("is_monitored").alias("monitored_interface_count"),
        )
    )


def build_device_dimension(staged: Staged) -> DataFrame:
    """Build the device dimension. `is_monitored_device` indicates whether telemetry is expected."""
    return (
        enrich_devices_with_site(staged)
        .join(count_interfaces(staged.interfaces), "device_id", "left")
        .fillna(0, ["interface_count", "monitored_interface_count"])
        .withColumn("is_monitored_device", col("monitored_interface_count") > 0)
    )


def interface_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count interfaces per device, including devices no longer in the inventory."""
    return count_interfaces(Staged.open(spark, source_dir).interfaces)


def dim_device(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the device dimension table."""
    devices = build_device_dimension(Staged.open(spark, source_dir))
    return (
        Warehouse(spark, warehouse_dir).table(DEVICE_DIMENSION).replace(devices).read()
    )
