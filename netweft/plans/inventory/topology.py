"""Network topology inferred from shared circuit IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from netweft.operators.graphs import find_nearest_origins
from netweft.plans.staging.models import Staged


def hops_to_core(
    spark: SparkSession, source_dir: str, *, core_class: str = "core_router"
) -> DataFrame:
    """Find each device's nearest core router. Devices on the same circuit are one hop apart."""
    staged = Staged.open(spark, source_dir)
    devices = staged.devices.select(col("device_id").alias("node"), "device_class")
    circuit_endpoints = (
        staged.interfaces.where(col("circuit_id").isNotNull())
        .select(col("device_id").alias("node"), col("circuit_id").alias("group"))
        .distinct()
        .join(devices, "node", "left_semi")
    )
    nearest_cores = find_nearest_origins(
        circuit_endpoints, devices.where(col("device_class") == core_class)
    )
    return devices.join(nearest_cores, "node", "left").select(
        col("node").alias("device_id"), "hops", col("origin").alias("core_device_id")
    )
