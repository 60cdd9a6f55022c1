"""The hourly poll rollup and the performance table that enriches it with inventory attributes.

Both tables are refreshed incrementally by recomputing only the last few hours. Polls that arrive
after this window are not counted until a full refresh, and older rows retain the device attributes
they had at write time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from netweft.functions.times import HOUR, bucket_start
from netweft.plans.inventory.dimension import (
    DEVICE_DIMENSION,
    build_device_dimension,
    enrich_devices_with_site,
)
from netweft.plans.staging.models import Staged
from netweft.settings import DEFAULTS, Settings
from netweft.sources.tables import Table, TableSpec, Warehouse

HOURLY_KEY = ("interface_id", "metric_hour")
_HOURLY_LAYOUT = {
    "cluster_by": "metric_hour",
    "partition_by": "metric_date",
    "grain": "hour",
}
HOURLY_ROLLUP = TableSpec("interface_metric_hourly", HOURLY_KEY, **_HOURLY_LAYOUT)
PERFORMANCE = TableSpec("interface_performance_hourly", HOURLY_KEY, **_HOURLY_LAYOUT)

_INTERFACE_ATTRIBUTES = ("device_id", "interface_name", "speed_mbps", "circuit_id")
_DEVICE_ATTRIBUTES = (
    "hostname",
    "device_class",
    "vendor",
    "environment",
    "owning_team",
    "site_code",
    "site_region",
)


def poll_errors() -> Column:
    """Return the sum of a poll's inbound and outbound errors, or null if either is null."""
    return col("in_errors") + col("out_errors")


def poll_discards() -> Column:
    """Return the sum of a poll's inbound and outbound discards, or null if either is null."""
    return col("in_discards") + col("out_discards")


def poll_failed() -> Column:
    """Return whether a poll failed, or null if it has no status."""
    return ~col("is_successful_poll")


def hourly_measures() -> dict[str, Column]:
    """Return the aggregate expressions for the hourly rollup. All staged polls are included."""
    return {
        "poll_count": count("*"),
        "failed_poll_count": count_if(poll_failed()),
        "avg_utilization_pct_in": avg("utilization_pct_in"),
        "avg_utilization_pct_out": avg("utilization_pct_out"),
        "peak_utilization_pct_out": F.max("utilization_pct_out"),
        "total_errors": F.sum(poll_errors()),
        "total_discards": F.sum(poll_discards()),
        "avg_latency_ms_p50": avg("latency_ms_p50"),
        "peak_latency_ms_p95": F.max("latency_ms_p95"),
        "peak_packet_loss_pct": F.max("packet_loss_pct"),
    }


def aggregate_hourly(polls: DataFrame) -> DataFrame:
    """Aggregate polls to one row per interface and clock hour, omitting hours without polls."""
    measures = hourly_measures()
    return (
        polls.groupBy(
            "interface_id", bucket_start("metric_ts", HOUR).alias("metric_hour")
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            *HOURLY_KEY, col("metric_hour").cast("date").alias("metric_date"), *measures
        )
    )


def join_dimensions(
    hourly: DataFrame, interfaces: DataFrame, devices: DataFrame
) -> DataFrame:
    """Join interface and device attributes, dropping hourly rows with no inventory match.

    The two dimensions are joined first, so the hourly rows are shuffled at most once and never by
    device, which would cause skew.
    """
    attributes = interfaces.select("interface_id", *_INTERFACE_ATTRIBUTES).join(
        devices.select("device_id", *_DEVICE_ATTRIBUTES), "device_id"
    )
    return hourly.join(attributes, "interface_id").select(
        *HOURLY_KEY,
        "metric_date",
        *_INTERFACE_ATTRIBUTES,
        *_DEVICE_ATTRIBUTES,
        *hourly_measures(),
    )


def compute_performance(staged: Staged) -> DataFrame:
    """Compute the performance rows directly from the sources without writing any tables."""
    return join_dimensions(
        aggregate_hourly(staged.polls),
        staged.interfaces,
        enrich_devices_with_site(staged),
    )


def refresh_rollup(
    warehouse: Warehouse,
    staged: Staged,
    settings: Settings = DEFAULTS,
    full_refresh: bool = False,
) -> Table:
    """Refresh the hourly rollup table from the polls."""

    def compute_since(cutoff: datetime | None) -> DataFrame:
        if cutoff is None:
            return aggregate_hourly(staged.polls)
        recent_sources = staged.raw.during([(cutoff, datetime.max)], "interface_polls")
        return aggregate_hourly(Staged(recent_sources).polls)

    return _refresh_table(
        warehouse.table(HOURLY_ROLLUP), compute_since, settings, full_refresh
    )


def refresh_performance(
    warehouse: Warehouse,
    staged: Staged,
    settings: Settings = DEFAULTS,
    full_refresh: bool = False,
) -> Table:
    """Refresh the performance table from the stored rollup and device dimension."""
    return _refresh_table(
        warehouse.table(PERFORMANCE),
        lambda cutoff: compute_performance_since(warehouse, staged, cutoff),
        settings,
        full_refresh,
    )


def refresh_telemetry(
    warehouse: Warehouse,
    staged: Staged,
    settings: Settings = DEFAULTS,
    full_refresh: bool = False,
) -> Table:
    """Run a scheduled refresh of the rollup, device dimension and performance table, in order."""
    refresh_rollup(warehouse, staged, settings, full_refresh)
    warehouse.table(DEVICE_DIMENSION).replace(build_device_dimension(staged))
    return refresh_performance(warehouse, staged, settings, full_refresh)


def get_reprocessing_cutoff(table: Table, settings: Settings) -> datetime | None:
    """Return the first hour the next run recomputes, or None if the table is missing or empty."""
    latest_hour = table.high_water_mark("metric_hour")
    return latest_hour - settings.lateness if latest_hour else None


def compute_performance_since(
    warehouse: Warehouse, staged: Staged, cutoff: datetime | None
) -> DataFrame:
    """Compute performance rows from the stored rollup since `cutoff`, or for all hours if None."""
    rollup = warehouse.table(HOURLY_ROLLUP)
    hourly = rollup.read() if cutoff is None else rollup.read_since(cutoff)
    return join_dimensions(
        hourly, staged.interfaces, warehouse.table(DEVICE_DIMENSION).read()
    )


def interface_metric_hourly(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the hourly rollup table from all polls."""
    staged = Staged.open(spark, source_dir)
    return refresh_rollup(
        Warehouse(spark, warehouse_dir), staged, full_refresh=True
    ).read()


def interface_performance_hourly(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the performance table and its upstream rollup and device dimension."""
    staged = Staged.open(spark, source_dir)
    return refresh_telemetry(
        Warehouse(spark, warehouse_dir), staged, full_refresh=True
    ).read()


def _refresh_table(
    table: Table,
    compute_since: Callable[[datetime | None], DataFrame],
    settings: Settings,
    full_refresh: bool,
) -> Table:
    cutoff = None if full_refresh else get_reprocessing_cutoff(table, settings)
    df = compute_since(cutoff)
    return table.replace(df) if cutoff is None else table.merge(df)
