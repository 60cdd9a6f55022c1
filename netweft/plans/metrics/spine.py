"""The hourly time spine, and time series aligned to it to expose hours without data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    make_dt_interval,
    make_ym_interval,
)

from netweft.functions.times import HOUR, hour_sequence, timestamp, truncate, utc_now
from netweft.operators.measures import partial_aggregates, count_measure
from netweft.operators.series import fill_missing_hours
from netweft.plans.metrics.definitions import INTERFACE_METRICS
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.rollup import compute_performance
from netweft.sources.scratch import materialize
from netweft.sources.tables import TableSpec, Warehouse

TIME_SPINE = TableSpec("time_spine_hourly", keys=("date_hour",))

SPINE_YEARS_BACK = 5
SPINE_DAYS_AHEAD = 30


def get_default_as_of(staged: Staged) -> datetime:
    """Return the latest poll time for reproducible reruns, falling back to the current time."""
    return staged.raw.latest_time("interface_polls").first().latest_ts or utc_now()


def build_hourly_spine(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Generate one `date_hour` row per hour in the spine's range around `as_of` (end exclusive)."""
    as_of_hour = truncate(timestamp(as_of), "hour")
    first_hour = as_of_hour - make_ym_interval(lit(SPINE_YEARS_BACK))
    last_hour = as_of_hour + make_dt_interval(lit(SPINE_DAYS_AHEAD)) - lit(HOUR)
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(
        explode(hour_sequence(first_hour, last_hour)).alias("date_hour")
    )


def time_spine_hourly(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the time spine table around `as_of`, which defaults to the latest poll time."""
    hours = build_hourly_spine(
        spark, as_of or get_default_as_of(Staged.open(spark, source_dir))
    )
    return Warehouse(spark, warehouse_dir).table(TIME_SPINE).replace(hours).read()


def metrics_on_spine(
    spark: SparkSession, source_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return gap-filled hourly interface metrics and trailing 24-hour errors per polled device."""
    staged = Staged.open(spark, source_dir)
    measures = {"interfaces_reporting": count_measure(), **INTERFACE_METRICS.measures()}
    hourly_metrics = materialize(
        compute_performance(staged)
        .groupBy("device_id", col("metric_hour").alias("date_hour"))
        .agg(*partial_aggregates(measures))
    )
    poll_bounds = hourly_metrics.agg(
        array(F.min("date_hour"), F.max("date_hour"))
    ).scalar()
    spine = build_hourly_spine(spark, as_of or get_default_as_of(staged))
    hours = spine.where(col("date_hour").between(poll_bounds[0], poll_bounds[1]))
    trailing_24h_window = (
        Window.partitionBy("device_id").orderBy("date_hour").rowsBetween(-23, 0)
    )
    return (
        fill_missing_hours(hourly_metrics, "device_id", "date_hour", spanning=hours)
        .fillna(0, ["interfaces_reporting", "total_errors"])
        .withColumn(
            "errors_trailing_24h", F.sum("total_errors").over(trailing_24h_window)
        )
    )
