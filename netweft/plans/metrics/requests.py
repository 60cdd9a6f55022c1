"""Queries for any combination of metrics, with optional gap filling for periods without data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, concat, inline, lit, struct

from netweft.functions.times import HOUR, truncate
from netweft.operators.joins import full_outer_join_all
from netweft.plans.inventory.dimension import DEVICE_DIMENSION
from netweft.plans.metrics.definitions import (
    DEVICE_METRICS,
    INTERFACE_METRICS,
    METRIC_SETS,
    Metrics,
    MetricSet,
    validate_names,
)
from netweft.plans.metrics.reports import (
    device_metrics,
    interface_metrics,
    ticket_metrics,
)
from netweft.plans.metrics.spine import TIME_SPINE, time_spine_hourly
from netweft.plans.staging.models import Staged
from netweft.settings import DEFAULTS, Settings
from netweft.sources.tables import Warehouse

HEADLINE_METRICS = (
    "incident_count",
    "mean_time_to_resolve",
    "pct_incidents_during_change_window",
    "peak_utilization",
    "total_errors",
)


@dataclass(frozen=True)
class MetricRequest:
    """A query specifying metrics, dimensions, time grains and an optional row filter."""

    metrics: Sequence[str]
    dimensions: Sequence[str] = ()
    grains: Sequence[str] = ()
    where: Column | str | None = None

    def answer(
        self, load_mart: Callable[[MetricSet], Metrics], spine: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per group with facts or, given a `spine`, one per group and spine period.

        With a spine, facts outside its range are excluded, and empty periods get 0 for counts and
        null for other metrics. Groups then come from all devices matching `where`, or from the
        facts if any requested dimension is fact-specific.
        """
        validate_names(
            "metric",
            self.metrics,
            [n for metric_set in METRIC_SETS for n in metric_set.metrics],
        )
        if spine is not None and not self.grains:
            raise ValueError("gaps can only be filled at some grain")
        marts = [
            replace(load_mart(definition), names=names).where(self.where)
            for definition in METRIC_SETS
            if (names := [name for name in definition.metrics if name in self.metrics])
        ]
        keys = (
            ["grain", "period_start", *self.dimensions]
            if self.grains
            else list(self.dimensions)
        )
        if spine is None:
            results = [mart.by(self.dimensions, self.grains) for mart in marts]
            return full_outer_join_all(results, keys).select(*keys, *self.metrics)

        results = [
            _filter_to_spine_range(mart, spine).by(self.dimensions, self.grains)
            for mart in marts
        ]
        grid = self._groups(marts[0], results[0]).select(
            "*", inline(self._periods(spine))
        )
        count_metrics = [
            name
            for mart in marts
            for name in mart.definition.counts
            if name in mart.names
        ]
        filled = full_outer_join_all([*results, grid], keys).fillna(0, count_metrics)
        return filled.select(*keys, *self.metrics)

    def _groups(self, mart: Metrics, result: DataFrame) -> DataFrame:
        if not self.dimensions:
            return result.sparkSession.range(1, numPartitions=1).select()
        if not set(self.dimensions) <= set(mart.devices.columns):
            return result.select(*self.dimensions).distinct()
        devices = mart.devices
        if self.where is not None:
            # A filter on fact-only columns cannot be resolved here, so all devices are kept.
            with suppress(AnalysisException):
                devices = devices.where(self.where)
        return devices.select(*self.dimensions).distinct()

    def _periods(self, spine: DataFrame) -> Column:
        """Collect all periods into a single array, whose size is bounded by the time spine."""
        periods = [
            struct(
                lit(grain).alias("grain"),
                truncate("date_hour", grain).alias("period_start"),
            )
            for grain in dict.fromkeys(self.grains)
        ]
        return spine.agg(concat(*map(collect_set, periods))).scalar()


def query_metrics(
    warehouse: Warehouse,
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    grains: Sequence[str] = (),
    where: Column | str | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Query metrics from a built warehouse's marts, optionally filling gaps from its time spine."""
    devices = warehouse.table(DEVICE_DIMENSION).read()
    return MetricRequest(metrics, dimensions, grains, where).answer(
        lambda definition: Metrics(
            definition, warehouse.table(definition.table).read(), devices
        ),
        warehouse.table(TIME_SPINE).read() if fill_gaps else None,
    )


def gap_filled_metrics(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    metrics: Sequence[str] = HEADLINE_METRICS,
    dimensions: Sequence[str] = ("site_region",),
    grains: Sequence[str] = ("day", "week", "month"),
    where: str | None = None,
    fill_gaps: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the time spine and join metrics to it, so periods without data also have rows."""
    staged = Staged.open(spark, source_dir)

    def load_mart_from_sources(definition: MetricSet) -> Metrics:
        if definition is DEVICE_METRICS:
            return device_metrics(staged)
        if definition is INTERFACE_METRICS:
            return interface_metrics(staged)
        return ticket_metrics(staged, settings)

    spine = (
        time_spine_hourly(spark, source_dir, warehouse_dir=warehouse_dir)
        if fill_gaps
        else None
    )
    report = MetricRequest(metrics, dimensions, grains, where).answer(
        load_mart_from_sources, spine
    )
    if "hour" in grains or not grains:
        return report
    return report.withColumn("period_start", col("period_start").cast("date"))


def _filter_to_spine_range(mart: Metrics, spine: DataFrame) -> Metrics:
    bounds = spine.agg(
        array(F.min("date_hour"), F.max("date_hour") + lit(HOUR))
    ).scalar()
    event_ts = col(mart.definition.time_column).cast("timestamp_ntz")
    return replace(
        mart, rows=mart.rows.where((event_ts >= bounds[0]) & (event_ts < bounds[1]))
    )
