"""Definitions and grouping operations for the nine business metrics.

A metric is an aggregate over one mart, or the ratio of two such aggregates. Ratios are computed
after grouping to avoid averaging finer-grained ratios, and are null if the denominator is zero
or null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
)

from netweft.functions.times import GRAINS, truncate
from netweft.operators.measures import (
    Measures,
    combine_aggregates,
    max_measure,
    partial_aggregates,
    count_measure,
    total,
)
from netweft.plans.correlation.model import CORRELATION
from netweft.plans.inventory.dimension import DEVICE_DIMENSION
from netweft.plans.telemetry.rollup import PERFORMANCE
from netweft.sources.tables import TableSpec

# Every mart has a `device_id`, so every metric can be grouped and filtered by these dimensions.
DEVICE_DIMENSIONS = (
    "site_region",
    "site_code",
    "device_class",
    "vendor",
    "owning_team",
    "environment",
)


@dataclass(frozen=True)
class MetricSet:
    """Metric definitions for one mart.

    Attributes:
        table: The mart's table spec.
        time_column: The column used to bucket rows into periods.
        finest_grain: The finest supported time grain.
        measures: A factory that returns the base aggregates, keyed by metric name.
        counts: The measures that default to 0 instead of null for empty groups.
        ratios: Maps each ratio metric to its numerator and denominator measure names.
        own_dimensions: Mart-specific dimensions, in addition to the device dimensions.
    """

    table: TableSpec
    time_column: str
    finest_grain: str
    measures: Callable[[], Measures]
    counts: tuple[str, ...] = ()
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    own_dimensions: tuple[str, ...] = ()

    @property
    def metrics(self) -> tuple[str, ...]:
        return (*self.measures(), *self.ratios)

    @property
    def dimensions(self) -> tuple[str, ...]:
        return (*self.own_dimensions, *DEVICE_DIMENSIONS)

    @property
    def grains(self) -> tuple[str, ...]:
        return GRAINS[GRAINS.index(self.finest_grain) :]


DEVICE_METRICS = MetricSet(
    table=DEVICE_DIMENSION,
    time_column="install_date",
    finest_grain="day",
    # The dimension has one row per device, so the row count equals the distinct device count.
    measures=lambda: {"device_count": count_measure()},
    counts=("device_count",),
)

INTERFACE_METRICS = MetricSet(
    table=PERFORMANCE,
    time_column="metric_hour",
    finest_grain="hour",
    measures=lambda: {
        "peak_utilization": max_measure("peak_utilization_pct_out"),
        "total_errors": total("total_errors"),
    },
)

INCIDENT_METRICS = MetricSet(
    table=CORRELATION,
    time_column="opened_ts",
    finest_grain="day",
    measures=lambda: {
        "incident_count": count_measure(),
        "resolved_incident_count": count_measure(~col("is_open")),
        "total_minutes_to_resolve": total(coalesce("minutes_to_resolve", lit(0))),
        "incidents_during_change_window": count_measure(
            col("opened_during_change_window")
        ),
    },
    counts=(
        "incident_count",
        "resolved_incident_count",
        "incidents_during_change_window",
    ),
    ratios={
        "mean_time_to_resolve": ("total_minutes_to_resolve", "resolved_incident_count"),
        "pct_incidents_during_change_window": (
            "incidents_during_change_window",
            "incident_count",
        ),
    },
    own_dimensions=(
        "match_method",
        "opened_during_change_window",
        "incident_severity",
        "assignment_group",
        "had_elevated_utilization",
    ),
)

METRIC_SETS = (DEVICE_METRICS, INTERFACE_METRICS, INCIDENT_METRICS)


@dataclass(frozen=True)
class Metrics:
    """Metric definitions bound to their mart's data, ready to be filtered and grouped.

    Attributes:
        definition: The mart's metric definitions.
        rows: The mart's rows.
        devices: The device dimension, used to look up attributes missing from `rows`.
        names: The metrics to report; all of them by default.
    """

    definition: MetricSet
    rows: DataFrame
    devices: DataFrame
    names: Sequence[str] | None = None

    def __post_init__(self) -> None:
        validate_names("metric", self.names or (), self.definition.metrics)

    def where(self, condition: Column | str | None) -> Metrics:
        """Filter the input rows by a condition on mart columns or device dimensions."""
        if condition is None:
            return self
        return replace(
            self, rows=self._with_dimensions(DEVICE_DIMENSIONS).where(condition)
        )

    def by(
        self, dimensions: Sequence[str] = (), grains: Sequence[str] = ()
    ) -> DataFrame:
        """Group by all of `dimensions` and, for each of `grains`, by `grain` and `period_start`."""
        df = self._with_dimensions(dimensions)
        measures = self.definition.measures()
        if not grains:
            return self._report(
                df.groupBy(*dimensions).agg(*partial_aggregates(measures)), dimensions
            )

        validate_names("grain", grains, self.definition.grains)
        # Pre-aggregate the mart once by hour or day, then roll up to each requested grain.
        base_period = truncate(
            self.definition.time_column, "hour" if "hour" in grains else "day"
        )
        periods = [
            struct(
                lit(grain).alias("grain"), truncate("unit", grain).alias("period_start")
            )
            for grain in dict.fromkeys(grains)
        ]
        keys = ["grain", "period_start", *dimensions]
        aggregated = (
            df.groupBy(base_period.alias("unit"), *dimensions)
            .agg(*partial_aggregates(measures))
            .select("*", inline(array(*periods)))
            .groupBy(*keys)
            .agg(*combine_aggregates(measures))
        )
        return self._report(aggregated, keys)

    def by_each(self, dimensions: Sequence[str]) -> DataFrame:
        """Group by each dimension separately, keyed by `dimension_name` and `dimension_value`."""
        keys = ["dimension_name", "dimension_value"]
        dimension_structs = [
            struct(lit(name).alias(keys[0]), col(name).cast("string").alias(keys[1]))
            for name in dict.fromkeys(dimensions)
        ]
        unpivoted = self._with_dimensions(dimensions).select(
            "*", inline(array(*dimension_structs))
        )
        return self._report(
            unpivoted.groupBy(*keys).agg(
                *partial_aggregates(self.definition.measures())
            ),
            keys,
        )

    def cube(self, dimensions: Sequence[str]) -> DataFrame:
        """Group by every subset of `dimensions`. `rolled_up` is a bitmask of omitted dimensions."""
        rolled_up = grouping_id().cast("int").alias("rolled_up")
        grouped = self._with_dimensions(dimensions).cube(*dimensions)
        aggregated = grouped.agg(
            rolled_up, *partial_aggregates(self.definition.measures())
        )
        return self._report(aggregated, ["rolled_up", *dimensions])

    def _with_dimensions(self, dimensions: Sequence[str]) -> DataFrame:
        entity_keys = ("device_id", self.definition.table.keys[0])
        validate_names(
            "dimension", dimensions, (*self.definition.dimensions, *entity_keys)
        )
        missing_columns = (
            set(DEVICE_DIMENSIONS)
            .intersection(dimensions)
            .difference(self.rows.columns)
        )
        if not missing_columns:
            return self.rows
        attributes = self.devices.select("device_id", *sorted(missing_columns))
        return self.rows.join(attributes, "device_id", "left")

    def _report(self, aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
        ratios = {
            name: try_divide(*operands)
            for name, operands in self.definition.ratios.items()
        }
        return aggregated.withColumns(ratios).select(
            *keys, *(self.names or self.definition.metrics)
        )


def validate_names(kind: str, requested: Sequence[str], allowed: Sequence[str]) -> None:
    """Raise a ValueError listing the allowed names if a requested name is unknown."""
    for name in requested:
        if name not in allowed:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(allowed)}"
            )
