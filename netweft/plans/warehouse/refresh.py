"""Scheduled refresh that updates every stored table without scanning historical telemetry."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweft.plans.inventory.history import get_current_versions
from netweft.plans.resolution.rates import ResolutionRateCheck
from netweft.plans.staging.models import STAGING_MODELS, Staged
from netweft.plans.warehouse.models import MODELS, STORED_MODELS, BuildRun
from netweft.plans.warehouse.outcomes import create_report_df, build_and_check
from netweft.settings import DEFAULTS, Settings
from netweft.sources.raw import SourceLocation
from netweft.sources.scratch import materialize, scratch_scope
from netweft.sources.tables import Table, TableSpec, Warehouse

_REFRESH_REPORT_SCHEMA = {
    "model": "string",
    "status": "string",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "latest_ts": "timestamp_ntz",
}
_LATEST_TIMESTAMP_GETTERS = {
    "time_spine_hourly": lambda table: table.read().agg(F.max("date_hour")).first()[0],
    "device_snapshot": lambda table: get_current_versions(table)
    .agg(F.max("valid_from"))
    .first()[0],
    "dim_device": lambda table: None,
    "interface_metric_hourly": lambda table: table.high_water_mark("metric_hour"),
    "interface_performance_hourly": lambda table: table.high_water_mark("metric_hour"),
    "incident_telemetry_correlation": lambda table: table.high_water_mark("opened_ts"),
}


def refresh_warehouse(
    spark: SparkSession,
    sources: SourceLocation,
    warehouse_dir: str,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the ten views, refresh the six tables, and report inserts and updates per table.

    A row counts as updated if its key already existed, even if no value changed. Only the
    resolution rate check runs; if it fails, the correlation is left unchanged. A missing source
    column fails the run before anything is written. The refresh is idempotent.
    """
    staged = Staged.open(spark, sources)
    warehouse = _CountingWarehouse(spark, warehouse_dir)
    staged.raw.verify(*(source for source, _ in STAGING_MODELS.values()))
    suite = {"ci_resolved": [ResolutionRateCheck(settings.min_resolution_rate)]}
    with scratch_scope(spark):
        run = BuildRun(staged, warehouse, settings, as_of)
        model_results = build_and_check(run, list(MODELS), suite, count_rows=False)

    report = []
    for spec in STORED_MODELS:
        status = "built" if model_results[spec.name].is_built else "skipped"
        counts = warehouse.inserted[spec.name], warehouse.updated[spec.name]
        report.append(
            (
                spec.name,
                status,
                *counts,
                _LATEST_TIMESTAMP_GETTERS[spec.name](warehouse.table(spec)),
            )
        )
    return create_report_df(spark, _REFRESH_REPORT_SCHEMA, report)


class _CountingWarehouse(Warehouse):
    """A warehouse that tracks inserted and updated row counts per table."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.inserted, self.updated = Counter(), Counter()

    def table(self, spec: TableSpec) -> Table:
        return _CountingTable(self, spec)


class _CountingTable(Table):
    def __init__(self, warehouse: _CountingWarehouse, spec: TableSpec) -> None:
        super().__init__(warehouse.folder, spec)
        self._warehouse = warehouse

    def replace(self, rows: DataFrame) -> Table:
        self._warehouse.inserted[self.spec.name] += super().replace(rows).read().count()
        return self

    def merge(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> Table:
        self.publish()
        rows, updated_count = materialize(rows), 0
        if self.exists():
            existing_df = self.read(
                None if self.spec.rows_move else self.partitions_of(rows)
            )
            updated_count = existing_df.join(
                rows, list(self.spec.keys), "left_semi"
            ).count()
        self._warehouse.updated[self.spec.name] += updated_count
        self._warehouse.inserted[self.spec.name] += rows.count() - updated_count
        return super().merge(rows, withdrawn)
