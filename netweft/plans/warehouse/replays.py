"""Jobs that replay history through the incremental models to simulate two scheduled runs.

The feeds record each row's arrival time, so an earlier run can be reproduced at any time. A replay
shows the effects of incremental loading: which late polls are missed, which rows keep stale
attributes, and that an interrupted run can be restarted. Replays use the same refresh functions as
`warehouse_build`.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from netweft.functions.times import timestamp
from netweft.operators.joins import union_by_name
from netweft.plans.correlation.model import refresh_correlation
from netweft.plans.staging.models import STAGING_MODELS, Staged
from netweft.plans.telemetry.rollup import (
    HOURLY_KEY,
    HOURLY_ROLLUP,
    PERFORMANCE,
    compute_performance_since,
    refresh_rollup,
    refresh_telemetry,
    get_reprocessing_cutoff,
)
from netweft.plans.tickets.feed import apply_ticket_updates
from netweft.plans.warehouse.refresh import refresh_warehouse
from netweft.settings import DEFAULTS, Settings
from netweft.sources.raw import RawSources
from netweft.sources.scratch import materialize
from netweft.sources.tables import Table, Warehouse

# Default timestamps for the replayed runs.
EARLIER_TELEMETRY_RUN = datetime(2024, 4, 1, 1, 30)
EARLIER_INVENTORY_EXPORT = datetime(2024, 4, 1)
EARLIER_CORRELATION_RUN = datetime(2024, 4, 1, 12)
LATER_WAREHOUSE_RUN = datetime(2024, 4, 2)


def incremental_hourly_rollup(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_TELEMETRY_RUN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the hourly rollup as of `earlier_run`, then again with all polls."""
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _replay_rollup(warehouse, raw, earlier_run, settings).read()


def full_refresh_repair(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_TELEMETRY_RUN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a full refresh of the incremental rollup and return the hourly rows it corrected."""
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    metrics = ("poll_count", "peak_utilization_pct_out", "total_errors")
    stored_df = _replay_rollup(warehouse, raw, earlier_run, settings).read()
    before_df = materialize(
        stored_df.select(
            *HOURLY_KEY, *(col(name).alias(f"stored_{name}") for name in metrics)
        )
    )
    after_df = refresh_rollup(
        warehouse, Staged(raw), settings, full_refresh=True
    ).read()
    return (
        after_df.join(before_df, list(HOURLY_KEY), "left")
        .where(~col("poll_count").eqNullSafe(col("stored_poll_count")))
        .select(
            *HOURLY_KEY,
            *(prefix + name for name in metrics for prefix in ("stored_", "")),
        )
    )


def incremental_interface_performance(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_TELEMETRY_RUN,
    earlier_export: datetime = EARLIER_INVENTORY_EXPORT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the performance table with earlier polls and inventory, then with current data."""
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    earlier = _with_export(raw, earlier_export).received_before(
        earlier_run, "interface_polls"
    )
    refresh_telemetry(warehouse, Staged(earlier), settings)
    return refresh_telemetry(warehouse, Staged(raw), settings).read()


def refresh_restart(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_TELEMETRY_RUN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Interrupt and restart a telemetry refresh, then return hourly counts for both tables.

    The interruption occurs after the rollup is merged, when the performance table's merge is staged
    but not yet published. The restart relies only on persisted state.
    """
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    earlier = Staged(raw.received_before(earlier_run, "interface_polls"))
    current = Staged(raw)
    refresh_telemetry(warehouse, earlier, settings)

    refresh_rollup(warehouse, current, settings)
    interrupted_table = warehouse.table(PERFORMANCE)
    cutoff = get_reprocessing_cutoff(interrupted_table, settings)
    interrupted_table.stage_merge(compute_performance_since(warehouse, current, cutoff))

    performance = refresh_telemetry(warehouse, current, settings)
    rollup = warehouse.table(HOURLY_ROLLUP)
    counts_df = _count_by_hour(rollup, "rollup").join(
        _count_by_hour(performance, "performance"), "metric_hour", "left"
    )
    return counts_df.fillna(0)


def incremental_correlation(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_CORRELATION_RUN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the correlation as of `earlier_run`, then again with the ticket feed applied."""
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _replay_correlation(warehouse, raw, earlier_run, settings).read()


def correlation_refresh_repair(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_CORRELATION_RUN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a full refresh of the incremental correlation and return the incidents it corrected.

    A row was `missing` if its ticket was backdated or escalated, `obsolete` if the ticket is no
    longer in scope, and `outdated` if an edit or late-arriving telemetry changed it.
    """
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def select_for_diff(table: Table, label: str) -> DataFrame:
        # A floating-point mean depends on summation order, so compare it separately with a tolerance.
        df = table.read()
        mean_col = "avg_util_out_prior_window"
        exact_fields = struct(*df.drop(mean_col).columns)
        return df.select(
            "incident_number",
            exact_fields.alias(label),
            col(mean_col).alias(f"mean_{label}"),
        )

    stored_table = _replay_correlation(warehouse, raw, earlier_run, settings)
    before_df = materialize(select_for_diff(stored_table, "before"))
    rebuilt_table = refresh_correlation(
        warehouse, _stage_with_ticket_updates(raw), settings, full_refresh=True
    )
    mean_changed = F.abs(col("mean_before") - col("mean_after")) > 1e-9
    defect = (
        when(col("before").isNull(), "missing")
        .when(col("after").isNull(), "obsolete")
        .when((col("before") != col("after")) | mean_changed, "outdated")
    )
    joined_df = before_df.join(
        select_for_diff(rebuilt_table, "after"), "incident_number", "full"
    )
    return joined_df.select("incident_number", defect.alias("defect")).dropna()


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_CORRELATION_RUN,
    earlier_export: datetime = EARLIER_INVENTORY_EXPORT,
    later_run: datetime = LATER_WAREHOUSE_RUN,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the warehouse as of `earlier_run` and `later_run`, and report what each run changed.

    Each run reads its sources from temporary views of the data available at that time.
    """
    raw = RawSources(spark, source_dir)
    location = str(Warehouse(spark, warehouse_dir).folder)
    earlier = _with_export(raw, earlier_export)
    earlier = earlier.received_before(earlier_run, "interface_polls", "syslog_events")
    runs = [
        (earlier_run, _register_source_views(earlier)),
        (later_run, _register_source_views(_stage_with_ticket_updates(raw).raw)),
    ]
    reports = [
        refresh_warehouse(spark, view_names, location, as_of, settings)
        for as_of, view_names in runs
    ]
    return union_by_name(
        df.select(lit(run_no).alias("run_no"), "*")
        for run_no, df in enumerate(reports, 1)
    )


def _register_source_views(raw: RawSources) -> dict[str, str]:
    suffix = uuid.uuid4().hex
    view_names = {source: f"{source}_{suffix}" for source, _ in STAGING_MODELS.values()}
    for source, name in view_names.items():
        raw[source].createTempView(name)
    return view_names


def _with_export(raw: RawSources, exported_at: datetime) -> RawSources:
    export_df = raw["device_exports"].where(
        col("exported_ts") == timestamp(exported_at)
    )
    return raw.replacing(devices=export_df.drop("exported_ts").distinct())


def _stage_with_ticket_updates(raw: RawSources) -> Staged:
    tickets_df = apply_ticket_updates(raw["incidents"], raw["incident_updates"])
    return Staged(raw.replacing(incidents=tickets_df))


def _replay_correlation(
    warehouse: Warehouse, raw: RawSources, earlier_run: datetime, settings: Settings
) -> Table:
    earlier = raw.received_before(earlier_run, "interface_polls", "syslog_events")
    refresh_correlation(warehouse, Staged(earlier), settings)
    return refresh_correlation(warehouse, _stage_with_ticket_updates(raw), settings)


def _replay_rollup(
    warehouse: Warehouse, raw: RawSources, earlier_run: datetime, settings: Settings
) -> Table:
    refresh_rollup(
        warehouse, Staged(raw.received_before(earlier_run, "interface_polls")), settings
    )
    return refresh_rollup(warehouse, Staged(raw), settings)


def _count_by_hour(table: Table, label: str) -> DataFrame:
    counts = (
        count("*").alias(f"{label}_rows"),
        F.sum("poll_count").alias(f"{label}_polls"),
    )
    return table.read().groupBy("metric_hour").agg(*counts)
