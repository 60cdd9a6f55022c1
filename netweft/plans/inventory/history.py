"""SCD Type 2 device history, used to attribute incidents to the device's owner at the time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from netweft.functions.text import has_text
from netweft.functions.times import DAY, timestamp, utc_now
from netweft.operators.series import join_as_of
from netweft.operators.versions import compute_scd2_changes
from netweft.plans.resolution.resolver import match_devices
from netweft.plans.staging.models import Staged, clean_devices
from netweft.sources.files import NULL_PARTITION
from netweft.sources.raw import RawSources
from netweft.sources.scratch import materialize
from netweft.sources.tables import Table, TableSpec, Warehouse

# A change in any of these columns opens a new version.
TRACKED_COLUMNS = ("lifecycle_state", "owning_team", "site_code")
# Columns stored in each version, with their raw inventory values.
RECORDED_COLUMNS = (
    "device_id",
    "hostname",
    "device_class",
    "vendor",
    "site_code",
    "environment",
    "owning_team",
    "lifecycle_state",
    "last_modified_ts",
)

# Open versions share the null partition, so a run does not rewrite those closed in earlier months.
DEVICE_HISTORY = TableSpec(
    "device_snapshot",
    keys=("device_id", "valid_from"),
    cluster_by="valid_to",
    partition_by="closed_month",
    grain="month",
    rows_move=True,
)


def to_inventory_export(devices: DataFrame, exported_at: datetime) -> DataFrame:
    """Convert a raw inventory to an export by adding the given time as `exported_ts`."""
    return devices.withColumn("exported_ts", timestamp(exported_at))


def compute_device_versions(
    exports: DataFrame, current_versions: DataFrame | None = None
) -> DataFrame:
    """Return the versions opened or closed by raw exports. Absent devices keep their version."""
    snapshots = exports.select(
        *RECORDED_COLUMNS, col("exported_ts").alias("valid_from")
    )
    version_id = concat_ws("@", "device_id", col("valid_from").cast("string"))
    return compute_scd2_changes(
        current_versions, snapshots, "device_id", TRACKED_COLUMNS
    ).select(
        *RECORDED_COLUMNS, version_id.alias("version_id"), "valid_from", "valid_to"
    )


def get_current_versions(history: Table) -> DataFrame:
    """Return the current version of each device."""
    return history.read([NULL_PARTITION])


def merge_exports_into_history(warehouse: Warehouse, exports: DataFrame) -> Table:
    """Merge any number of full or partial exports into the history table.

    Raises ValueError if an export conflicts with a current version that has the same timestamp,
    since the change would have no distinct `valid_from`.
    """
    history = warehouse.table(DEVICE_HISTORY)
    history.publish()
    if not history.exists():
        return history.merge(compute_device_versions(exports))
    current_versions = get_current_versions(history)
    tracked_state = struct(*TRACKED_COLUMNS)
    conflict = (
        exports.select(
            "device_id",
            col("exported_ts").alias("valid_from"),
            tracked_state.alias("seen"),
        )
        .join(current_versions, list(DEVICE_HISTORY.keys))
        .where(col("seen") != tracked_state)
        .first()
    )
    if conflict:
        raise ValueError(
            f"device {conflict.device_id} has changed, but its current version is also dated "
            f"{conflict.valid_from}; give a later as_of"
        )
    return history.merge(compute_device_versions(exports, current_versions))


def device_snapshot(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge past exports, then the current inventory, into the history table.

    The current inventory is timestamped `as_of`, which defaults to one day after the last export.
    """
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    merge_exports_into_history(warehouse, raw["device_exports"])
    return merge_exports_into_history(
        warehouse, _build_current_export(raw, as_of)
    ).read()


def device_as_of(
    spark: SparkSession, source_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Enrich each incident with its device's team, site and lifecycle state as of `opened_ts`."""
    staged = Staged.open(spark, source_dir)
    exports = staged.raw["device_exports"].unionByName(
        _build_current_export(staged.raw, as_of)
    )
    current_teams = staged.devices.select(
        "device_id", col("owning_team").alias("team_today")
    )
    versions = (
        compute_device_versions(exports)
        .join(current_teams, "device_id")
        .select(
            "device_id",
            "valid_from",
            "owning_team",
            "site_code",
            "lifecycle_state",
            (~col("owning_team").eqNullSafe(col("team_today"))).alias(
                "team_changed_since"
            ),
        )
    )
    incidents = staged.incidents.join(
        match_devices(staged.incidents, staged.devices), "incident_number"
    ).select("incident_number", "device_id", "opened_ts")
    # Validity intervals are contiguous, so the as-of join only needs `valid_from`.
    return join_as_of(
        materialize(incidents),
        "opened_ts",
        materialize(versions),
        "valid_from",
        on=["device_id"],
    )


def device_name_history(
    spark: SparkSession, source_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """List each device's hostnames with their first and last seen times and current status.

    The history table tracks neither renames nor deletions, but both prevent hostnames on old
    tickets from resolving.
    """
    raw = RawSources(spark, source_dir)
    current_export = _build_current_export(raw, as_of)
    hostnames = (
        clean_devices(raw["device_exports"].unionByName(current_export))
        .where(has_text("hostname"))
        .groupBy("device_id", "hostname")
        .agg(
            F.min("exported_ts").alias("first_seen_ts"),
            F.max("exported_ts").alias("last_seen_ts"),
        )
    )
    current_hostnames = clean_devices(current_export).select(
        "device_id", struct("hostname").alias("today")
    )
    status = (
        when(col("today").isNull(), "deleted")
        .when(col("today.hostname") == col("hostname"), "in_use")
        .otherwise("renamed")
    )
    return hostnames.join(current_hostnames, "device_id", "left").select(
        *hostnames.columns, status.alias("fate")
    )


def _build_current_export(raw: RawSources, as_of: datetime | None) -> DataFrame:
    if as_of is None:
        last_export_ts = raw["device_exports"].agg(F.max("exported_ts")).first()[0]
        as_of = last_export_ts + DAY if last_export_ts else utc_now()
    return to_inventory_export(raw["devices"], as_of)
