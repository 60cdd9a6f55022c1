"""Match changes to devices by hostname or FQDN within each change's effective window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_distinct, col, explode

from netweft.operators.intervals import Intervals, join_interval_aggregates
from netweft.operators.measures import count_measure
from netweft.plans.staging.models import Staged


def get_device_aliases(devices: DataFrame) -> DataFrame:
    """Return one row per device and distinct alias (hostname or FQDN) as join key `cmdb_ci_clean`."""
    aliases = array_compact(array_distinct(array("hostname", "fqdn")))
    return devices.select("device_id", explode(aliases).alias("cmdb_ci_clean"))


def join_device_aliases(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Repeat each row per device alias, so that matching on hostname or FQDN is an equi-join."""
    return df.join(get_device_aliases(devices), "device_id")


def change_windows(changes: DataFrame) -> Intervals:
    """Return the effective time intervals of staged changes, regardless of outcome."""
    return Intervals(changes, col("effective_start_ts"), col("effective_end_ts"))


def change_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the changes that started while others were in progress on the same device.

    An incident during such an overlap cannot be attributed to a single change.
    """
    staged = Staged.open(spark, source_dir)
    key_cols = ["change_number", "device_id", "effective_start_ts"]
    change_starts = (
        staged.changes.where(col("effective_start_ts") <= col("effective_end_ts"))
        .join(get_device_aliases(staged.devices), "cmdb_ci_clean")
        .select(*key_cols)
    )
    in_progress = join_interval_aggregates(
        join_device_aliases(change_starts, staged.devices),
        "effective_start_ts",
        change_windows(staged.changes),
        on="cmdb_ci_clean",
        measures={"changes": count_measure()},
    )
    # Subtract the self-match: every change starts within its own window.
    other_change_count = (F.sum("changes") - 1).alias("other_changes")
    return (
        in_progress.groupBy(*key_cols)
        .agg(other_change_count)
        .where(col("other_changes") > 0)
    )
