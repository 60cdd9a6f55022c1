"""Deduplication and slowly changing dimension (SCD) operations for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, row_number, struct, when


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that ranks highest by `order_cols`.

    Spark applies the limit in each input task before the shuffle, so even a skewed key shuffles
    only one row per task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    ranked = df.withColumn("_rank", row_number().over(rank_window))
    return ranked.where(col("_rank") == 1).drop("_rank")


def compute_scd2_changes(
    current_versions: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the SCD Type 2 versions that `snapshots` open or close, with `valid_to` added.

    A snapshot is an entity's state at `valid_from`. It opens a version if the entity is new or
    any of `tracked_cols` differs from the previous version, using null-safe equality. Snapshots
    at or before the start of the current version are ignored, so reruns are idempotent.

    Duplicates are dropped before the shuffle, leaving one row per entity and snapshot time.
    """
    timeline = snapshots.distinct().withColumn("_stored", lit(False))
    if current_versions is not None:
        stored = current_versions.select(*snapshots.columns, lit(True).alias("_stored"))
        timeline = timeline.unionByName(stored)

    key_window = Window.partitionBy(key)
    time_window = key_window.orderBy("valid_from")
    is_stored = col("_stored")
    valid_from = col("valid_from")
    state = struct(*tracked_cols)
    return (
        timeline.withColumn(
            "_since", F.max(when(is_stored, valid_from)).over(key_window)
        )
        .where(is_stored | col("_since").isNull() | (valid_from > col("_since")))
        .withColumn("_differs", ~state.eqNullSafe(lag(state).over(time_window)))
        .where("_differs")
        .withColumn("valid_to", lead(valid_from).over(time_window))
        .where(~is_stored | col("valid_to").isNotNull())
        .select(*snapshots.columns, "valid_to")
    )
