"""Split raw polls into clean and quarantined records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from netweft.operators.joins import join_lookup, union_by_name
from netweft.operators.versions import keep_latest
from netweft.plans.quality.suites import POLL_STATUS_IS_VALID, POLL_UTILIZATION_IN_RANGE
from netweft.sources.raw import RawSources
from netweft.sources.scratch import materialize
from netweft.sources.tables import TableSpec, Warehouse

_POLL_KEY = ("interface_id", "metric_ts")
CLEAN_POLLS = TableSpec(
    "clean_polls", _POLL_KEY, cluster_by="metric_ts", partition_by="metric_date"
)
QUARANTINED_POLLS = TableSpec(
    "quarantined_polls", cluster_by="metric_ts", partition_by="metric_date"
)


def split_polls(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw polls into clean rows and quarantined rows, with the reason in `verdict`.

    A poll is clean if it passes the range and status checks and is the latest valid poll received
    for its interface and timestamp. The input is scanned twice: once to find the few duplicate
    keys, so that only those need ranking, and once to label each row.
    """
    failure_reason = when(POLL_UTILIZATION_IN_RANGE.fails(), "bad_range").when(
        POLL_STATUS_IS_VALID.fails(), "bad_status"
    )
    keys, verdict = list(_POLL_KEY), col("verdict")
    duplicate_keys = (
        polls.where(failure_reason.isNull())
        .groupBy(keys)
        .count()
        .where(col("count") > 1)
    )
    initial_verdict = coalesce(
        failure_reason, when(col("count") > 1, "superseded"), lit("clean")
    )
    labeled = join_lookup(polls, duplicate_keys, keys, "left").withColumn(
        "verdict", initial_verdict
    )
    # Once materialized, the id is stable and distinguishes even exact duplicates.
    labeled = labeled.withColumn("id", monotonically_increasing_id())
    labeled = materialize(labeled, split_by="verdict")
    deduplicated = keep_latest(
        labeled.where(verdict == "superseded"), keys, ["received_ts", "id"]
    )

    clean = union_by_name([labeled.where(verdict == "clean"), deduplicated])
    quarantined = labeled.where(verdict != "clean").join(
        deduplicated, "id", "left_anti"
    )
    return clean.select(*polls.columns), quarantined.select(*polls.columns, "verdict")


def poll_quarantine(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the clean and quarantined polls, and return counts by interface, day and `verdict`."""
    warehouse = Warehouse(spark, warehouse_dir)
    clean, quarantined = split_polls(RawSources(spark, source_dir)["interface_polls"])
    outputs = [
        warehouse.table(CLEAN_POLLS)
        .replace(clean)
        .read()
        .withColumn("verdict", lit("clean")),
        warehouse.table(QUARANTINED_POLLS).replace(quarantined).read(),
    ]
    return (
        union_by_name(outputs)
        .groupBy(
            "interface_id",
            col("metric_ts").cast("date").alias("metric_date"),
            "verdict",
        )
        .agg(count("*").alias("n"), F.max("received_ts").alias("last_received_ts"))
    )
