"""Process the ticket update feed, where each record is a full snapshot of a ticket after an edit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from netweft.operators.versions import keep_latest
from netweft.sources.raw import RawSources
from netweft.sources.schemas import INCIDENT
from netweft.sources.tables import Table, TableSpec, Warehouse

STORED_INCIDENTS = TableSpec(
    "incidents",
    keys=("incident_number",),
    cluster_by="opened_ts",
    partition_by="opened_month",
    grain="month",
    rows_move=True,
)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the record with the highest `update_id` per ticket, regardless of arrival order."""
    latest = keep_latest(updates, ["incident_number"], ["update_id"])
    return latest.select(*INCIDENT, col("update_id").alias("last_update_id"))


def apply_ticket_updates(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the raw incidents with the latest updates applied, without writing any tables."""
    updated_keys = updates.select("incident_number").distinct()
    unchanged = incidents.join(updated_keys, "incident_number", "left_anti")
    return unchanged.unionByName(get_latest_updates(updates).drop("last_update_id"))


def get_unapplied_updates(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each ticket's latest update, unless `applied` has an equal or higher ID for that ticket."""
    max_applied_ids = applied.groupBy("incident_number").agg(
        F.max("last_update_id").alias("applied_id")
    )
    is_newer = col("applied_id").isNull() | (col("last_update_id") > col("applied_id"))
    joined = get_latest_updates(updates).join(
        max_applied_ids.dropna(), "incident_number", "left"
    )
    return joined.where(is_newer).drop("applied_id")


def merge_updates(tickets: Table, updates: DataFrame) -> Table:
    """Upsert a batch of updates into the tickets table, skipping stale or already applied ones."""
    tickets.publish()
    applied = tickets.read().where(col("last_update_id").isNotNull())
    return tickets.merge(get_unapplied_updates(updates, applied))


def incident_merge_upsert(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the ticket feed into the incidents table, creating it from raw incidents if missing."""
    raw = RawSources(spark, source_dir)
    tickets = Warehouse(spark, warehouse_dir).table(STORED_INCIDENTS)
    null_update_id = lit(None).cast("long")
    tickets.create_if_missing(
        lambda: raw["incidents"].withColumn("last_update_id", null_update_id)
    )
    return merge_updates(tickets, raw["incident_updates"]).read()
