"""Resolver audits: candidate matches, point-in-time resolution and likely typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, struct

from netweft.functions.text import has_text
from netweft.operators.fuzzy import fuzzy_join
from netweft.operators.joins import join_lookup
from netweft.operators.series import join_as_of
from netweft.operators.substrings import extract_candidate_names
from netweft.plans.resolution.resolver import (
    match_devices,
    tier_to_method,
    find_candidate_matches,
    with_resolved_device,
)
from netweft.plans.staging.models import Staged, clean_devices
from netweft.sources.scratch import materialize
from netweft.sources.tables import TableSpec, Warehouse

CROSSWALK = TableSpec("ci_crosswalk", keys=("cmdb_ci_clean",))


def match_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all candidate device matches for each incident. Rank 1 is the resolver's choice."""
    staged = Staged.open(spark, source_dir)
    rank_window = Window.partitionBy("incident_number").orderBy("tier", "device_id")
    candidates = find_candidate_matches(
        staged.incidents, staged.devices, every_namesake=True
    )
    return candidates.distinct().select(
        "incident_number",
        "device_id",
        "tier",
        tier_to_method(col("tier")).alias("match_method"),
        row_number().over(rank_window).alias("candidate_rank"),
    )


def ci_crosswalk(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a lookup table that maps incident and change configuration items to devices."""
    staged = Staged.open(spark, source_dir)
    ci_references = staged.incidents.select(
        "cmdb_ci_clean", lit(True).alias("in_incident")
    ).union(staged.changes.select("cmdb_ci_clean", lit(False)))
    ci_counts = (
        ci_references.where(has_text("cmdb_ci_clean"))
        .groupBy("cmdb_ci_clean")
        .agg(
            count_if("in_incident").alias("incident_count"),
            count_if(~col("in_incident")).alias("change_count"),
        )
    )
    crosswalk = _resolve_items(ci_counts, staged.devices).select(
        "cmdb_ci_clean", "device_id", "match_method", "incident_count", "change_count"
    )
    return Warehouse(spark, warehouse_dir).table(CROSSWALK).replace(crosswalk).read()


def ci_resolved_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each incident's point-in-time device match with its current match.

    The point-in-time match uses the latest inventory snapshot as of `opened_ts`. Devices renamed
    or deleted since then can still match, while devices added since then cannot.
    """
    staged = Staged.open(spark, source_dir)
    snapshots = clean_devices(staged.raw["device_exports"])
    snapshots = snapshots.withColumnRenamed("exported_ts", "inventory_ts")
    tickets = staged.incidents.select(
        "incident_number", "opened_ts", "cmdb_ci_clean", "short_description"
    )
    snapshot_times = snapshots.select("inventory_ts").distinct()
    tickets = materialize(
        join_as_of(tickets, "opened_ts", snapshot_times, "inventory_ts")
    )
    current_matches = match_devices(tickets, staged.devices).select(
        "incident_number", col("device_id").alias("current_device_id")
    )
    return (
        with_resolved_device(tickets, snapshots, within=["inventory_ts"])
        .join(current_matches, "incident_number", "left")
        .select(
            "incident_number",
            "inventory_ts",
            "device_id",
            "match_method",
            "current_device_id",
        )
        .withColumn("differs", ~col("device_id").eqNullSafe(col("current_device_id")))
    )


def unresolved_ci_suggestions(
    spark: SparkSession, source_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """List unresolved configuration items with the closest hostname within `max_edits`, if any."""
    staged = Staged.open(spark, source_dir)
    ci_counts = (
        staged.incidents.where(has_text("cmdb_ci_clean"))
        .groupBy("cmdb_ci_clean")
        .agg(count("*").alias("incident_count"))
    )
    unresolved = _resolve_items(ci_counts, staged.devices).where(
        col("device_id").isNull()
    )
    unresolved = materialize(unresolved.select(*ci_counts.columns))
    hostnames = (
        staged.devices.where(has_text("hostname"))
        .groupBy(col("hostname").alias("suggested_hostname"))
        .agg(F.min("device_id").alias("suggested_device_id"))
    )
    search_texts = unresolved.select("cmdb_ci_clean")
    suggestion = struct("edit_distance", "suggested_device_id", "suggested_hostname")
    closest_matches = (
        fuzzy_join(
            search_texts, "cmdb_ci_clean", hostnames, "suggested_hostname", max_edits
        )
        .groupBy("cmdb_ci_clean")
        .agg(F.min(suggestion).alias("best"))
    )
    return unresolved.join(closest_matches, "cmdb_ci_clean", "left").select(
        *ci_counts.columns,
        "best.suggested_device_id",
        "best.suggested_hostname",
        "best.edit_distance",
    )


def ambiguous_hostnames(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the devices whose hostname equals or contains that of another device.

    The `embedded` and `description` rules assume there are no such collisions.
    `credited_device_id` is the device they select for text containing this hostname. If it differs
    from `device_id`, a hostname needs to be changed.
    """
    devices = Staged.open(spark, source_dir).devices.select("device_id", "hostname")
    hostname_stats = devices.groupBy(col("hostname").alias("name")).agg(
        count("*").alias("owners"), F.min("device_id").alias("lowest_owner")
    )
    search_texts = devices.withColumn("text", col("hostname"))
    hostnames = devices.select(col("hostname").alias("name"))
    return (
        join_lookup(
            extract_candidate_names(search_texts, "text", hostnames, "name").distinct(),
            hostname_stats,
            ["name"],
        )
        .groupBy("device_id", "hostname")
        .agg(
            (F.sum("owners") - 1).alias("rival_devices"),
            F.min("lowest_owner").alias("credited_device_id"),
        )
        .where(col("rival_devices") > 0)
    )


def _resolve_items(items: DataFrame, devices: DataFrame) -> DataFrame:
    """Resolve distinct configuration items, treating them as tickets with a null description."""
    tickets = materialize(items).withColumn(
        "short_description", lit(None).cast("string")
    )
    return with_resolved_device(tickets, devices)
