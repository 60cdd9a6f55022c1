"""Incremental updates to the correlation table from the ticket feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from netweft.plans.correlation.model import (
    CORRELATION,
    correlate_incidents,
    correlate_batch,
    get_severe_incidents,
)
from netweft.plans.staging.models import Staged
from netweft.plans.tickets.feed import get_unapplied_updates
from netweft.settings import DEFAULTS, Settings
from netweft.sources.raw import RawSources
from netweft.sources.scratch import materialize
from netweft.sources.tables import TableSpec, Warehouse
from netweft.streaming.feeds import Replay
from netweft.streaming.sinks import for_each_batch

APPLIED_UPDATES = TableSpec("applied_incident_updates")


def write_correlation(
    updates_df: DataFrame,
    warehouse: Warehouse,
    raw: RawSources,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Recompute and upsert each updated ticket's row, or delete it if the ticket leaves scope.

    A missing table is bootstrapped from the incidents in `raw`. Applied update IDs are persisted,
    so a stale update cannot overwrite a newer one, no matter how late it arrives.
    """
    initial_staged = Staged(raw)
    warehouse.table(CORRELATION).create_if_missing(
        lambda: correlate_incidents(
            get_severe_incidents(initial_staged, settings), initial_staged, settings
        )
    )

    def merge_updates(batch_df: DataFrame, batch_token: str) -> None:
        update_ids_df = batch_df.select(
            "incident_number", col("update_id").alias("last_update_id")
        )
        applied_table = warehouse.table(APPLIED_UPDATES).create_if_missing(
            lambda: update_ids_df.limit(0)
        )
        tickets_df = materialize(get_unapplied_updates(batch_df, applied_table.read()))
        staged = Staged(raw.reopened().replacing(incidents=tickets_df))
        correlation_df = correlate_batch(
            get_severe_incidents(staged, settings), staged, settings
        )
        warehouse.table(CORRELATION).merge(correlation_df, withdrawn=tickets_df)
        applied_table.append_once(tickets_df.select(update_ids_df.columns), batch_token)

    return for_each_batch(updates_df, warehouse, CORRELATION.name, merge_updates)


def stream_incident_correlation(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the correlation table if it is missing, then stream the ticket feed into it."""
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse, raw, CORRELATION.name, deliveries)
    replay.run(
        write_correlation(replay.stream("incident_updates"), warehouse, raw, settings)
    )
    return warehouse.table(CORRELATION).read()
