"""Update the device history from a stream of inventory exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from netweft.plans.inventory.history import DEVICE_HISTORY, merge_exports_into_history
from netweft.sources.raw import RawSources
from netweft.sources.tables import Warehouse
from netweft.streaming.feeds import Replay
from netweft.streaming.sinks import for_each_batch


def write_device_history(exports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that merges inventory exports into the SCD Type 2 device history.

    Exports must arrive in time order. A micro-batch may contain a full export, part of one, or
    several. The history's open versions are the only state.
    """

    def merge_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        merge_exports_into_history(warehouse, batch_df)

    return for_each_batch(exports, warehouse, DEVICE_HISTORY.name, merge_batch)


def stream_device_snapshot(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream the inventory exports into the versioned device history."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(
        warehouse, RawSources(spark, source_dir), DEVICE_HISTORY.name, deliveries
    )
    replay.run(
        write_device_history(replay.stream("device_exports", "exported_ts"), warehouse)
    )
    return warehouse.table(DEVICE_HISTORY).read()
