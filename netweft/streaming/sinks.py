"""Streaming sinks that write to the warehouse.

Writers are returned unstarted: call `start()` to run one continuously, or pass it to
`run_available_now` from a scheduled job. Checkpoints are stored alongside the tables so that the
two stay in sync.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from netweft.session import session_options
from netweft.sources.scratch import materialize, scratch_scope
from netweft.sources.tables import TableSpec, Warehouse


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, str], object],
    copy: bool = True,
) -> DataStreamWriter:
    """Return a writer that calls `batch_handler` with each micro-batch and its idempotency key.

    Spark retries a batch after a failure, so the handler must be idempotent, such as a merge or
    an append that uses the key.

    With `copy=True`, the batch is materialized once and read back in the main session, which has
    the other tables. Otherwise it stays in the stream's session and each action rereads the source,
    which is cheaper for a handler that stores the rows itself and then works from the stored copy.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a fresh stream never reuses a key.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(warehouse.spark):
            df = materialize(batch_df, warehouse.spark) if copy else batch_df
            batch_handler(df, f"{query_id}/{batch_id}")

    return _create_checkpointed_writer(stream, warehouse, name).foreachBatch(
        process_batch
    )


def merge_into(
    stream: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into a table on its merge keys."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(spec).merge(batch_df)

    return (
        _create_checkpointed_writer(stream, warehouse, spec.name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def append_to(
    stream: DataFrame, warehouse: Warehouse, name: str, date_col: str
) -> DataStreamWriter:
    """Return an exactly-once append writer for a Parquet table partitioned by `date_col`."""
    writer = (
        _create_checkpointed_writer(stream, warehouse, name)
        .format("parquet")
        .partitionBy(date_col)
    )
    return writer.option("path", str(warehouse.folder / name))


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Process all data that has arrived since the writer last ran, then stop.

    `state_partitions` applies only to a stateful query's first run and cannot be changed later.
    """
    options = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with session_options(spark, options):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _create_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    location = warehouse.folder / f"_checkpoints/{name}"
    return stream.writeStream.option("checkpointLocation", str(location))
