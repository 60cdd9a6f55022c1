"""Read streaming sources and replay stored tables as streams."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter

from netweft.functions.times import timestamp
from netweft.session import session_options
from netweft.sources.files import SharedPath
from netweft.sources.raw import RawSources
from netweft.sources.schemas import SCHEMAS, to_ddl
from netweft.sources.scratch import ScratchFolder, materialize
from netweft.sources.tables import Warehouse
from netweft.streaming.sinks import run_available_now

# Keeping one file writer open per delivery avoids buffering and sorting a task's rows by delivery.
# A task falls back to sorting its remaining rows only when it reaches this many open writers.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def read_feed(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Stream Parquet files recursively from `folder` using the source's schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[source]))
    return reader.option("recursiveFileLookup", "true").parquet(str(folder))


def arrived_late(event_time_col: str, allowed_lateness: timedelta) -> Column:
    """Return whether a row was received more than `allowed_lateness` after its event time."""
    return col("received_ts") - col(event_time_col) > lit(allowed_lateness)


class Replay:
    """Replays stored tables through streaming jobs in arrival order, for backfills and testing.

    Each table is split into `deliveries` batches of similar size, which are moved into an inbox
    directory one at a time. After each, the jobs start, process the available data and stop, so
    they always resume from their checkpoints. Rerunning a replay in the same warehouse delivers
    only the rows that are not yet in the inbox.
    """

    def __init__(
        self, warehouse: Warehouse, raw: RawSources, name: str, deliveries: int
    ) -> None:
        if deliveries < 1:
            raise ValueError("deliveries must be at least 1")
        self._folder = warehouse.folder / f"_replays/{name}"
        self._raw = raw
        self._deliveries = deliveries
        self._boxes: list[tuple[ScratchFolder, SharedPath]] = []

    def stream(self, source: str, arrival_col: str = "received_ts") -> DataFrame:
        """Return a source as a stream, batched in `arrival_col` order with nulls first."""
        spark, df = self._raw.spark, self._raw[source]
        outbox = ScratchFolder(self._folder / source)
        inbox = self._folder / f"{source}/inbox"
        if inbox.exists():
            delivered = spark.read.schema(df.schema).parquet(
                str(inbox), recursiveFileLookup=True
            )
            df = materialize(df.exceptAll(delivered))
        else:
            # Write an empty file so even an empty source triggers a batch and creates the tables.
            df.limit(0).write.parquet(str(inbox))

        quantiles = [i / self._deliveries for i in range(1, self._deliveries + 1)]
        bounds = (
            df.agg(percentile_approx(arrival_col, quantiles, accuracy=100)).first()[0]
            or []
        )
        bounds_exceeded = (
            when(col(arrival_col) > timestamp(end), 1).otherwise(0)
            for end in bounds[:-1]
        )
        batched_df = df.withColumn("delivery", sum(bounds_exceeded, lit(0)))
        with session_options(spark, _CONCURRENT_WRITER_CONF):
            batched_df.write.partitionBy("delivery").parquet(str(outbox))
        self._boxes.append((outbox, inbox))
        return read_feed(spark, str(inbox), source)

    def run(
        self, *writers: DataStreamWriter, state_partitions: int | None = None
    ) -> None:
        """Deliver the batches one at a time, running the writers in the given order after each."""
        try:
            for batch_index in range(self._deliveries):
                for outbox, inbox in self._boxes:
                    if (batch_path := outbox / f"delivery={batch_index}").exists():
                        batch_path.rename(inbox / uuid.uuid4().hex)
                for writer in writers:
                    run_available_now(self._raw.spark, writer, state_partitions)
        finally:
            for outbox, _ in self._boxes:
                outbox.remove()
