"""Update tables incrementally from the stream of interface polls.

Each micro-batch is stored, and the affected hours are recomputed from all their polls. Whether a
poll is included thus depends only on `metric_ts` and `received_ts`, never on when its file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from netweft.functions.times import HOUR, bucket_start, hours_between
from netweft.operators.lookback import Windows
from netweft.plans.inventory.dimension import enrich_devices_with_site
from netweft.plans.quality.freshness import freshness_status
from netweft.plans.staging.models import Staged, clean_polls
from netweft.plans.telemetry.rollup import (
    HOURLY_KEY,
    HOURLY_ROLLUP,
    PERFORMANCE,
    join_dimensions,
    aggregate_hourly,
)
from netweft.settings import DEFAULTS, Settings
from netweft.sources.raw import RawSources
from netweft.sources.scratch import materialize
from netweft.sources.tables import TableSpec, Warehouse
from netweft.streaming.feeds import Replay, arrived_late
from netweft.streaming.sinks import append_to, for_each_batch, merge_into

LATE_POLLS = "late_polls"
LAST_POLLS = TableSpec("interface_last_poll", keys=("interface_id",))
STREAMED_POLLS = TableSpec(
    "streamed_polls", cluster_by="metric_ts", partition_by="metric_date", grain="hour"
)


def recompute_affected_hours(
    batch_df: DataFrame,
    idempotency_key: str,
    warehouse: Warehouse,
    raw: RawSources,
    settings: Settings,
) -> DataFrame:
    """Store a batch's on-time polls and return the recomputed rollup for the affected hours.

    Polls in `raw` are included, so an hour built by a batch job keeps its earlier polls. A poll
    present in both `raw` and the stream is counted once.
    """
    on_time_polls = batch_df.where(~arrived_late("metric_ts", settings.lateness))
    polls_table = warehouse.table(STREAMED_POLLS).append_once(
        on_time_polls, idempotency_key
    )

    keys = on_time_polls.select(
        "interface_id", bucket_start("metric_ts", HOUR).alias("metric_hour")
    )
    affected_keys = materialize(keys.distinct(), warehouse.spark)
    partitions = polls_table.partitions_of(
        affected_keys.withColumnRenamed("metric_hour", "metric_ts")
    )
    streamed_polls = polls_table.read(partitions)

    affected_hours = affected_keys.withColumn("end", col("metric_hour") + lit(HOUR))
    periods = Windows(affected_hours, "interface_id", "end", HOUR).periods()
    raw_polls = raw.during(periods, "interface_polls")["interface_polls"]
    polls = (
        streamed_polls
        if raw_polls.isEmpty()
        else streamed_polls.union(raw_polls.exceptAll(streamed_polls))
    )

    # Force a sort-merge join: the keys compress so well that Spark could broadcast millions.
    # An inner join is safe because they are distinct. A semi-join would be pushed below the
    # aggregation and shuffle every poll.
    return aggregate_hourly(clean_polls(polls)).join(
        affected_keys.hint("merge"), list(HOURLY_KEY)
    )


def write_hourly_rollup(
    polls: DataFrame,
    warehouse: Warehouse,
    raw: RawSources,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Return a writer that upserts the hourly rollup from streamed polls and those in `raw`."""

    def upsert_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        hourly_df = recompute_affected_hours(
            batch_df, idempotency_key, warehouse, raw.reopened(), settings
        )
        warehouse.table(HOURLY_ROLLUP).merge(hourly_df)

    return for_each_batch(
        polls, warehouse, HOURLY_ROLLUP.name, upsert_batch, copy=False
    )


def write_late_polls(
    polls: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Return a writer that stores polls that arrived too late for the rollup, for reprocessing."""
    late_polls = polls.where(arrived_late("metric_ts", settings.lateness))
    output_df = late_polls.withColumn("received_date", col("received_ts").cast("date"))
    return append_to(output_df, warehouse, LATE_POLLS, "received_date")


def write_performance(
    polls: DataFrame,
    warehouse: Warehouse,
    raw: RawSources,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Return a writer that upserts both the hourly rollup and the performance table.

    Use this instead of `write_hourly_rollup`, not alongside it. Recomputed hours are enriched with
    the inventory current at processing time. If the performance table is missing, it is first
    initialized from the stored rollup, if there is one.
    """
    rollup = warehouse.table(HOURLY_ROLLUP)
    initial_staged = Staged(raw)
    if rollup.exists():
        warehouse.table(PERFORMANCE).create_if_missing(
            lambda: join_dimensions(
                rollup.read(),
                initial_staged.interfaces,
                enrich_devices_with_site(initial_staged),
            )
        )

    def upsert_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        staged = Staged(raw.reopened())
        interfaces = staged.interfaces
        devices = enrich_devices_with_site(staged)
        hourly_df = materialize(
            recompute_affected_hours(
                batch_df, idempotency_key, warehouse, staged.raw, settings
            )
        )
        warehouse.table(HOURLY_ROLLUP).merge(hourly_df)
        warehouse.table(PERFORMANCE).merge(
            join_dimensions(hourly_df, interfaces, devices)
        )

    return for_each_batch(
        polls, warehouse, HOURLY_ROLLUP.name, upsert_batch, copy=False
    )


def write_last_polls(polls: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that upserts each interface's latest poll and latest successful poll times.

    The streaming state is one row per interface.
    """
    successful_ts = when(col("is_successful_poll"), col("metric_ts"))
    last_polls = (
        clean_polls(polls)
        .groupBy("interface_id")
        .agg(
            F.max("metric_ts").alias("last_poll_ts"),
            F.max(successful_ts).alias("last_ok_ts"),
        )
    )
    return merge_into(last_polls, warehouse, LAST_POLLS)


def stream_hourly_rollup(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the polls into the hourly rollup, routing late arrivals to a separate table."""
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse, raw, HOURLY_ROLLUP.name, deliveries)
    polls = replay.stream("interface_polls")
    replay.run(
        write_hourly_rollup(polls, warehouse, _without_polls(raw), settings),
        write_late_polls(polls, warehouse, settings),
    )
    return warehouse.table(HOURLY_ROLLUP).read()


def stream_interface_performance(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the polls into the performance table, enriching each recomputed hour."""
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse, raw, HOURLY_ROLLUP.name, deliveries)
    polls = replay.stream("interface_polls")
    replay.run(write_performance(polls, warehouse, _without_polls(raw), settings))
    return warehouse.table(PERFORMANCE).read()


def stream_interface_freshness(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
    state_partitions: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the polls, then compute each monitored interface's freshness status.

    Age is measured relative to the latest poll across all interfaces.
    """
    staged = Staged.open(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse, staged.raw, LAST_POLLS.name, deliveries)
    writer = write_last_polls(replay.stream("interface_polls"), warehouse)
    replay.run(writer, state_partitions=state_partitions)

    last_polls = warehouse.table(LAST_POLLS).read()
    age_hours = hours_between(
        "last_poll_ts", last_polls.agg(F.max("last_poll_ts")).scalar()
    )
    joined_df = staged.monitored_interfaces.join(last_polls, "interface_id", "left")
    return joined_df.withColumn("status", freshness_status(age_hours, settings))


def _without_polls(raw: RawSources) -> RawSources:
    """Return the sources with an empty `interface_polls` table, the initial state of a replay."""
    return raw.replacing(interface_polls=raw["interface_polls"].limit(0))
