"""Sliding-window syslog counts and a streaming join of critical events to incidents.

Each micro-batch is persisted, and the affected results are computed from the stored rows. No row
is ever dropped because files arrive out of order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from netweft.functions.times import (
    HOUR,
    MINUTE,
    format_duration,
    hour_sequence,
    truncate,
)
from netweft.operators.joins import join_pairs, union_by_name
from netweft.plans.correlation.model import get_severe_incidents
from netweft.plans.staging.models import Staged, clean_syslog
from netweft.settings import DEFAULTS, Settings
from netweft.sources.raw import RawSources
from netweft.sources.tables import Table, TableSpec, Warehouse
from netweft.streaming.feeds import Replay, arrived_late
from netweft.streaming.sinks import for_each_batch

CRITICAL_WINDOWS = TableSpec(
    "critical_syslog_windows",
    keys=("device_id", "window_start"),
    cluster_by="window_start",
    partition_by="window_date",
)
STREAMED_EVENTS = TableSpec(
    "streamed_events", cluster_by="event_ts", partition_by="event_date"
)
CRITICAL_EVENTS = TableSpec(
    "critical_events", cluster_by="event_ts", partition_by="event_date"
)
SEVERE_INCIDENTS = TableSpec(
    "severe_openings",
    cluster_by="opened_ts",
    partition_by="opened_month",
    grain="month",
)
INCIDENT_EVENTS = TableSpec(
    "incident_critical_events",
    keys=("incident_number", "event_id"),
    cluster_by="opened_ts",
    partition_by="opened_date",
)

_WINDOW, _SLIDE = HOUR, 15 * MINUTE


def filter_on_time_events(syslog_df: DataFrame, settings: Settings) -> DataFrame:
    """Return cleaned, on-time events that have a device ID, dropping facility and raw message."""
    on_time_df = syslog_df.where(~arrived_late("event_ts", settings.lateness))
    with_device_df = on_time_df.where(col("device_id").isNotNull())
    return clean_syslog(with_device_df).drop("facility", "raw_message")


def write_critical_windows(
    syslog_df: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Upsert distinct event counts per device for one-hour sliding windows with critical events."""
    keys = list(CRITICAL_WINDOWS.keys)

    def assign_windows(events_df: DataFrame) -> DataFrame:
        window = F.window("event_ts", format_duration(_WINDOW), format_duration(_SLIDE))
        return events_df.withColumn("window_start", window["start"])

    def upsert_window_counts(batch_df: DataFrame, batch_token: str) -> None:
        events_table = warehouse.table(STREAMED_EVENTS).append_once(
            batch_df, batch_token
        )
        overlapping_df = _read_overlapping_hours(
            events_table, batch_df, "event_ts", _WINDOW, _WINDOW
        )
        counts_df = (
            assign_windows(overlapping_df.distinct())
            .groupBy(keys)
            .agg(
                count("*").alias("event_count"),
                count_if("is_critical_event").alias("critical_count"),
                F.min("syslog_severity").alias("worst_severity"),
            )
            .where(col("critical_count") > 0)
        )
        updates_df = counts_df.join(
            assign_windows(batch_df).select(keys).distinct(), keys, "left_semi"
        )
        warehouse.table(CRITICAL_WINDOWS).merge(updates_df)

    events_df = filter_on_time_events(syslog_df, settings)
    return for_each_batch(
        events_df, warehouse, CRITICAL_WINDOWS.name, upsert_window_counts
    )


def write_incident_events(
    incidents_df: DataFrame,
    syslog_df: DataFrame,
    warehouse: Warehouse,
    raw: RawSources,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Join severe incidents to critical events in their lookback window, in any arrival order.

    Both streams feed one query so that the table has a single writer. Each micro-batch joins its
    incidents to all stored events and its events to all stored incidents, then appends new pairs.
    """
    keys = list(INCIDENT_EVENTS.keys)
    lookback = settings.lookback

    def append_incident_events(batch_df: DataFrame, batch_token: str) -> None:
        tickets_df, events_df = (
            batch_df.dropna(subset=side).select(f"{side}.*")
            for side in batch_df.columns
        )
        severe_df = get_severe_incidents(
            Staged(raw.reopened().replacing(incidents=tickets_df)), settings
        )
        new_incidents_df = severe_df.select(
            "incident_number", "device_id", "opened_ts"
        ).dropna()
        incidents_table = warehouse.table(SEVERE_INCIDENTS).append_once(
            new_incidents_df, batch_token
        )
        events_table = warehouse.table(CRITICAL_EVENTS).append_once(
            events_df, batch_token
        )

        prior_events_df = _read_overlapping_hours(
            events_table, new_incidents_df, "opened_ts", lookback, timedelta(0)
        )
        later_incidents_df = _read_overlapping_hours(
            incidents_table, events_df, "event_ts", timedelta(0), lookback
        )
        pairs_df = union_by_name(
            [
                _join_lookback_events(new_incidents_df, prior_events_df, lookback),
                _join_lookback_events(later_incidents_df, events_df, lookback),
            ]
        )
        target_table = warehouse.table(INCIDENT_EVENTS).create_if_missing(
            lambda: pairs_df.limit(0)
        )
        existing_df = target_table.read(
            target_table.partitions_of(new_incidents_df.union(later_incidents_df))
        )
        target_table.append_once(
            pairs_df.dropDuplicates(keys).join(existing_df, keys, "left_anti"),
            batch_token,
        )

    critical_df = filter_on_time_events(syslog_df, settings).where("is_critical_event")
    streams = {"ticket": incidents_df, "event": critical_df}
    combined_df = union_by_name(
        df.select(struct("*").alias(side)) for side, df in streams.items()
    )
    return for_each_batch(
        combined_df, warehouse, INCIDENT_EVENTS.name, append_incident_events
    )


def stream_critical_syslog_windows(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the syslog stream into one-hour windows that slide every 15 minutes."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(
        warehouse, RawSources(spark, source_dir), CRITICAL_WINDOWS.name, deliveries
    )
    replay.run(
        write_critical_windows(replay.stream("syslog_events"), warehouse, settings)
    )
    return warehouse.table(CRITICAL_WINDOWS).read()


def stream_incident_syslog_join(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream incidents and syslog, storing each critical event that preceded a severe incident."""
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse, raw, INCIDENT_EVENTS.name, deliveries)
    incidents_df = replay.stream("incidents", "opened_ts")
    syslog_df = replay.stream("syslog_events")
    replay.run(write_incident_events(incidents_df, syslog_df, warehouse, raw, settings))
    return warehouse.table(INCIDENT_EVENTS).read()


def _explode_hour_buckets(
    df: DataFrame, ts_col: str, before: timedelta, after: timedelta
) -> DataFrame:
    """Explode each row into the `hour` buckets overlapping `[ts_col - before, ts_col + after]`."""
    start = truncate(col(ts_col) - lit(before), "hour")
    end = col(ts_col) + lit(after)
    return df.withColumn("hour", explode(hour_sequence(start, end)))


def _read_overlapping_hours(
    table: Table, df: DataFrame, ts_col: str, before: timedelta, after: timedelta
) -> DataFrame:
    """Read stored rows whose device and hour bucket match the time range around a row of `df`."""
    stored_ts_col = table.spec.cluster_by
    buckets_df = (
        _explode_hour_buckets(df, ts_col, before, after)
        .select("device_id", "hour")
        .distinct()
    )
    stored_df = table.read(
        table.partitions_of(buckets_df.withColumnRenamed("hour", stored_ts_col))
    )
    hourly_df = stored_df.withColumn("hour", truncate(stored_ts_col, "hour"))
    return hourly_df.join(buckets_df, ["device_id", "hour"], "left_semi").select(
        stored_df.columns
    )


def _join_lookback_events(
    incidents_df: DataFrame, events_df: DataFrame, lookback: timedelta
) -> DataFrame:
    opened_ts = col("opened_ts")
    event_ts = col("event_ts")
    pairs_df = join_pairs(
        _explode_hour_buckets(
            incidents_df.distinct(), "opened_ts", lookback, timedelta(0)
        ),
        events_df.distinct().withColumn("hour", truncate(event_ts, "hour")),
        ["device_id", "hour"],
    )
    return pairs_df.where(
        (event_ts >= opened_ts - lit(lookback)) & (event_ts < opened_ts)
    ).select(
        *INCIDENT_EVENTS.keys,
        "device_id",
        opened_ts,
        event_ts,
        "syslog_severity",
        "mnemonic",
    )
