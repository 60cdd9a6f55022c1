"""Detect bursts of syslog messages, such as those caused by a flapping port."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from netweft.functions.times import MINUTE
from netweft.operators.intervals import Intervals, join_intervals
from netweft.operators.measures import count_measure
from netweft.operators.series import find_sessions
from netweft.plans.staging.models import Staged
from netweft.sources.scratch import materialize


def syslog_storms(
    spark: SparkSession,
    source_dir: str,
    *,
    pause_minutes: float = 5,
    min_events: int = 10,
) -> DataFrame:
    """Return one row per device and burst of at least `min_events` distinct events.

    Events are sessionized by device. A session ends at a gap of `pause_minutes` or more.
    """
    events = (
        Staged.open(spark, source_dir)
        .syslog.where(col("device_id").isNotNull())
        .drop("facility", "raw_message")
    )
    # Duplicate events do not affect session boundaries, so deduplicate only the few sessions
    # whose raw count reaches `min_events`.
    sessions = find_sessions(
        events,
        "device_id",
        "event_ts",
        pause_minutes * MINUTE,
        {"deliveries": count_measure()},
    )
    candidate_storms = materialize(sessions.where(col("deliveries") >= min_events))
    intervals = Intervals(
        candidate_storms, col("start_ts"), col("end_ts"), cell_sizes=1
    )
    return (
        join_intervals(events, "event_ts", intervals, on="device_id")
        .distinct()
        .groupBy("device_id", "start_ts", "end_ts")
        .agg(
            count("*").alias("event_count"),
            count_if("is_critical_event").alias("critical_count"),
            count_distinct("mnemonic").alias("mnemonic_count"),
            F.min("syslog_severity").alias("worst_severity"),
        )
        .where(col("event_count") >= min_events)
    )
