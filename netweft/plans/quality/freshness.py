"""Source freshness and late-arriving data checks for the telemetry feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from netweft.functions.times import HOUR, hours_between, timestamp
from netweft.operators.joins import union_by_name
from netweft.settings import DEFAULTS, Settings
from netweft.sources.raw import RawSources
from netweft.sources.schemas import TELEMETRY_FEEDS

DEFAULT_CHECK_TIMES = (
    datetime(2024, 4, 2, 6),
    datetime(2024, 4, 2, 18),
    datetime(2024, 4, 3, 6),
)


def freshness_status(age_hours: Column, settings: Settings) -> Column:
    """Classify an age as `pass`, `warn` or `error`. A null age (no data received) is an error."""
    return (
        when(age_hours <= settings.warn_after_hours, "pass")
        .when(age_hours <= settings.error_after_hours, "warn")
        .otherwise("error")
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: Sequence[datetime] = DEFAULT_CHECK_TIMES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the age and freshness status of each feed's latest row at each `as_of` time."""
    raw = RawSources(spark, source_dir)
    latest_per_feed = (
        raw.latest_time(feed).withColumn("source_name", lit(feed))
        for feed in TELEMETRY_FEEDS
    )
    check_times = explode(array(*map(timestamp, as_of))).alias("as_of")
    return (
        union_by_name(latest_per_feed)
        .select("source_name", check_times, "latest_ts")
        .withColumn("age_hours", hours_between("latest_ts", "as_of"))
        .withColumn("status", freshness_status(col("age_hours"), settings))
    )


def late_arrival_profile(
    spark: SparkSession,
    source_dir: str,
    *,
    hours: Sequence[int] = (1, 3, 6, 12, 24, 48),
) -> DataFrame:
    """Count the rows whose arrival delay exceeds each threshold in `hours`.

    Use this to tune `late_data_hours`. A larger value captures more late-arriving rows, but makes
    every refresh read more data.
    """
    raw, profiles = RawSources(spark, source_dir), []
    for source in ("interface_polls", "syslog_events"):
        delays = raw[source].select(
            col("received_ts") - col(TELEMETRY_FEEDS[source].ts)
        )
        threshold_aggs = [
            struct(
                lit(source).alias("source_name"),
                lit(threshold).alias("late_data_hours"),
                count("delay").alias("dated_rows"),
                count_if(col("delay") > lit(threshold * HOUR)).alias("later_rows"),
            )
            for threshold in hours
        ]
        counts = delays.toDF("delay").agg(array(*threshold_aggs).alias("limits"))
        profiles.append(counts.select(inline("limits")))
    return union_by_name(profiles).withColumn(
        "later_share", try_divide("later_rows", "dated_rows")
    )
