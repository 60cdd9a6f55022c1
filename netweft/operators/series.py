"""Time-series operations that avoid sorting all rows of a key in a single task.

Rows are sorted only within a key and a short time bucket. Cross-bucket logic runs on a summary
with one or two rows per bucket, so its size is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from netweft.functions.times import HOUR, bucket_start, hour_sequence
from netweft.operators.joins import full_outer_join_all
from netweft.operators.measures import Measures, combine_aggregates, partial_aggregates


def find_transitions(
    df: DataFrame, key: str, ts: str, value_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows matching `condition`, which compares each row with its key's previous row.

    The previous row's `ts` and `value_cols` are added as the struct `previous`. `df` must be
    unique by key and timestamp.
    """
    state = struct(ts, *value_cols)
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(ts)
    # Only the first and last rows of each bucket enter the key's cross-bucket window partition.
    is_interior = col("previous").isNotNull() & col("_next_ts").isNotNull()
    boundary_window = Window.partitionBy(
        key, when(is_interior, col("_bucket"))
    ).orderBy(ts)
    return (
        df.withColumn("_bucket", bucket_start(ts, HOUR))
        .withColumns(
            {
                "previous": lag(state).over(bucket_window),
                "_next_ts": lead(ts).over(bucket_window),
            }
        )
        .where(condition | ~is_interior)
        .withColumn("previous", coalesce("previous", lag(state).over(boundary_window)))
        .where(condition)
        .select(*df.columns, "previous")
    )


def join_as_of(
    df: DataFrame, ts: str, history: DataFrame, history_ts: str, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the latest `history` row for its key at or before its timestamp.

    Unmatched rows get nulls. `history` must be unique by key and timestamp, and share no column
    names with `df` other than `on`. Both inputs are read more than once. Without `on`, all rows
    share one history, and only its hourly summary is processed in a single task.
    """
    history_cols = [name for name in history.columns if name not in on]
    history_records = history.dropna(subset=[*on, history_ts]).select(
        *on, col(history_ts).alias(ts), struct(*history_cols).alias("_offer")
    )
    # Look up each distinct key and timestamp once, regardless of how many rows share it.
    timeline = full_outer_join_all([df.select(*on, ts), history_records], [*on, ts])
    timeline = timeline.withColumn("_bucket", bucket_start(ts, HOUR))

    prior_buckets = (
        Window.partitionBy(*on)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        timeline.groupBy(*on, "_bucket")
        .agg(max_by("_offer", col("_offer")[history_ts]).alias("_final"))
        .select(
            *on, "_bucket", last("_final", True).over(prior_buckets).alias("_inherited")
        )
    )
    latest_in_bucket = last("_offer", True).over(
        Window.partitionBy(*on, "_bucket").orderBy(ts)
    )
    matches = timeline.join(forward_filled, [*on, "_bucket"], "left").select(
        *on, ts, coalesce(latest_in_bucket, "_inherited").alias("_answer")
    )
    return df.join(matches, [*on, ts], "left").select(*df.columns, "_answer.*")


def find_sessions(
    df: DataFrame, key: str, ts: str, gap: timedelta, measures: Measures
) -> DataFrame:
    """Sessionize each key, grouping consecutive rows that are less than `gap` apart.

    Returns one row per session with the key, `start_ts`, `end_ts` and the measures.
    """
    # Buckets are `gap` wide, so all rows in a bucket share a session and need no sorting.
    partial_sessions = df.groupBy(key, bucket_start(ts, gap).alias("_bucket")).agg(
        F.min(ts).alias("start_ts"),
        F.max(ts).alias("end_ts"),
        *partial_aggregates(measures),
    )
    flagged = partial_sessions.withColumns({"_opens": lit(True), "_closes": lit(True)})
    return _merge_partial_sessions(flagged, [key], gap, measures)


def find_runs(
    df: DataFrame,
    key: str,
    ts: str,
    condition: Column,
    gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Sessionize the rows matching `condition`, also ending a session at any non-matching row.

    `df` must be unique by key and timestamp.
    """
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(ts)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    break_count = count_if(~coalesce(condition, lit(False)))
    partial_runs = (
        df.withColumn("_bucket", bucket_start(ts, gap))
        .withColumns(
            {
                "_before": break_count.over(bucket_window),
                "_all": break_count.over(full_window),
            }
        )
        .where(condition)
        .groupBy(key, "_bucket", "_before", "_all")
        .agg(
            F.min(ts).alias("start_ts"),
            F.max(ts).alias("end_ts"),
            *partial_aggregates(measures),
        )
        .withColumn("_opens", col("_before") == 0)
        .withColumn("_closes", col("_before") == col("_all"))
        # A run with a break on both sides is complete, so it skips the key's cross-bucket merge.
        .withColumn(
            "_enclosed_in", when(~col("_opens") & ~col("_closes"), col("_bucket"))
        )
    )
    return _merge_partial_sessions(
        partial_runs, [key, "_enclosed_in"], gap, measures
    ).drop("_enclosed_in")


def fill_missing_hours(
    df: DataFrame, key: str, hour: str, spanning: DataFrame
) -> DataFrame:
    """Return a row for every key and hour from the first to the last `hour` in `spanning`.

    `df` must be unique by key and hour. Added rows have null values, rows outside the range are
    dropped, and a null key is treated as a regular key.
    """
    bounds = spanning.agg(array(F.min(hour), F.max(hour))).scalar()
    spine = (
        df.select(key)
        .distinct()
        .withColumn("_span", bounds)
        .select(
            key, explode(hour_sequence(col("_span")[0], col("_span")[1])).alias(hour)
        )
    )
    return full_outer_join_all(
        [df.where(col(hour).between(bounds[0], bounds[1])), spine], [key, hour]
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame,
    group_cols: list[str],
    gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Merge partial sessions that are less than `gap` apart across a bucket boundary."""
    time_window = Window.partitionBy(*group_cols).orderBy("start_ts")
    continues_session = (
        col("_opens")
        & lag("_closes").over(time_window)
        & (col("start_ts") - lag("end_ts").over(time_window) < lit(gap))
    )
    return (
        partial_sessions.withColumn(
            "_is_first", ~coalesce(continues_session, lit(False))
        )
        .withColumn("_chain", count_if("_is_first").over(time_window))
        .groupBy(*group_cols, "_chain")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *combine_aggregates(measures),
        )
        .drop("_chain")
    )
