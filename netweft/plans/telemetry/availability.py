"""Interface availability, polling gaps, and reconciliation of polls against inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    minute,
    sequence,
    when,
)

from netweft.functions.numbers import integer_divide
from netweft.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    bucket_start,
    period_index,
)
from netweft.operators.intervals import Intervals, join_intervals
from netweft.operators.measures import (
    combine_aggregates,
    max_measure,
    min_measure,
    partial_aggregates,
)
from netweft.operators.series import find_sessions
from netweft.plans.staging.models import Staged
from netweft.sources.scratch import materialize

POLLING_PERIOD = 5 * MINUTE
# Poll timestamps jitter by seconds, so only a gap of two full periods indicates a missed poll.
MISSED_POLL_GAP = 2 * POLLING_PERIOD


def poll_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the gaps between successful polls for each monitored interface.

    `other_poll_count` distinguishes failed polls from missing data: it is 0 if the gap has no polls.
    """
    staged = Staged.open(spark, source_dir)
    polls = staged.polls.select("interface_id", "metric_ts", "is_successful_poll")
    successful_sessions = find_sessions(
        polls.where("is_successful_poll"),
        "interface_id",
        "metric_ts",
        MISSED_POLL_GAP,
        {},
    )
    next_start_ts = lead("start_ts").over(
        Window.partitionBy("interface_id").orderBy("start_ts")
    )
    gaps = materialize(
        successful_sessions.select(
            "interface_id",
            col("end_ts").alias("gap_start_ts"),
            next_start_ts.alias("gap_end_ts"),
        )
        .where(col("gap_end_ts").isNotNull())
        .join(staged.monitored_interfaces, "interface_id")
    )

    gap_intervals = Intervals(
        gaps,
        start=col("gap_start_ts") + lit(MICROSECOND),
        end=col("gap_end_ts") - lit(MICROSECOND),
    )
    unsuccessful_polls = polls.where(~col("is_successful_poll").eqNullSafe(True))
    counts = (
        join_intervals(
            unsuccessful_polls, "metric_ts", gap_intervals, on="interface_id"
        )
        .groupBy("interface_id", "gap_start_ts", "gap_end_ts")
        .agg(count("*").alias("other_poll_count"))
    )
    gaps_with_counts = gaps.join(
        counts, ["interface_id", "gap_start_ts", "gap_end_ts"], "left"
    )
    return gaps_with_counts.fillna({"other_poll_count": 0})


def interface_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each monitored interface's daily fraction of polling periods with a successful poll.

    Returns one row per monitored interface and day from the feed's first poll to its last, with 0
    for days without polls. The first and last days include only the periods within that range.
    Counting periods rather than polls keeps retries and faster sampling from inflating the result.
    """
    staged = Staged.open(spark, source_dir)
    period_in_hour = integer_divide(minute("metric_ts"), POLLING_PERIOD // MINUTE).cast(
        "int"
    )
    # A bitmask of periods lets the distinct count be partially aggregated before the shuffle.
    period_bit = call_function("shiftleft", lit(1), period_in_hour)
    success_bit = when(col("is_successful_poll"), period_bit).otherwise(0)
    bound_measures = {
        "first_ts": min_measure("metric_ts"),
        "last_ts": max_measure("metric_ts"),
    }
    daily_stats = materialize(
        staged.polls.groupBy(
            "interface_id", bucket_start("metric_ts", HOUR).alias("hour")
        )
        .agg(bit_or(success_bit).alias("answered"), *partial_aggregates(bound_measures))
        .groupBy("interface_id", col("hour").cast("date").alias("metric_date"))
        .agg(
            F.sum(bit_count("answered")).alias("answered_periods"),
            *combine_aggregates(bound_measures),
        )
    )

    feed_bounds = daily_stats.agg(array(*combine_aggregates(bound_measures))).scalar()
    day_start = col("metric_date").cast("timestamp_ntz")
    first_period = period_index(greatest(feed_bounds[0], day_start), POLLING_PERIOD)
    last_period = period_index(
        least(feed_bounds[1], day_start + lit(DAY - MICROSECOND)), POLLING_PERIOD
    )
    dates = sequence(feed_bounds[0].cast("date"), feed_bounds[1].cast("date"))
    return (
        staged.monitored_interfaces.withColumn("metric_date", explode(dates))
        .join(
            daily_stats.drop(*bound_measures), ["interface_id", "metric_date"], "left"
        )
        .fillna({"answered_periods": 0})
        .withColumn(
            "availability", col("answered_periods") / (last_period - first_period + 1)
        )
    )


def polling_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile polled interfaces against the inventory and return the mismatches.

    Correlation misses these interfaces because it only uses polls of monitored interfaces.
    """
    staged = Staged.open(spark, source_dir)
    poll_stats = staged.polls.groupBy("interface_id").agg(
        count("*").alias("poll_count"), F.max("metric_ts").alias("last_poll_ts")
    )
    inventory = staged.interfaces.fillna({"is_monitored": False})
    is_monitored = col("is_monitored")
    is_polled = col("poll_count") > 0
    mismatch = (
        when(is_monitored.isNull(), "not_in_inventory")
        .when(is_monitored & ~is_polled, "never_polled")
        .when(~is_monitored & is_polled, "not_marked_monitored")
    )
    return (
        inventory.join(poll_stats, "interface_id", "full")
        .fillna({"poll_count": 0})
        .withColumn("mismatch", mismatch)
        .where(col("mismatch").isNotNull())
        .select("interface_id", "device_id", "mismatch", "poll_count", "last_poll_ts")
    )
