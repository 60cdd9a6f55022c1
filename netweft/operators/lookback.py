"""Per-key event aggregation over many lookback windows, without a range join.

A range join produces one row per window and event, which is quadratic for a device with a large
share of both. This module avoids that in three steps:

1. Windows with the same key and length that end in the same time bucket are grouped into a
   *bundle*. All windows in a bundle overlap, and each event falls in only a few bundles.
2. Events are joined to bundles on key and bucket, then pre-aggregated into *slices*. Events that
   fall in every window of the bundle form a single slice. The rest are aggregated per second,
   unless a window boundary may fall within that second.
3. Two running aggregates scan each bundle's slices: one forward to each window's end and one
   backward to its start. Combining them gives the exact result for the window.

The largest group a task has to sort is therefore two buckets of pre-aggregated slices for one key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    desc,
    desc_nulls_last,
    explode,
    extract,
    greatest,
    grouping,
    inline,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from netweft.functions.times import SECOND, Period, bucket_start
from netweft.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_pairs,
    union_by_name,
)
from netweft.operators.measures import (
    Measures,
    combine_aggregates,
    partial_aggregates,
    count_measure,
    total,
)
from netweft.sources.scratch import materialize

_BUCKET_KEYS = ["_length", "_bundle"]
# Slice rows set only one of these columns, while window rows set both. A slice contributes to
# windows that end after its `_end` or start at or before its `_start`.
_BOUND_COLUMNS = ["_start", "_end"]
# Limits the number of periods. Skipping fewer gaps reads more data but never changes the result.
_MAX_SKIPPED_GAPS = 15


@dataclass(frozen=True)
class Events:
    """Timestamped events and the aggregates to compute over them for each window.

    Attributes:
        rows: DataFrame with one row per event.
        key: Name of the entity key column.
        ts: Name of the event timestamp column.
        measures: Aggregates to compute, keyed by output column name.
        members: Mapping from `key` to the window key if they differ, e.g. interfaces to devices.
        count_members_as: Optional output column for the number of distinct members with an event.
    """

    rows: DataFrame
    key: str
    ts: str
    measures: Measures
    members: DataFrame | None = None
    count_members_as: str | None = None


class Windows:
    """Keyed lookback windows, each covering the half-open time range [end - length, end).

    Args:
        rows: DataFrame with one row per window. Rows with a null key or end match no events.
        key: Name of the column used to join to events.
        end: Name of the column with the exclusive end timestamp.
        length: Window length, or the minimum length if it varies by row.
        own_length: Per-row window length as a day-time interval, if it varies.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        end: str,
        length: timedelta,
        own_length: Column | None = None,
    ) -> None:
        self.columns = rows.columns
        self._key = key
        self._bundle = [key, *_BUCKET_KEYS]
        self._bucket_width = length
        self._lengths_differ = own_length is not None
        own_length = lit(length) if own_length is None else own_length
        self._rows = rows.withColumns(
            {"_start": col(end) - own_length, "_end": col(end)}
        )
        self._bundled_rows = self._rows.select(
            "*",
            own_length.alias("_length"),
            bucket_start("_end", length).alias("_bundle"),
        )
        self._bundled = self._bundled_rows.select(*self._bundle, *_BOUND_COLUMNS)

    def aggregate(self, *sources: Events) -> DataFrame:
        """Add each source's measures to every window, or null where it has no matching events."""
        measures = {}
        for events in sources:
            measures.update(events.measures)
            if events.count_members_as is not None:
                measures[events.count_members_as] = total(events.count_members_as)
        slices_and_windows = union_by_name([*map(self._slices, sources), self._bundled])
        timeline = slices_and_windows.groupBy(*self._bundle, *_BOUND_COLUMNS).agg(
            *combine_aggregates(measures)
        )
        results = _sweep(timeline, self._bundle, measures).drop(*_BUCKET_KEYS)
        joined = join_lookup(self._rows, results, [self._key, *_BOUND_COLUMNS], "left")
        return joined.select(*self.columns, *measures)

    def break_down(self, events: Events, by: Sequence[str]) -> DataFrame:
        """Aggregate events to one row per window and value of `by`. Nulls form their own group."""
        group_cols = [*self._bundle, *by]
        measures = {**events.measures, "_events": count_measure()}
        slices = materialize(
            self._placed(events)
            .groupBy(*group_cols, *_BOUND_COLUMNS)
            .agg(*partial_aggregates(measures))
        )
        window_groups = join_pairs(
            self._bundled_rows, slices.select(*group_cols).distinct(), self._bundle
        )
        results = _sweep(
            union_by_name([slices, window_groups]), group_cols, measures
        ).where(col("_events") > 0)
        return results.select(*self.columns, *by, *events.measures)

    def exclude(self, events: Events) -> DataFrame:
        """Return the events that fall outside every window for their key."""
        return self._join_bundles(events, "left_anti").select(*events.rows.columns)

    def periods(self) -> list[Period]:
        """Return a short list of periods covering all windows, for pruning event scans.

        The periods are the windows' overall time range minus its longest gaps. Finding the gaps
        collects one row per calendar day to the driver.
        """
        daily_bounds = self._rows.groupBy(col("_end").cast("date")).agg(
            F.min("_start"), F.max("_end")
        )
        days = sorted(row[1:] for row in daily_bounds.dropna().collect())
        gaps = [(end, start) for (_, end), (start, _) in pairwise(days) if end < start]
        longest_gaps = nlargest(
            _MAX_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
        )
        bounds = (
            [days[0][0], *chain(*sorted(longest_gaps)), days[-1][1]] if days else []
        )
        return list(zip(bounds[::2], bounds[1::2]))

    @cached_property
    def _spans(self) -> DataFrame:
        """Bundle bounds, with one row per bundle and time bucket that its windows overlap."""
        width = lit(self._bucket_width)
        fractional_seconds = [
            make_dt_interval(secs=extract(lit("second"), bound) % 1)
            for bound in _BOUND_COLUMNS
        ]
        lookback_buckets = call_function(
            "div", col("_last_end") - col("_first_start"), width
        )
        spans = (
            self._bundled.groupBy(*self._bundle)
            .agg(
                F.min("_start").alias("_first_start"),
                F.max("_start").alias("_last_start"),
                F.min("_end").alias("_first_end"),
                F.max("_end").alias("_last_end"),
                # Range of fractional seconds across all window boundaries in the bundle.
                F.min(least(*fractional_seconds)).alias("_least_fraction"),
                F.max(greatest(*fractional_seconds)).alias("_greatest_fraction"),
            )
            .withColumn("_back", explode(sequence(lit(0), lookback_buckets + 1)))
            .withColumn("_span_bucket", col("_bundle") - width * col("_back"))
            .where(col("_span_bucket") + width > col("_first_start"))
        )
        # Long windows fan out to many buckets, which Spark's size estimate ignores.
        if self._lengths_differ and not fits_broadcast(spans):
            return spans.hint("merge")
        return spans

    def _join_bundles(self, events: Events, how: str) -> DataFrame:
        """Join each event to the bundles whose span contains it, on key and time bucket.

        Mapping member events to the window key needs no extra shuffle of the events: either the
        member mapping is small enough to broadcast, or the spans are replicated per member.
        """
        events_df = events.rows
        spans = self._spans
        join_key = events.key
        if events.members is not None:
            members = events.members.select(self._key, join_key)
            if fits_broadcast(members):
                events_df = events_df.join(broadcast(members), join_key, "left")
                join_key = self._key
            else:
                # Drop spans outside the event time range, or this join could outgrow the events.
                ts_range = events_df.agg(
                    array(F.min(events.ts), F.max(events.ts))
                ).scalar()
                overlaps_events = (col("_last_end") > ts_range[0]) & (
                    col("_first_start") <= ts_range[1]
                )
                spans = members.join(spans.where(overlaps_events), self._key)

        ts = col(events.ts)
        return events_df.withColumn(
            "_bucket", bucket_start(ts, self._bucket_width)
        ).join(
            spans.withColumnRenamed(join_key, "_span_key"),
            (col(join_key) == col("_span_key"))
            & (col("_bucket") == col("_span_bucket"))
            & (ts >= col("_first_start"))
            & (ts < col("_last_end")),
            how,
        )

    def _placed(self, events: Events) -> DataFrame:
        """Assign each event to the coarsest slice that preserves which windows contain it."""
        ts = col(events.ts)
        second = col("_second")
        max_fraction = col("_greatest_fraction")
        rounded_ts = (
            when(max_fraction == lit(timedelta(0)), second)
            .when(ts - second < col("_least_fraction"), second)
            .when(ts - second >= max_fraction, second + max_fraction)
            .otherwise(ts)
        )
        last_start = col("_last_start")
        is_late = ts >= col("_first_end")
        start = when(ts < last_start, rounded_ts).when(~is_late, last_start)
        return (
            self._join_bundles(events, "inner")
            .withColumn("_second", bucket_start(ts, SECOND))
            .withColumns({"_start": start, "_end": when(is_late, rounded_ts)})
        )

    def _slices(self, events: Events) -> DataFrame:
        if events.count_members_as is not None:
            return self._slices_with_members(events)
        return (
            self._placed(events)
            .groupBy(*self._bundle, *_BOUND_COLUMNS)
            .agg(*partial_aggregates(events.measures))
        )

    def _slices_with_members(self, events: Events) -> DataFrame:
        """Build the measure slices and additive distinct-member-count slices in a single pass.

        Events before the bundle's first window end are "early" and the rest are "late". A member
        is counted in windows that start at or before its last early event. It is also counted in
        windows that end after its first late event, but only if they exclude the early one.
        """
        slice_keys = [*self._bundle, *_BOUND_COLUMNS]
        member_keys = [*self._bundle, events.key]
        grouped = (
            self._placed(events)
            .groupingSets([slice_keys, member_keys], *slice_keys, events.key)
            .agg(
                *partial_aggregates(events.measures),
                (grouping(events.key) == 0).alias("_is_member"),
                F.max("_start").alias("_last_early"),
                F.min("_end").alias("_first_late"),
            )
        )

        def build_bounds(start: Column, end: Column) -> Column:
            return struct(start.alias("_start"), end.alias("_end"))

        is_member = col("_is_member")
        last_early = col("_last_early")
        first_late = col("_first_late")
        null_ts = lit(None).cast("timestamp_ntz")
        reentry_ts = when(
            first_late.isNotNull(), greatest(first_late, last_early + col("_length"))
        )
        member_bounds = array(
            build_bounds(last_early, null_ts), build_bounds(null_ts, reentry_ts)
        )
        slice_bounds = array(struct(*_BOUND_COLUMNS))
        return grouped.select(
            *self._bundle,
            inline(when(is_member, member_bounds).otherwise(slice_bounds)),
            *(when(~is_member, col(name)).alias(name) for name in events.measures),
            when(is_member, lit(1).cast("long")).alias(events.count_members_as),
        )


def _sweep(timeline: DataFrame, group_cols: list[str], measures: Measures) -> DataFrame:
    """Compute measures for each window row from running aggregates over its group's slice rows."""
    is_window = col("_start").isNotNull() & col("_end").isNotNull()
    running_spec = Window.partitionBy(*group_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_spec = running_spec.orderBy(asc_nulls_last("_end"), desc("_is_window"))
    backward_spec = running_spec.orderBy(desc_nulls_last("_start"), asc("_is_window"))
    measure_exprs = []
    for name, measure in measures.items():
        agg_expr = measure.combine(name)
        measure_exprs.append(
            measure.add(
                agg_expr.over(forward_spec), agg_expr.over(backward_spec)
            ).alias(name)
        )
    return (
        timeline.withColumn("_is_window", is_window)
        .select(*timeline.drop(*measures).columns, "_is_window", *measure_exprs)
        .where("_is_window")
        .drop("_is_window")
    )
