"""Test interval joins against a brute-force loop over all timestamps and intervals."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from netweft.operators.intervals import (
    Intervals,
    join_interval_aggregates,
    join_intervals,
    semi_join_intervals,
)
from netweft.operators.measures import combine_aggregates, count_measure
from tests.support import assert_same_rows, at, broadcast_keys, make_df


@pytest.fixture(scope="module")
def case(spark):
    """Return a points DataFrame, an intervals DataFrame and the expected matching ID pairs.

    Intervals range from zero length to years, with points on and just beside their bounds.
    """
    rng = random.Random(7)
    intervals = []
    for index in range(120):
        start = at("00:00") + timedelta(
            minutes=rng.choice([1, 30, 960]) * rng.randint(-99, 99)
        )
        minutes = rng.choice([-5, 0, 7, 30, 61, 960, 3000, 30_720, 100_000, 2_500_000])
        intervals.append(
            (index, rng.choice("aabc"), start, start + timedelta(minutes=minutes))
        )
    offsets = [timedelta(microseconds=micros) for micros in (-1, 0, 1)]
    timestamps = [
        bound + offset
        for interval in intervals[:60]
        for bound in interval[2:]
        for offset in offsets
    ]
    points = [(index, rng.choice("ab"), ts) for index, ts in enumerate(timestamps)]
    pairs = [
        (point_id, interval_id)
        for point_id, point_key, ts in points
        for interval_id, key, start, end in intervals
        if key == point_key and start <= ts <= end
    ]
    intervals += [(-1, "a", None, at("09:00")), (-2, None, at("01:00"), at("09:00"))]
    points += [(-1, "a", None), (-2, None, at("05:00"))]
    return (
        make_df(spark, "moment int, key string, ts timestamp_ntz", points),
        make_df(
            spark,
            "span int, key string, start timestamp_ntz, end timestamp_ntz",
            intervals,
        ),
        pairs,
    )


def make_intervals(df, **options):
    return Intervals(df, col("start"), col("end"), **options)


@pytest.mark.parametrize("cell_sizes", [1, 2, 4, 5])
def test_join_matches_each_containing_interval_exactly_once(case, cell_sizes):
    points_df, intervals_df, pairs = case
    joined_df = join_intervals(
        points_df, "ts", make_intervals(intervals_df, cell_sizes=cell_sizes), "key"
    )
    assert_same_rows(joined_df.select("moment", "span").collect(), pairs)


def test_partial_aggregates_sum_to_containing_interval_count(case):
    points_df, intervals_df, pairs = case
    measures = {"n": count_measure()}
    partial_df = join_interval_aggregates(
        points_df, "ts", make_intervals(intervals_df), "key", measures
    )
    totals_df = partial_df.groupBy("moment").agg(*combine_aggregates(measures))
    assert_same_rows(
        totals_df.collect(), Counter(point_id for point_id, _ in pairs).items()
    )
    assert partial_df.count() < len(pairs) / 2


def test_semi_join_returns_intervals_containing_a_point(case):
    points_df, intervals_df, pairs = case
    matched_df = semi_join_intervals(
        points_df, "ts", make_intervals(intervals_df), "key"
    )
    assert_same_rows(
        matched_df.select("span").collect(),
        {(interval_id,) for _, interval_id in pairs},
    )


def test_interval_can_span_full_timestamp_range(spark):
    schema = "key string, start timestamp_ntz, end timestamp_ntz"
    full_range_df = make_df(spark, schema, [("a", at("0001-01-01"), at("9999-12-31"))])
    points = [("a", at(day)) for day in ("0001-01-01", "1969-12-31", "9999-12-31")]
    points_df = make_df(spark, "key string, ts timestamp_ntz", points)
    assert (
        join_intervals(points_df, "ts", make_intervals(full_range_df), "key").count()
        == 3
    )


def test_aggregated_cells_are_not_broadcast(case):
    points_df, intervals_df, _ = case
    partial_df = join_interval_aggregates(
        points_df, "ts", make_intervals(intervals_df), "key", {"spans": count_measure()}
    )
    assert broadcast_keys(partial_df) == set()
