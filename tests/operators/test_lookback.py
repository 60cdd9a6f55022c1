"""Test lookback window aggregates against a brute-force loop over all windows and events."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from netweft.operators.lookback import Events, Windows
from netweft.operators.measures import max_measure, min_measure, count_measure, total
from netweft.session import session_options
from tests.support import assert_same_rows, at, make_df

WINDOW_SECONDS = [20, 20, 50.5, 120]
MIN_WINDOW_LENGTH = timedelta(seconds=min(WINDOW_SECONDS))
OWNERS = {"a1": "a", "a2": "a", "a3": "a", "b1": "b", "n1": None}
MICROSECOND_OFFSETS = {
    "whole seconds": [0],
    "a microsecond apart": [0, 1],
    "one odd phase": [250_000],
    "any fraction": [0, 1, 250_000, 400_000, 999_999],
}


class LookbackCase:
    """Test data with overlapping windows of several lengths and events on and near their bounds."""

    def __init__(self, spark, offsets):
        rng = random.Random(len(offsets))

        def random_ts(micros):
            return at("02:00") + timedelta(
                seconds=rng.randrange(200), microseconds=micros
            )

        self.asked = [
            (
                window_id,
                rng.choice("aaabc"),
                random_ts(rng.choice(offsets)),
                rng.choice(WINDOW_SECONDS),
            )
            for window_id in range(150)
        ] + [
            (-1, None, random_ts(0), 20),
            (-2, "a", None, 20),
            (-3, "a", at("1950-01-01"), 20),
        ]
        self.seen = [
            (
                rng.choice(["a1", "a1", "a1", "unknown", *OWNERS]),
                random_ts(rng.choice(MICROSECOND_OFFSETS["any fraction"]))
                + rng.choice([0, 0, 9]) * MIN_WINDOW_LENGTH,
                rng.choice([None, *range(9)]),
            )
            for _ in range(160)
        ] + [("a1", None, 1), (None, random_ts(0), 1)]
        self.seen += self.seen[:20]

        windows_df = make_df(
            spark, "id int, owner string, end timestamp_ntz, seconds double", self.asked
        )
        length_col = make_dt_interval(secs="seconds")
        self.windows = Windows(
            windows_df, "owner", "end", MIN_WINDOW_LENGTH, length_col
        )
        self.events = Events(
            make_df(spark, "member string, ts timestamp_ntz, value int", self.seen),
            "member",
            "ts",
            {
                "n": count_measure(),
                "sum": total("value"),
                "max": max_measure("value"),
                "min": min_measure("value"),
            },
            members=make_df(spark, "member string, owner string", OWNERS.items()),
            count_members_as="members",
        )

    def inside(self, window):
        _, owner, end, seconds = window
        return [
            (member, ts, value)
            for member, ts, value in self.seen
            if owner and end and ts and OWNERS.get(member) == owner
            if end - timedelta(seconds=seconds) <= ts < end
        ]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins enabled, then disabled to simulate large tables."""
    options = {}
    if request.param == "shuffled":
        monkeypatch.setattr("netweft.operators.joins.MAX_BROADCAST_ROWS", 0)
        options["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with session_options(spark, options):
        yield


def summarize(events):
    values = [value for _, _, value in events if value is not None]
    return len(events) or None, *(
        agg_fn(values) if values else None for agg_fn in (sum, max, min)
    )


@pytest.mark.parametrize("ends", MICROSECOND_OFFSETS)
def test_aggregates_and_distinct_members_are_exact(spark, either_join, ends):
    case = LookbackCase(spark, MICROSECOND_OFFSETS[ends])
    expected = []
    for window in case.asked:
        events = case.inside(window)
        expected.append(
            (window[0], *summarize(events), len({row[0] for row in events}) or None)
        )
    result = case.windows.aggregate(case.events).drop("owner", "end", "seconds")
    assert_same_rows(result.collect(), expected)


def test_break_down_returns_one_row_per_window_and_value(spark, either_join):
    case = LookbackCase(spark, MICROSECOND_OFFSETS["a microsecond apart"])
    counts = Counter(
        (window[0], row[2]) for window in case.asked for row in case.inside(window)
    )
    result = case.windows.break_down(case.events, by=["value"]).select(
        "id", "value", "n"
    )
    assert_same_rows(result.collect(), [(*key, n) for key, n in counts.items()])


def test_exclude_returns_events_outside_all_windows(spark, either_join):
    case = LookbackCase(spark, MICROSECOND_OFFSETS["any fraction"])
    matched_events = {row for window in case.asked for row in case.inside(window)}
    expected = [row for row in case.seen if row[1] and row not in matched_events]
    assert_same_rows(case.windows.exclude(case.events).collect(), expected)


def test_periods_cover_all_windows_and_skip_long_gaps(spark):
    ends = [at("00:10") + timedelta(days=day * day) for day in range(40)]
    windows_df = make_df(
        spark, "key string, end timestamp_ntz", [("a", end) for end in [*ends, None]]
    )
    periods = Windows(windows_df, "key", "end", timedelta(hours=1)).periods()
    inside = [end - timedelta(minutes=minutes) for end in ends for minutes in (1, 60)]
    outside = [
        ends[0] - timedelta(hours=2),
        ends[-1] - timedelta(days=1),
        at("2100-01-01"),
    ]
    covered = [
        ts for ts in inside + outside for first, last in periods if first <= ts <= last
    ]
    assert covered == inside
    assert Windows(windows_df.limit(0), "key", "end", MIN_WINDOW_LENGTH).periods() == []


def test_scales_to_hot_key_with_billions_of_window_event_pairs(spark):
    start = lit("2024-03-31 01:00:00").cast("timestamp_ntz")

    def make_series(count, step):
        ts = (start + lit(step) * col("id")).alias("ts")
        return spark.range(count).select(lit("hot").alias("key"), "id", ts)

    windows_df = make_series(7200, timedelta(seconds=1)).withColumnRenamed("ts", "end")
    events = Events(
        make_series(1_800_000, timedelta(milliseconds=4)),
        "key",
        "ts",
        {"n": count_measure()},
    )
    actual = (
        Windows(windows_df, "key", "end", timedelta(hours=1))
        .aggregate(events)
        .collect()
    )
    assert all((row.n or 0) == 250 * min(row.id, 3600) for row in actual)
