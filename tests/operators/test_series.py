"""Test bucketed time series operators against a sequential scan of each key's sorted rows."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from netweft.operators.measures import count_measure
from netweft.operators.series import (
    fill_missing_hours,
    find_runs,
    find_sessions,
    find_transitions,
    join_as_of,
)
from tests.support import assert_same_rows, at, make_df

GAP = timedelta(minutes=10)
SCHEMA = "key string, ts timestamp_ntz, value int"


def generate_readings(seed: int) -> list[tuple]:
    """Generate sorted series with gaps that are small, just under GAP, exactly GAP or days long."""
    rng, rows = random.Random(seed), []
    for key, length in {"hot": 400, "lone": 1, "usual": 60}.items():
        ts = at("01:00")
        for _ in range(length):
            ts += timedelta(
                seconds=rng.choice([0.5, 30, 30, 60, 300, 599.999999, 600, 200_000])
            )
            rows.append((key, ts, rng.randrange(10)))
    return rows


def brute_force_runs(rows, condition):
    runs, previous = [], None
    for key, ts, value in rows:
        if not condition(value):
            previous = None
            continue
        if previous and previous[0] == key and ts - previous[1] < GAP:
            runs[-1][2:] = ts, runs[-1][3] + 1
        else:
            runs.append([key, ts, ts, 1])
        previous = key, ts
    return runs


def test_sessions_end_when_gap_reaches_threshold(spark):
    rows = sorted(generate_readings(1) + generate_readings(1)[:50])
    df_with_null_ts = make_df(spark, SCHEMA, [*rows, ("hot", None, 1)])
    sessions_df = find_sessions(
        df_with_null_ts, "key", "ts", GAP, {"n": count_measure()}
    )
    assert_same_rows(sessions_df.collect(), brute_force_runs(rows, lambda value: True))


def test_runs_end_when_condition_is_false_or_null(spark):
    rows = [(key, ts, value or None) for key, ts, value in generate_readings(2)]
    is_high = col("value") > 2
    runs_df = find_runs(
        make_df(spark, SCHEMA, rows), "key", "ts", is_high, GAP, {"n": count_measure()}
    )
    assert_same_rows(
        runs_df.collect(), brute_force_runs(rows, lambda value: (value or 0) > 2)
    )


def test_transitions_compare_consecutive_rows_across_buckets(spark):
    rows = generate_readings(3)
    is_decrease = col("value") < col("previous.value")
    transitions_df = find_transitions(
        make_df(spark, SCHEMA, rows), "key", "ts", ["value"], is_decrease
    )
    expected = [(*b, *a[1:]) for a, b in pairwise(rows) if a[0] == b[0] and b[2] < a[2]]
    assert_same_rows(
        transitions_df.select("key", "ts", "value", "previous.*").collect(), expected
    )


@pytest.mark.parametrize("on", [["key"], []])
def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, on):
    history = [
        (key, ts, value or None)
        for key, ts, value in generate_readings(4)
        if on or key == "hot"
    ]
    queries = [row[:2] for row in generate_readings(5) + history[:40] + history[:5]]
    queries += [("hot", None), (None, at("2030-01-01")), ("hot", at("2000-01-01"))]

    def lookup_as_of(key, ts):
        candidates = [
            row[1:]
            for row in history
            if ts and row[1] <= ts and (not on or row[0] == key)
        ]
        return max(candidates, default=(None, None))

    versions_df = make_df(spark, "key string, since timestamp_ntz, value int", history)
    queries_df = make_df(spark, "key string, ts timestamp_ntz", queries)
    joined_df = join_as_of(
        queries_df, "ts", versions_df.select(*on, "since", "value"), "since", on
    )
    assert_same_rows(
        joined_df.collect(), [(*row, *lookup_as_of(*row)) for row in queries]
    )


def test_fill_missing_hours_covers_time_range_for_every_key(spark):
    series_df = make_df(spark, SCHEMA, [("a", at("02:00"), 5), (None, at("09:00"), 6)])
    range_df = make_df(spark, "ts timestamp_ntz", [(at("03:00"),), (at("01:00"),)])
    expected = [
        (key, at(hour), 5 if (key, hour) == ("a", "02:00") else None)
        for key in ("a", None)
        for hour in ("01:00", "02:00", "03:00")
    ]
    assert_same_rows(
        fill_missing_hours(series_df, "key", "ts", range_df).collect(), expected
    )
    assert fill_missing_hours(series_df, "key", "ts", range_df.limit(0)).isEmpty()
