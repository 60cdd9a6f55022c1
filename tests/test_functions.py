"""Tests for column expressions on edge cases where the usual Spark built-in would be wrong."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit, timestamp_micros

from netweft.functions import numbers, text, times
from netweft.settings import Settings
from tests.support import at

# This local time does not exist in the session time zone because of daylight saving.
DST_GAP_TIME = at("02:30:15.5")


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def timestamp_literal(time: str):
    return times.timestamp(at(time))


def test_normalize_name_lowercases_and_trims_only_spaces(spark):
    names = [" ZÜRN-1 ", "\tSW\u00a0", "   ", None]
    cleaned = evaluate(spark, *(text.normalize_name(lit(name)) for name in names))
    assert cleaned == ("zürn-1", "\tsw\u00a0", "", None)


def test_blank_text_becomes_null(spark):
    cleaned = (text.blank_to_null(lit(value)) for value in (" Up ", "\t", "  ", ""))
    assert evaluate(spark, *cleaned) == ("Up", "\t", None, None)


def test_extracts_only_first_asset_tag(spark):
    texts = ["ab / dev-012 DEV-3", "DEV-x"]
    assert evaluate(spark, *(text.extract_first_asset_tag(lit(t)) for t in texts)) == (
        "DEV-012",
        None,
    )


def test_percentage_rounds_half_up(spark):
    cases = [(201, 20000, 2), (1, 16, 1), (2, 3, 2), (0, 0, 2)]
    percentages = (
        numbers.percentage(lit(n), lit(total), scale) for n, total, scale in cases
    )
    assert evaluate(spark, *percentages) == (1.01, 6.3, 66.67, None)


def test_non_finite_numbers_become_null(spark):
    values = [-1.5, float("nan"), float("inf"), float("-inf")]
    assert evaluate(spark, *(numbers.finite_or_null(lit(v)) for v in values)) == (
        -1.5,
        None,
        None,
        None,
    )


def test_minutes_are_counted_as_boundaries_crossed(spark):
    intervals = [("10:00:59", "10:01"), ("10:00", "10:00:59"), ("10:01", "10:00:59")]
    intervals += [("01:30", "03:30")]
    minutes = (
        times.minute_boundaries_between(
            timestamp_literal(start), timestamp_literal(end)
        )
        for start, end in intervals
    )
    assert evaluate(spark, *minutes) == (1, 0, -1, 120)


def test_truncation_ignores_daylight_saving(spark):
    truncated = (
        times.truncate(times.timestamp(DST_GAP_TIME), grain) for grain in times.GRAINS
    )
    expected = (
        "02:00",
        "2024-03-31",
        "2024-03-25",
        "2024-03-01",
        "2024-01-01",
        "2024-01-01",
    )
    assert evaluate(spark, *truncated) == tuple(map(at, expected))


@pytest.mark.parametrize("moment", [DST_GAP_TIME, at("1969-12-31 23:59:59.9")])
def test_bucketing_and_instant_conversion_preserve_wall_clock_time(spark, moment):
    instant = timestamp_micros(
        lit((moment - datetime(1970, 1, 1)) // times.MICROSECOND)
    )
    hour_start = times.bucket_start(times.timestamp(moment), times.HOUR)
    bucket, round_tripped = evaluate(spark, hour_start, times.from_instant(instant))
    assert bucket == moment.replace(minute=0, second=0, microsecond=0)
    assert round_tripped == moment


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_datetime = datetime(2024, 3, 31, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, times.timestamp(aware_datetime)) == (at("10:00"),)


@pytest.mark.parametrize(
    "wrong",
    [
        {"lookback_hours": 0},
        {"severities": "S1"},
        {"min_resolution_rate": 80},
        {"late_data_hours": 1.5},
        {"warn_after_hours": 30},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
