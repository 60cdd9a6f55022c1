"""Tests for availability and capacity reports against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

from netweft import jobs
from tests.support import assert_same_rows, at, collect_by_key, device, interface, poll


def make_hourly_polls(utilizations, on: int = 1, **columns) -> list[dict]:
    """Return one poll per utilization value, at hourly intervals starting at midnight."""
    times = (
        str(at("00:00") + timedelta(hours=hour)) for hour in range(len(utilizations))
    )
    return [
        poll(time, utilization, on, **columns)
        for time, utilization in zip(times, utilizations)
    ]


def test_availability_is_zero_without_polls_and_one_for_fully_polled_partial_day(
    spark, sources
):
    times = ("23:52", "23:55", "23:59", "2024-04-01 00:00")
    polls = [
        *map(poll, times),
        poll("23:50", on=2),
        poll("23:55", on=2, poll_status="timeout"),
    ]
    interfaces = [*map(interface, (1, 2, 3)), interface(4, is_monitored=False)]
    folder = sources(interfaces=interfaces, interface_polls=polls)
    availability = jobs.interface_availability(spark, folder)
    sunday = date(2024, 3, 31)
    monday = date(2024, 4, 1)
    assert_same_rows(
        availability.drop("device_id").collect(),
        [
            *[("IF-1", sunday, 2, 1.0), ("IF-1", monday, 1, 1.0)],
            *[("IF-2", sunday, 1, 0.5), ("IF-2", monday, 0, 0.0)],
            *[("IF-3", sunday, 0, 0.0), ("IF-3", monday, 0, 0.0)],
        ],
    )


def test_poll_gap_requires_ten_minutes_and_counts_failures_strictly_inside(
    spark, sources
):
    successful = map(poll, ("10:00", "10:09:59", "10:19:59", "11:00"))
    failed = (
        poll(time, poll_status="timeout")
        for time in ("09:00", "10:30", "10:30", "11:00")
    )
    folder = sources(interfaces=[interface(1)], interface_polls=[*successful, *failed])
    gaps = collect_by_key(
        jobs.poll_gaps(spark, folder), "gap_start_ts", "gap_end_ts", "other_poll_count"
    )
    assert gaps == {
        at("10:09:59"): (at("10:19:59"), 0),
        at("10:19:59"): (at("11:00"), 2),
    }


def test_busiest_interfaces_rank_by_elevated_hours_then_peak_then_id(spark, sources):
    polls = [
        *make_hourly_polls([80, 80], on=2),
        *make_hourly_polls([99, 79], on=1),
        *make_hourly_polls([None], on=3),
    ]
    polls += [poll("05:00", 50, on=number) for number in range(10, 20)]
    interfaces = [interface(number) for number in range(1, 20)]
    folder = sources(devices=[device(1)], interfaces=interfaces, interface_polls=polls)
    ranked = collect_by_key(
        jobs.busiest_interfaces(spark, folder), "interface_rank", "interface_id"
    )
    assert ranked == {
        rank: f"IF-{n}" for rank, n in enumerate([2, 1, *range(10, 18)], 1)
    }


def test_anomaly_requires_twelve_hour_baseline_with_nonzero_variance(spark, sources):
    short_baseline = make_hourly_polls([9, 11] * 5 + [9, 90], 2)
    constant_baseline = make_hourly_polls([5] * 12 + [90], 3)
    polls = [
        *make_hourly_polls([9, 11] * 6 + [14]),
        *short_baseline,
        *constant_baseline,
    ]
    stddev = (12 / 11) ** 0.5
    anomalies = jobs.utilization_anomalies(
        spark, sources(interface_polls=polls)
    ).collect()
    assert_same_rows(
        anomalies, [("IF-1", at("12:00"), 14.0, 12, 10.0, stddev, 4 / stddev)]
    )


def test_forecast_extrapolates_linear_trend_from_global_latest_hour(spark, sources):
    polls = [
        *make_hourly_polls(range(0, 72, 3)),
        *make_hourly_polls([1] * 23, 2),
        poll("2024-04-01 02:00", None, on=3),
    ]
    forecasts = jobs.utilization_forecast(
        spark, sources(interface_polls=polls)
    ).collect()
    assert_same_rows(forecasts, [("IF-1", 24, 78.0, at("2024-04-02 02:00"), 150.0)])


def test_spine_fills_missing_hours_and_sums_errors_over_rolling_24_hours(
    spark, sources
):
    polls = [poll("00:30", 40, in_errors=2, out_errors=3), poll("2024-04-01 00:00", 20)]
    folder = sources(
        devices=[device(1)], interfaces=[interface(1)], interface_polls=polls
    )
    gap_filled_rows = [
        ("DEV-1", at(f"{hour:02}:00"), 0, None, 0, 5) for hour in range(1, 24)
    ]
    assert_same_rows(
        jobs.metrics_on_spine(spark, folder).collect(),
        [
            ("DEV-1", at("00:00"), 1, 40.0, 5, 5),
            *gap_filled_rows,
            ("DEV-1", at("2024-04-01"), 1, 20.0, 0, 0),
        ],
    )
