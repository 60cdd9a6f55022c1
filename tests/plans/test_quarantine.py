"""Tests for the clean and quarantined tables written by the poll quarantine job."""

from __future__ import annotations

from netweft import jobs
from netweft.plans.quality.quarantine import CLEAN_POLLS, QUARANTINED_POLLS
from tests.support import assert_same_rows, at, collect_by_key, poll


def test_keeps_latest_valid_poll_and_quarantines_the_rest(spark, sources, warehouse):
    polls = [
        poll("10:00", 1),
        poll("10:00", 2, received="10:01"),
        poll("10:00", 101, received="10:02", poll_status="OK"),
        *[poll("10:05", 3)] * 3,
        poll("10:10", 4, poll_status=""),
        poll("10:15", None, poll_status=None),
    ]
    jobs.poll_quarantine(
        spark, sources(interface_polls=polls), warehouse_dir=str(warehouse.folder)
    )

    clean = collect_by_key(
        warehouse.table(CLEAN_POLLS).read(), "metric_ts", "utilization_pct_out"
    )
    assert clean == {at("10:00"): 2, at("10:05"): 3, at("10:15"): None}
    quarantined = (
        warehouse.table(QUARANTINED_POLLS)
        .read()
        .select("utilization_pct_out", "verdict")
    )
    superseded = [(utilization, "superseded") for utilization in (1.0, 3.0, 3.0)]
    expected = [*superseded, (101.0, "bad_range"), (4.0, "bad_status")]
    assert_same_rows(quarantined.collect(), expected)
