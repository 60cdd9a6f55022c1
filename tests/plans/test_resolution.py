"""Tests for the incident-to-device resolution rules against hand-labeled incidents."""

from __future__ import annotations

import pytest

from netweft import jobs
from netweft.settings import Settings
from tests.support import at, broadcast_keys, collect_by_key, device, incident

# Hostnames intentionally overlap to exercise ambiguous matches.
DEVICES = [
    device(1),
    device(2, " SW-10 "),
    device(3, "a_b"),
    device(5, "twin"),
    device(4, "TWIN"),
]
UNRESOLVED = (None, "unresolved")
CASES = {
    "a whole name beats a contained one": (" SW-10 ", None, ("DEV-2", "exact")),
    "qualified name": ("SW-1.net.example", None, ("DEV-1", "fqdn")),
    "a tag beats a contained name": ("sw-1 / dev-2", None, ("DEV-2", "asset_tag")),
    "only the first tag counts": ("DEV-999 DEV-1", None, UNRESOLVED),
    "the lowest id wins, not the longest name": (
        "uplink to sw-10",
        None,
        ("DEV-1", "embedded"),
    ),
    "a tab is not trimmed": ("\tsw-1", None, ("DEV-1", "embedded")),
    "namesakes": ("twin", None, ("DEV-4", "exact")),
    "no item": (None, "SW-1 down", ("DEV-1", "description")),
    "blank item": ("  ", "SW-1 down", ("DEV-1", "description")),
    "a name at the end of a long text": (
        None,
        "." * 20_000 + "a_b",
        ("DEV-3", "description"),
    ),
    "an unknown item hides the description": ("unknown", "sw-1 down", UNRESOLVED),
    "an underscore is no wildcard": ("x axb y", None, UNRESOLVED),
    "nothing at all": (None, None, UNRESOLVED),
}


def test_match_rules_apply_in_priority_order(spark, sources):
    incidents = [
        incident(name, ci=ci, short_description=text)
        for name, (ci, text, _) in CASES.items()
    ]
    jobs.ci_resolved(spark, sources(devices=DEVICES, incidents=incidents))
    actual = collect_by_key(
        spark.table("ci_resolved"), "incident_number", "device_id", "match_method"
    )
    assert actual == {name: case[-1] for name, case in CASES.items()}


@pytest.mark.parametrize(
    ("known", "unknown", "minimum", "verdict"),
    [
        (4, 1, 0.8, (80.0, 0.8, True)),
        (3, 2, 0.8, (60.0, 0.6, False)),
        (3, 2, 0.5, (60.0, 0.6, True)),
        (0, 0, 0.8, (None, 0.0, False)),
    ],
)
def test_resolution_rate_check_fails_only_below_minimum(
    spark, sources, known, unknown, minimum, verdict
):
    incidents = [
        incident(str(n), ci=ci)
        for n, ci in enumerate(["sw-1"] * known + ["?"] * unknown)
    ]
    folder = sources(devices=DEVICES, incidents=incidents)
    result = jobs.check_resolution_rate(
        spark, folder, settings=Settings(min_resolution_rate=minimum)
    )
    assert result.select("pct", "actual_resolution_rate", "passed").collect() == [
        verdict
    ]


def test_rule_ablation_leaves_incidents_unresolved_or_reassigned(spark, sources):
    ci_values = ["sw-10", "sw-1", "a_b", "DEV-3", "DEV-4"]
    folder = sources(
        devices=DEVICES, incidents=[incident(ci, ci=ci) for ci in ci_values]
    )
    ablation = jobs.resolver_tier_ablation(spark, folder)
    actual = collect_by_key(
        ablation, "left_out", "resolved", "reassigned", "passes_gate"
    )
    assert actual["none"] == actual["fqdn"] == (5, 0, True)
    assert actual["exact"] == (5, 1, True)
    assert actual["asset_tag"] == (3, 0, False)


def test_match_method_shares_are_sorted_by_count_descending(spark, sources):
    incidents = [
        incident(str(n), ci=ci) for n, ci in enumerate(["?", "?", "sw-1", "DEV-1"])
    ]
    shares = jobs.match_method_share(
        spark, sources(devices=DEVICES, incidents=incidents)
    )
    assert shares.collect() == [
        ("unresolved", 2, 50.0, 1),
        ("asset_tag", 1, 25.0, 2),
        ("exact", 1, 25.0, 3),
    ]


def test_historical_hostname_matches_only_within_validity_interval(spark, sources):
    exports = [
        device(1, "old", exported_ts=at("06:00")),
        device(1, exported_ts=at("12:00")),
    ]
    incidents = [incident(time, time, "old") for time in ("05:59", "06:00", "12:00")]
    folder = sources(devices=DEVICES, device_exports=exports, incidents=incidents)
    assert collect_by_key(
        jobs.ci_resolved_as_of(spark, folder), "incident_number", "device_id"
    ) == {
        "05:59": None,
        "06:00": "DEV-1",
        "12:00": None,
    }


def test_incidents_and_match_text_are_not_broadcast(spark, sources):
    folder = sources(
        devices=DEVICES, incidents=[incident("known"), incident("other", ci="?")]
    )
    resolved = jobs.ci_resolved(spark, folder).where("is_resolved")
    assert collect_by_key(resolved, "incident_number", "device_id") == {
        "known": "DEV-1"
    }
    assert "_wording" not in broadcast_keys(resolved)


def test_only_hostname_prefixes_are_broadcast(spark, sources):
    incidents = [incident("whole"), incident("inner", ci="uplink to a_b")]
    resolved = jobs.ci_resolved(spark, sources(devices=DEVICES, incidents=incidents))
    assert collect_by_key(resolved, "incident_number", "device_id") == {
        "whole": "DEV-1",
        "inner": "DEV-3",
    }
    assert broadcast_keys(resolved) == {"_head"}
