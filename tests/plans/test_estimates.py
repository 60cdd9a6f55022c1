"""Tests for sketch error bounds against exact results, and for log template mining."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from netweft import jobs
from netweft.plain_sql import plain_sql
from tests.support import collect_by_key, event, run_sql


@pytest.fixture(params=["large", "odd"])
def folder(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "large" else odd_dir


@pytest.mark.parametrize("broadcast", [True, False])
def test_latency_percentiles_are_within_rank_error(
    spark, folder, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr("netweft.operators.joins.MAX_BROADCAST_ROWS", 0)
    exact = run_sql(folder, plain_sql("sorted_latency_readings"))
    readings = {row[:3]: row[3] for row in exact.fetchall()}
    rows = jobs.approx_latency_percentiles(spark, folder).collect()
    assert {row[:3]: row.reading_count for row in rows} == {
        k: len(v) for k, v in readings.items()
    }
    for row in rows:
        values, n = readings[row[:3]], row.reading_count
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            low = math.floor((quantile - 0.002) * n)
            high = math.ceil((quantile + 0.002) * n)
            assert repr(estimate) in map(repr, values[max(low, 1) - 1 : high])


def test_distinct_device_counts_are_within_five_percent(spark, folder):
    exact = sorted(run_sql(folder, plain_sql("exact_alerting_devices")).fetchall())
    rows = sorted(jobs.approx_distinct_alerting_devices(spark, folder).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    for approx_row, exact_row in zip(rows, exact):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def assert_noisy_sources_are_found(spark, folder):
    exact = run_sql(folder, plain_sql("exact_syslog_sources"))
    counts = {row[:2]: row[2] for row in exact.fetchall()}
    total = sum(counts.values())
    rows = jobs.approx_noisy_syslog_sources(spark, folder).collect()
    assert {key for key, n in counts.items() if n >= 0.002 * total} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert row.total_rows == total
        assert counts[row[:2]] >= 0.001 * total
        assert abs(row.estimated_count - counts[row[:2]]) <= 0.0005 * total


def test_finds_all_noisy_sources(spark, folder):
    assert_noisy_sources_are_found(spark, folder)


def test_finds_noisy_sources_when_cardinality_exceeds_sketch_capacity(spark, sources):
    rare_mnemonics = [f"rare {index}" for index in range(49_000)]
    mnemonics = (
        ['odd "name", [1]'] * 100 + rare_mnemonics + [""] * 851 + ["too quiet"] * 49
    )
    events = [
        event(event_id, "10:00", mnemonic=name)
        for event_id, name in enumerate(mnemonics)
    ]
    assert_noisy_sources_are_found(spark, sources(syslog_events=events))


def test_templates_mask_variables_and_keep_distinguishing_tokens(spark, sources):
    # These log lines and user names are synthetic test data.
    users = ("ash", "birch", "cedar", "elm", "fir", "oak")
    port_events = (
        "went down",
        "came up",
        "lost carrier",
        "detected loop",
        "was reset",
        "is full",
    )
    messages = [(f"%AUTH-6-IN: user {name} signed in", "IN") for name in users] + [
        ("%AUTH-6-IN: user yew  signed in", None),
        ("%PORT-3-STATE: eth0/1 is up", "STATE"),
        ("%PORT-3-STATE: eth0/22 is up", "STATE"),
        ("%PORT-3-STATE: eth0/1 is down", "STATE"),
        ('Dump of "fan tray"\n' + "0x1f " * 5000 + "ends", None),
        ('Dump of "psu" 0x2 ends', None),
        *((f"{name} logged in from console", None) for name in (*users, "pine", "yew")),
        *((f"Interface eth1 {port_event}", None) for port_event in port_events),
        *((f"{name} saved draft as {name[::-1]}", None) for name in users),
        *((f"ash saved draft as {name}", None) for name in users),
        *((name, None) for name in users),
        ("denied user=ash role=guest", None),
        ("42", "NUMBER"),
        (None, "EMPTY"),
    ]
    events = [
        event(event_id, "10:00", raw_message=text, mnemonic=mnemonic)
        for event_id, (text, mnemonic) in enumerate(messages)
    ]
    templates = jobs.syslog_template_mining(spark, sources(syslog_events=events))
    assert collect_by_key(
        templates, "template", "event_count", "unparsed_count", "mnemonic"
    ) == {
        "%AUTH-6-IN: user <*> signed in": (7, 1, "IN"),
        "%PORT-3-STATE: <*> is up": (2, 0, "STATE"),
        "%PORT-3-STATE: <*> is down": (1, 0, "STATE"),
        "Dump of <*> ends": (2, 2, None),
        "<*> logged in from console": (8, 8, None),
        **{f"Interface <*> {port_event}": (1, 1, None) for port_event in port_events},
        "<*> saved draft as <*>": (12, 12, None),
        **dict.fromkeys(users, (1, 1, None)),
        "denied user=<*> role=<*>": (1, 1, None),
        "<*>": (1, 0, "NUMBER"),
    }


def test_mined_template_counts_match_parsed_mnemonic_counts(spark, sample_dir):
    templates = jobs.syslog_template_mining(spark, sample_dir).collect()
    counts_by_mnemonic = defaultdict(int)
    for row in templates:
        counts_by_mnemonic[row.mnemonic] += row.event_count - row.unparsed_count
        counts_by_mnemonic[None] += row.unparsed_count
    reference_sql = plain_sql("messages_per_mnemonic")
    assert counts_by_mnemonic == dict(run_sql(sample_dir, reference_sql).fetchall())
    assert len(templates) <= 2 * len(counts_by_mnemonic)


def test_top_60_templates_cover_most_relay_messages(spark, data_root):
    folder = str(data_root / "sf0.1")
    templates = jobs.relay_message_templates(spark, folder).collect()
    counts = sorted((row.message_count for row in templates), reverse=True)
    non_blank_count_sql = r"SELECT count(DISTINCT message_id) FROM relay_messages WHERE raw_message ~ '(?s).*\S.*'"
    assert [(sum(counts),)] == run_sql(folder, non_blank_count_sql).fetchall()
    assert sum(counts[:60]) > 0.98 * sum(counts) and counts[0] < 0.2 * sum(counts)
    is_new_by_template = {
        row.template: row.is_new for row in templates if row.message_count >= 20
    }
    assert is_new_by_template["<*> logged in from console"] is False and any(
        is_new_by_template.values()
    )
