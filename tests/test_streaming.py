"""Streaming tests that write input one file at a time to control each micro-batch's contents."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from netweft import jobs
from netweft.plans.correlation.model import CORRELATION
from netweft.plans.inventory.history import DEVICE_HISTORY
from netweft.plans.telemetry.rollup import HOURLY_ROLLUP, PERFORMANCE
from netweft.sources.raw import RawSources
from netweft.sources.tables import Table
from netweft.streaming import inventory, polls, syslog, tickets
from netweft.streaming.feeds import Replay, read_feed
from netweft.streaming.sinks import run_available_now, for_each_batch
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_by_key,
    list_data_files,
    device,
    event,
    incident,
    interface,
    logged_events,
    get_initial_plans,
    poll,
    write_records,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a factory that returns a source's stream and a function to append an input file."""

    def create_feed(source):
        source_dir = tmp_path / source
        file_counter = count()
        source_dir.mkdir()

        def add_file(*records):
            write_records(
                source_dir / f"{next(file_counter)}.parquet", source, list(records)
            )

        return read_feed(spark, str(source_dir), source), add_file

    return create_feed


@pytest.fixture
def raw(spark, sources):
    return RawSources(spark, sources(devices=[device(1)]))


def polls_per_hour(warehouse):
    return collect_by_key(
        warehouse.table(HOURLY_ROLLUP).read(), "metric_hour", "poll_count"
    )


def sum_task_metric(events, group, metric):
    task_metrics = (
        entry["Task Metrics"] for entry in events if "Task Metrics" in entry
    )
    return sum(metrics[group][metric] for metrics in task_metrics)


def test_rollup_includes_only_polls_within_allowed_lateness(
    spark, warehouse, feed, raw
):
    stream, add_file = feed("interface_polls")
    writer = polls.write_hourly_rollup(stream, warehouse, raw)
    future_dated_poll = poll("2024-06-01 00:00", on=2, received="02:10")
    for batch in (
        [poll("02:05"), future_dated_poll],
        [poll("05:50")],
        [poll("05:55")],
        [poll("02:59:59", received="05:59:59"), poll("02:30", received="05:59:59")],
        [poll("23:00")],
        [poll("23:05")],
    ):
        add_file(*batch)
        run_available_now(spark, writer)

    expected = {"02:00": 2, "05:00": 2, "23:00": 2, "2024-06-01": 1}
    assert polls_per_hour(warehouse) == {at(hour): n for hour, n in expected.items()}

    run_available_now(spark, polls.write_late_polls(stream, warehouse))
    late_df = spark.read.parquet(str(warehouse.folder / polls.LATE_POLLS))
    assert [row.metric_ts for row in late_df.collect()] == [at("02:30")]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_polls_are_counted_or_stored_as_late_in_any_file_order(
    spark, warehouse, feed, raw, order
):
    files = [
        [poll("10:05"), poll("14:20"), poll("14:25")],
        [poll("2024-04-09 20:00")],
        [poll("10:55", received="13:50"), poll("10:45", received="13:50")],
    ]
    stream, add_file = feed("interface_polls")
    for file_index in order:
        add_file(*files[file_index])
        run_available_now(spark, polls.write_hourly_rollup(stream, warehouse, raw))
    run_available_now(spark, polls.write_late_polls(stream, warehouse))
    assert polls_per_hour(warehouse) == {
        at("10:00"): 2,
        at("14:00"): 2,
        at("2024-04-09 20:00"): 1,
    }
    assert spark.read.parquet(str(warehouse.folder / polls.LATE_POLLS)).count() == 1


def test_stream_updates_only_affected_partition_of_batch_rollup(
    spark, warehouse, feed, sources
):
    existing_polls = [poll(f"10:{minute:02}") for minute in range(0, 55, 5)]
    source_dir = sources(interface_polls=[poll("09:00"), *existing_polls])
    jobs.interface_metric_hourly(spark, source_dir, warehouse_dir=str(warehouse.folder))
    files_before = list_data_files(warehouse.table(HOURLY_ROLLUP).folder)

    stream, add_file = feed("interface_polls")
    add_file(poll("10:55"), existing_polls[-1])
    run_available_now(
        spark,
        polls.write_hourly_rollup(stream, warehouse, RawSources(spark, source_dir)),
    )

    assert polls_per_hour(warehouse) == {at("09:00"): 1, at("10:00"): 12}
    changed_files = files_before ^ list_data_files(
        warehouse.table(HOURLY_ROLLUP).folder
    )
    assert {path.split("/")[1] for path in changed_files} == {"hour=10"}


def test_batch_retry_after_merge_is_idempotent(
    spark, warehouse, feed, raw, monkeypatch
):
    stream, add_file = feed("interface_polls")
    writer = polls.write_hourly_rollup(stream, warehouse, raw)
    original_merge = Table.merge

    def merge_then_fail(table, df):
        original_merge(table, df)
        raise InterruptedError

    add_file(poll("10:00"))
    run_available_now(spark, writer)
    add_file(poll("10:05"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "merge", merge_then_fail)
        run_available_now(spark, writer)
    add_file(poll("10:10"))
    run_available_now(spark, writer)
    assert polls_per_hour(warehouse) == {at("10:00"): 3}


def test_affected_hours_are_found_in_one_pass(
    spark, warehouse, feed, sources, tmp_path
):
    raw = RawSources(spark, sources(interfaces=[interface(1)], devices=[device(1)]))
    stream, add_file = feed("interface_polls")
    add_file(*[poll("10:00")] * 100)
    with logged_events(spark, tmp_path / "log") as events:
        run_available_now(spark, polls.write_performance(stream, warehouse, raw))
    assert sum_task_metric(events, "Input Metrics", "Records Read") // 100 <= 4
    assert (
        sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Records Written")
        // 100
        == 1
    )
    assert [
        row.poll_count for row in warehouse.table(PERFORMANCE).read().collect()
    ] == [100]


def test_batch_and_hourly_rollup_are_each_written_once(
    spark, warehouse, feed, raw, tmp_path
):
    stream, add_file = feed("interface_polls")
    null_key_polls = [poll("10:00", interface_id=None), poll("10:00", metric_ts=None)]
    add_file(*[poll("10:00")] * 100, *null_key_polls)
    with logged_events(spark, tmp_path / "log") as events:
        run_available_now(spark, polls.write_hourly_rollup(stream, warehouse, raw))
    poll_count, key_count, hour_count = 101, 2, 1
    assert (
        sum_task_metric(events, "Output Metrics", "Records Written")
        == poll_count + key_count + hour_count
    )
    assert sum_task_metric(events, "Input Metrics", "Records Read") // 100 == 3
    assert polls_per_hour(warehouse) == {at("10:00"): 100}
    # Splitting a skewed hourly partition across tasks requires adaptive query execution (AQE).
    rebalance_plans = [
        plan for plan in get_initial_plans(events) if "REBALANCE" in plan
    ]
    assert len(rebalance_plans) == 2 and all(
        "AdaptiveSparkPlan" in plan for plan in rebalance_plans
    )


def test_edge_case_polls_do_not_update_other_interface_hours(
    spark, warehouse, feed, sources
):
    stream, add_file = feed("interface_polls")
    required_cols = ("interface_id", "metric_ts", "received_ts")
    interfaces = [interface(1), interface(2)]
    invalid_polls = [poll("10:10", **{col_name: None}) for col_name in required_cols]
    for team, batch in (
        ("old", [poll("10:00"), poll("10:00", on=2)]),
        ("new", [*[poll("10:05", None, on=2)] * 2, *invalid_polls]),
        ("newer", [poll("10:15", received="13:16")]),
        ("newest", []),
    ):
        source_dir = sources(
            interfaces=interfaces, devices=[device(1, owning_team=team)]
        )
        add_file(*batch)
        run_available_now(
            spark,
            polls.write_performance(stream, warehouse, RawSources(spark, source_dir)),
        )
    performance_df = warehouse.table(PERFORMANCE).read()
    actual = collect_by_key(performance_df, "interface_id", "poll_count", "owning_team")
    assert actual == {"IF-1": (1, "old"), "IF-2": (3, "new")}
    assert warehouse.table(HOURLY_ROLLUP).read().count() == 2


def test_windows_deduplicate_events_and_emit_on_first_critical_event(
    spark, warehouse, feed
):
    stream, add_file = feed("syslog_events")
    writer = syslog.write_critical_windows(stream, warehouse)
    later_events = [event(3, "2024-04-09", 6)]
    for batch in (
        later_events,
        [event(1, "02:00", 6)],
        [event(1, "02:00", 6), event(2, "02:45", 2)],
    ):
        add_file(*batch)
        run_available_now(spark, writer)
    windows = collect_by_key(
        warehouse.table(syslog.CRITICAL_WINDOWS).read(), "window_start", "event_count"
    )
    assert windows == {at("02:00"): 2, at("02:15"): 1, at("02:30"): 1, at("02:45"): 1}


def test_incidents_join_events_regardless_of_arrival_order(spark, warehouse, feed, raw):
    (incidents, add_incidents), (events, add_events) = feed("incidents"), feed(
        "syslog_events"
    )
    writer = syslog.write_incident_events(incidents, events, warehouse, raw)

    add_events(
        event(1, "08:59:59"), event(2, "09:00"), event(3, "09:30", 4), event(4, "10:00")
    )
    run_available_now(spark, writer)
    add_incidents(incident("ten"), incident("much later", "2024-04-09 10:00"))
    add_events(event(2, "09:00"), event(5, "12:50"), event(8, "2024-04-20"))
    run_available_now(spark, writer)
    add_events(event(6, "09:59", received="12:59"), event(7, "09:58", received="12:59"))
    add_events(event(2, "09:00"))
    add_incidents(incident("backdated", "13:00"))
    run_available_now(spark, writer)

    joined_df = warehouse.table(syslog.INCIDENT_EVENTS).read()
    assert collect_by_key(joined_df, "event_id", "incident_number") == {
        2: "ten",
        6: "ten",
        5: "backdated",
    }


def test_highest_update_id_determines_ticket_state_and_scope(
    spark, warehouse, feed, raw
):
    def make_update(update_id, *incident_args, **columns):
        return incident(
            *incident_args, update_id=update_id, received_ts=at("12:00"), **columns
        )

    stream, add_file = feed("incident_updates")
    writer = tickets.write_correlation(stream, warehouse, raw)
    add_file(
        make_update(5, "resolved", resolved_ts=at("11:00")),
        make_update(6, "downgraded", "2023-01-01"),
    )
    run_available_now(spark, writer)
    add_file(
        make_update(4, "resolved"),
        make_update(7, "downgraded", severity="S4"),
        make_update(8, "old", "01:00"),
    )
    run_available_now(spark, writer)
    actual = collect_by_key(
        warehouse.table(CORRELATION).read(), "incident_number", "is_open"
    )
    assert actual == {"resolved": False, "old": True}


def test_device_history_handles_partial_and_multiple_exports_per_batch(
    spark, warehouse, feed
):
    def make_export(device_number, export_time, team):
        return device(device_number, exported_ts=at(export_time), owning_team=team)

    stream, add_file = feed("device_exports")
    writer = inventory.write_device_history(stream, warehouse)
    add_file(make_export(1, "01:00", "a"))
    run_available_now(spark, writer)
    add_file(
        make_export(1, "01:00", "a"),
        make_export(2, "01:00", "a"),
        make_export(1, "02:00", "b"),
        make_export(1, "03:00", "b"),
    )
    run_available_now(spark, writer)
    assert_same_rows(
        warehouse.table(DEVICE_HISTORY)
        .read()
        .select("device_id", "valid_to")
        .collect(),
        [("DEV-1", at("02:00")), ("DEV-1", None), ("DEV-2", None)],
    )


@pytest.mark.parametrize("deliveries", [1, 5])
def test_replay_is_idempotent_and_independent_of_batching(
    spark, odd_dir, warehouse_dir, deliveries
):
    for _ in range(2):
        rollup_df = jobs.stream_hourly_rollup(
            spark, odd_dir, warehouse_dir=warehouse_dir, deliveries=deliveries
        )
        assert_matches_sql(rollup_df, "stream_hourly_rollup", odd_dir)


def test_replay_rerun_processes_newly_added_rows(spark, sources, warehouse_dir):
    for rows in ([poll("10:00")], [poll("10:00"), poll("10:00"), poll("09:00")]):
        source_dir = sources(
            interface_polls=rows, interfaces=[interface(1)], devices=[device(1)]
        )
        rollup_df = jobs.stream_hourly_rollup(
            spark, source_dir, warehouse_dir=warehouse_dir, deliveries=1
        )
    performance_df = jobs.stream_interface_performance(
        spark, source_dir, warehouse_dir=warehouse_dir
    )
    for df in (rollup_df, performance_df):
        assert collect_by_key(df, "metric_hour", "poll_count") == {
            at("09:00"): 1,
            at("10:00"): 2,
        }


def test_replay_splits_batches_without_buffering_rows(
    spark, sources, warehouse, tmp_path
):
    hours = [14, 10, 12, 15, 11, 13]
    raw = RawSources(
        spark, sources(interface_polls=[poll(f"{hour}:00") for hour in hours])
    )
    replay = Replay(warehouse, raw, "drill", deliveries=3)
    batches = []
    with logged_events(spark, tmp_path / "log") as events:
        stream = replay.stream("interface_polls")
    task_metrics = [
        entry["Task Metrics"] for entry in events if "Task Metrics" in entry
    ]
    assert {metrics["Peak Execution Memory"] for metrics in task_metrics} == {0}

    def collect_batch_hours(batch_df, token):
        batches.append(sorted(row.metric_ts.hour for row in batch_df.collect()))

    replay.run(for_each_batch(stream, warehouse, "drill", collect_batch_hours))
    assert batches == [[10, 11], [12, 13], [14, 15]]


def test_freshness_is_tracked_without_sorting_polls(spark, sources, tmp_path):
    rows = [poll("23:00", poll_status="timeout"), poll("01:00", on=2), poll("12:00")]
    source_dir = sources(
        interface_polls=rows, interfaces=[interface(n) for n in (1, 2, 3)]
    )
    with logged_events(spark, tmp_path / "log") as events:
        freshness_df = jobs.stream_interface_freshness(spark, source_dir)
    plans = "".join(entry.get("physicalPlanDescription", "") for entry in events)
    assert "WriteFiles" in plans and "Sort (" not in plans
    assert collect_by_key(
        freshness_df, "interface_id", "last_poll_ts", "last_ok_ts", "status"
    ) == {
        "IF-1": (at("23:00"), at("12:00"), "pass"),
        "IF-2": (at("01:00"), at("01:00"), "warn"),
        "IF-3": (None, None, "error"),
    }
