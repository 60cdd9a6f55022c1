"""Tests for which rows and partitions an incremental refresh updates or preserves."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from netweft import jobs
from netweft.plans.correlation.model import CORRELATION, refresh_correlation
from netweft.plans.inventory.history import (
    to_inventory_export,
    merge_exports_into_history,
)
from netweft.plans.staging.models import Staged
from netweft.plans.telemetry.rollup import (
    HOURLY_ROLLUP,
    refresh_rollup,
    refresh_telemetry,
)
from netweft.plans.warehouse.refresh import refresh_warehouse
from netweft.sources.raw import MissingColumnError, RawSources
from netweft.sources.schemas import TELEMETRY_FEEDS
from netweft.sources.tables import Table
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    make_valid_network,
    list_data_files,
    device,
    incident,
    interface,
    poll,
    write_records,
)


@pytest.fixture
def staged(spark, sources):
    return lambda **tables: Staged.open(spark, sources(**tables))


def polls_per_hour(table) -> dict[int, int]:
    return {
        hour.hour: n
        for hour, n in collect_by_key(table.read(), "metric_hour", "poll_count").items()
    }


def test_late_arriving_polls_count_only_within_trailing_window(warehouse, staged):
    initial_polls = [
        poll("2024-03-30 20:00"),
        poll("08:00"),
        poll("09:30"),
        poll("12:10"),
    ]
    updated = staged(
        interface_polls=[*initial_polls, poll("08:59:59"), poll("09:00"), poll("13:00")]
    )
    table = refresh_rollup(warehouse, staged(interface_polls=initial_polls))
    files_before = list_data_files(table.folder)

    for _ in range(2):
        assert polls_per_hour(refresh_rollup(warehouse, updated)) == {
            20: 1,
            8: 1,
            9: 2,
            12: 1,
            13: 1,
        }
    unchanged_partitions = {
        path.rpartition("/")[0] for path in files_before & list_data_files(table.folder)
    }
    assert unchanged_partitions == {
        "metric_date=2024-03-30/hour=20",
        "metric_date=2024-03-31/hour=8",
    }
    assert polls_per_hour(refresh_rollup(warehouse, updated, full_refresh=True))[8] == 2


def test_refresh_prunes_older_feed_partitions(spark, warehouse, tmp_path):
    def get_partition_file(feed: str, day: str):
        return (
            tmp_path
            / f"{feed}.parquet/{TELEMETRY_FEEDS[feed].partition}={day}/rows.parquet"
        )

    def refresh():
        refresh_warehouse(spark, str(tmp_path), str(warehouse.folder), at("12:00"))
        return warehouse.table(HOURLY_ROLLUP), warehouse.table(CORRELATION)

    for source, records in make_valid_network().items():
        is_feed = source in TELEMETRY_FEEDS
        path = (
            get_partition_file(source, "2024-03-31")
            if is_feed
            else tmp_path / f"{source}.parquet"
        )
        write_records(path, source, records)
    refresh()

    write_records(
        tmp_path / "incidents.parquet", "incidents", [incident("INC2", "10:15")]
    )
    for feed in TELEMETRY_FEEDS:
        # Write a corrupt file so that any run reading this partition fails.
        get_partition_file(feed, "2024-03-30").parent.mkdir()
        get_partition_file(feed, "2024-03-30").write_text("not Parquet")
    rollup, correlation = refresh()
    assert polls_per_hour(rollup) == {9: 1}
    metric_columns = ("peak_util_out_prior_window", "syslog_events_prior_window")
    assert collect_by_key(correlation.read(), "incident_number", *metric_columns)[
        "INC2"
    ] == (10, 1)
    freshness = jobs.source_freshness(spark, str(tmp_path))
    assert {row.latest_ts for row in freshness.collect()} == {at("09:30")}
    assert max(jobs.time_spine_hourly(spark, str(tmp_path)).collect()) == (
        at("2024-04-30 08:00"),
    )


def test_empty_table_triggers_full_load(warehouse, staged):
    assert refresh_rollup(warehouse, staged()).read().isEmpty()
    table = refresh_rollup(
        warehouse, staged(interface_polls=[poll("01:00"), poll("23:00")])
    )
    assert polls_per_hour(table) == {1: 1, 23: 1}


@pytest.mark.parametrize(
    "stop_at", ["interface_metric_hourly", "interface_performance_hourly"]
)
def test_refresh_recovers_from_interrupted_write(
    warehouse, staged, monkeypatch, stop_at
):
    def stage_network(team, *times):
        inventory = {
            "devices": [device(1, owning_team=team)],
            "interfaces": [interface(1)],
        }
        return staged(
            **inventory, interface_polls=[*map(poll, times), poll("01:00", on=404)]
        )

    original_write = Table._write_partitions

    def drop_partition_and_fail(table, df, emptied):
        if table.spec.name != stop_at:
            return original_write(table, df, emptied)
        original_write(table, df.limit(0), ["2024-03-31/hour=9"])
        raise InterruptedError

    refresh_telemetry(warehouse, stage_network("old", "01:00", "09:00"))
    updated = stage_network("new", "01:00", "09:00", "09:05", "20:00")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write_partitions", drop_partition_and_fail)
        refresh_telemetry(warehouse, updated)

    performance = refresh_telemetry(warehouse, updated).read()
    assert warehouse.table(HOURLY_ROLLUP).read().count() == 4
    assert collect_by_key(performance, "metric_hour", "poll_count", "owning_team") == {
        at("01:00"): (1, "old"),
        at("09:00"): (2, "new"),
        at("20:00"): (1, "new"),
    }


def test_correlation_upserts_only_incidents_after_high_water_mark(warehouse, staged):
    initial_incidents = [
        incident("mark", "10:00"),
        incident("moved", "2024-01-05 10:00"),
    ]
    updated_incidents = [
        incident("mark", "10:00", resolved_ts=at("11:00")),
        incident("moved", "2024-04-01 10:00"),
        incident("at the mark", "10:00"),
        incident("backdated", "09:00"),
        incident("new", "10:00:01"),
    ]
    for incidents in (initial_incidents, updated_incidents, updated_incidents):
        table = refresh_correlation(
            warehouse, staged(devices=[device(1)], incidents=incidents)
        )
    assert collect_by_key(table.read(), "incident_number", "opened_ts", "is_open") == {
        "mark": (at("10:00"), True),
        "moved": (at("2024-04-01 10:00"), True),
        "new": (at("10:00:01"), True),
    }


def test_upsert_ignores_stale_update_in_later_batch(spark, sources, warehouse_dir):
    def upsert(update_id, severity):
        update = incident(
            "a", severity=severity, update_id=update_id, received_ts=at("12:00")
        )
        folder = sources(
            incidents=[incident("a"), incident("b", None)], incident_updates=[update]
        )
        merged = jobs.incident_merge_upsert(spark, folder, warehouse_dir=warehouse_dir)
        return collect_by_key(merged, "incident_number", "severity", "last_update_id")

    assert upsert(7, None) == upsert(6, "S4") == {"a": (None, 7), "b": ("S1", None)}


def test_only_tracked_column_changes_create_scd2_version(spark, warehouse, sources):
    inventories = {
        "01:00": [device(1, owning_team="wan", vendor="first"), device(2)],
        "02:00": [device(1, owning_team="wan", vendor="second")],
        "03:00": [device(1, vendor="second")],
        "04:00": [device(1, owning_team="wan", vendor="second"), device(2)],
    }
    for time in [*inventories, "04:00", "03:00"]:
        devices = RawSources(spark, sources(devices=inventories[time]))["devices"]
        history = merge_exports_into_history(
            warehouse, to_inventory_export(devices, at(time))
        ).read()
    assert_same_rows(
        history.select(
            "device_id", "owning_team", "vendor", "valid_from", "valid_to"
        ).collect(),
        [
            ("DEV-1", "wan", "first", at("01:00"), at("03:00")),
            ("DEV-1", None, "second", at("03:00"), at("04:00")),
            ("DEV-1", "wan", "second", at("04:00"), None),
            ("DEV-2", None, None, at("01:00"), None),
        ],
    )
    conflicting_devices = RawSources(
        spark, sources(devices=[device(1, owning_team="lan")])
    )["devices"]
    with pytest.raises(ValueError, match="DEV-1 has changed"):
        merge_exports_into_history(
            warehouse, to_inventory_export(conflicting_devices, at("04:00"))
        )


def test_renamed_source_column_fails_jobs_without_modifying_table(
    spark, sources, warehouse_dir
):
    folder = sources(**make_valid_network())
    jobs.interface_metric_hourly(spark, folder, warehouse_dir=warehouse_dir)
    files_before = list_data_files(warehouse_dir)
    for source, column in (
        ("interface_polls", "utilization_pct_out"),
        ("incidents", "cmdb_ci"),
    ):
        path = f"{folder}/{source}.parquet"
        pq.write_table(pq.read_table(path).rename_columns({column: "renamed"}), path)

    for run_job in (
        lambda: jobs.interface_metric_hourly(
            spark, folder, warehouse_dir=warehouse_dir
        ),
        lambda: jobs.incident_telemetry_correlation(
            spark, folder, warehouse_dir=warehouse_dir
        ),
        lambda: refresh_warehouse(spark, folder, warehouse_dir, at("12:00")),
        lambda: jobs.ci_resolved(spark, folder),
        lambda: jobs.check_accepted_range(spark, folder),
    ):
        with pytest.raises(MissingColumnError, match="utilization_pct_out|cmdb_ci"):
            run_job()
    assert list_data_files(warehouse_dir) == files_before
