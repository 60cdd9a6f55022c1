"""Tests for build job outputs and for skipping downstream models when a check fails."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from netweft import jobs
from netweft.plans.inventory.dimension import DEVICE_DIMENSION
from netweft.plans.warehouse.builds import CHECK_RESULTS
from netweft.plans.warehouse.models import MODELS, with_ancestors
from netweft.plans.warehouse.refresh import refresh_warehouse
from netweft.session import session_options
from netweft.sources.raw import MissingColumnError, RawSources
from netweft.sources.schemas import SCHEMAS, TELEMETRY_FEEDS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_by_key,
    make_valid_network,
    list_data_files,
    device,
    event,
    incident,
    interface,
    logged_events,
    get_initial_plans,
    poll,
)

CORRELATION = "incident_telemetry_correlation"
STORED_MODEL_NAMES = [
    name for name, model in MODELS.items() if model.materialization != "view"
]


def test_build_on_valid_sources_passes_all_checks_and_is_idempotent(
    spark, sources, warehouse
):
    folder = sources(**make_valid_network())

    def build():
        report = jobs.warehouse_build(
            spark, folder, warehouse_dir=str(warehouse.folder)
        )
        assert collect_by_key(report, "model", "status") == dict.fromkeys(
            MODELS, "built"
        )
        return [
            spark.read.parquet(str(warehouse.folder / name)).collect()
            for name in STORED_MODEL_NAMES
        ]

    for first_rows, second_rows in zip(build(), build()):
        assert first_rows
        assert_same_rows(second_rows, first_rows)
    status_counts = warehouse.table(CHECK_RESULTS).read().groupBy("status").count()
    assert status_counts.collect() == [("pass", 74)]


def test_low_resolution_rate_skips_correlation(spark, sources, warehouse):
    folder = sources(
        **{**make_valid_network(), "incidents": [incident("a"), incident("b", ci="?")]}
    )
    report = jobs.warehouse_build(
        spark, folder, warehouse_dir=str(warehouse.folder), select=[CORRELATION]
    )
    outcomes = collect_by_key(report, "model", "status", "row_count")
    assert outcomes.pop(CORRELATION) == ("skipped", None)
    assert set(outcomes) == set(MODELS[CORRELATION].parents)
    assert not any((warehouse.folder / name).exists() for name in STORED_MODEL_NAMES)
    failed_checks = warehouse.table(CHECK_RESULTS).read().where("status = 'fail'")
    assert collect_by_key(failed_checks, "model", "check_name") == {
        "ci_resolved": "resolution_rate"
    }


def test_skip_checks_still_runs_resolution_rate_check(spark, sources, warehouse):
    folder = sources(**make_valid_network())
    warehouse_dir = str(warehouse.folder)
    for model, expected in (
        ("interface_metric_hourly", []),
        ("ci_resolved", [("resolution_rate",)]),
    ):
        report = jobs.warehouse_build(
            spark, folder, warehouse_dir=warehouse_dir, select=[model], skip_checks=True
        )
        assert collect_by_key(report, "model", "status", "row_count") == {
            name: ("built", 1 if name == "ci_resolved" else None)
            for name in with_ancestors([model])
        }
        assert (
            warehouse.table(CHECK_RESULTS).read().select("check_name").collect()
            == expected
        )


def test_gated_build_skips_only_models_downstream_of_failure(spark, sources, warehouse):
    def build(tables):
        folder = sources(**tables)
        report = jobs.gated_build(spark, folder, warehouse_dir=str(warehouse.folder))
        assert_matches_sql(report, "gated_build", folder)
        return collect_by_key(report.where("status <> 'passed'"), "model", "status")

    assert build(make_valid_network()) == {}
    dimension_files = list_data_files(warehouse.table(DEVICE_DIMENSION).folder)
    assert build(
        {**make_valid_network(), "interfaces": [interface(1, on_device=404)]}
    ) == {
        "stage_interface": "failed",
        "dim_device": "skipped",
        "interface_performance_hourly": "skipped",
        CORRELATION: "skipped",
    }
    assert list_data_files(warehouse.table(DEVICE_DIMENSION).folder) == dimension_files


def test_missing_column_error_names_source_and_column(spark, sources):
    folder = sources(**make_valid_network())
    path = f"{folder}/devices.parquet"
    pq.write_table(pq.read_table(path).drop_columns("fqdn"), path)
    with pytest.raises(MissingColumnError, match="devices lacks column fqdn"):
        jobs.staging_build(spark, folder)


def test_with_ancestors_sorts_topologically_and_rejects_unknown_models():
    order = with_ancestors(MODELS)
    assert all(
        set(MODELS[name].parents) <= set(order[:index])
        for index, name in enumerate(order)
    )
    with pytest.raises(ValueError, match="unknown model dim_devices"):
        with_ancestors(["dim_devices"])


def test_refresh_from_catalog_tables_reports_changes_and_is_idempotent(
    spark, sources, warehouse
):
    def refresh(time, **tables):
        raw = RawSources(spark, sources(**{**make_valid_network(), **tables}))
        for name in make_valid_network():
            raw[name].createOrReplaceTempView(f"raw_{name}")
        report = refresh_warehouse(spark, "table:raw_", str(warehouse.folder), at(time))
        stored_rows = [
            set(spark.read.parquet(f"{warehouse.folder}/{n}").collect())
            for n in STORED_MODEL_NAMES
        ]
        return collect_by_key(report, *report.columns), stored_rows

    refresh("12:00")
    updated_tables = {
        "devices": [device(1, owning_team="wan"), device(2)],
        "interface_polls": [poll("09:30"), poll("13:00"), poll("13:00", on=404)],
        "incidents": [
            incident("INC1"),
            incident("INC2", "13:30"),
            incident("INC3", ci="?"),
        ],
    }
    report, stored_rows = refresh("14:00", **updated_tables)
    assert report == {
        "time_spine_hourly": (
            "built",
            (5 * 365 + 2 + 30) * 24,
            0,
            at("2024-04-30 13:00"),
        ),
        "device_snapshot": ("built", 2, 1, at("14:00")),
        "dim_device": ("built", 2, 0, None),
        "interface_metric_hourly": ("built", 2, 1, at("13:00")),
        "interface_performance_hourly": ("built", 1, 1, at("13:00")),
        CORRELATION: ("skipped", 0, 0, at("10:00")),
    }
    assert refresh("14:00", **updated_tables)[1] == stored_rows


def test_all_models_pass_after_quarantining_invalid_rows(spark, sources, warehouse):
    extra_rows = {
        "sites": [{"site_code": "B"}],
        "devices": [
            device(0, "sw-1", site_code="B"),
            device(2, "SW-1", site_code="A"),
            device(3),
        ],
        "interfaces": [interface(2, on_device=2)],
        "interface_polls": [poll("09:30"), poll("09:35", 101), poll("09:35", on=404)],
        "syslog_events": [event(1, "09:30"), *[event(2, "09:30", 9)] * 2],
    }
    folder = sources(
        **{
            name: rows + extra_rows.get(name, [])
            for name, rows in make_valid_network().items()
        }
    )

    report = jobs.source_quarantine_build(
        spark, folder, warehouse_dir=str(warehouse.folder)
    )

    assert set(collect_by_key(report, "model", "status").values()) == {"passed"}
    affected_models = report.where("quarantined_rows > 0")
    assert collect_by_key(
        affected_models, "model", "row_count", "quarantined_rows"
    ) == {
        "stage_device": (1, 3),
        "stage_interface": (1, 1),
        "stage_interface_metric": (3, 1),
        "stage_syslog_event": (1, 3),
    }
    quarantined = spark.read.parquet(f"{warehouse.folder}/quarantine/devices")
    assert collect_by_key(quarantined, "device_id", "hostname", "reason") == {
        "DEV-0": ("sw-1", "not_null site_region"),
        "DEV-2": ("SW-1", "unique hostname"),
        "DEV-3": ("sw-3", "not_null site_region"),
    }


def test_quarantine_reads_each_source_once_and_sorts_only_feeds(
    spark, sources, tmp_path
):
    folder = sources(**make_valid_network())
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with logged_events(spark, tmp_path / "log") as events:
            jobs.source_quarantine_build(spark, folder)
    for source in make_valid_network():
        scan_plans = [
            plan
            for plan in get_initial_plans(events)
            if f"{folder}/{source}.parquet" in plan
        ]
        assert len(scan_plans) == 1, source
        assert source in TELEMETRY_FEEDS or "Sort (" not in scan_plans[0], source


def test_rerun_quarantines_null_and_duplicate_keys_without_data_loss(
    spark, sources, warehouse
):
    edge_case_rows = {
        "sites": [{"region": "south"}],
        "interfaces": [interface(1), interface(2, is_monitored=None)],
        "interface_polls": [
            poll("09:00", None, poll_status=None),
            poll("09:05", interface_id=None),
            poll("09:10", metric_ts=None),
        ],
        "syslog_events": [event(1, "09:40"), event(None, "09:30"), {"event_id": 2}],
        "incidents": [incident(None), incident(None), incident("INC2", None)],
    }
    tables = {
        name: rows + edge_case_rows.get(name, [])
        for name, rows in make_valid_network().items()
    }
    folder = sources(**{**tables, "issues": []})
    for input_dir in (sources(**make_valid_network()), folder):
        jobs.source_quarantine_build(
            spark, input_dir, warehouse_dir=str(warehouse.folder)
        )

    raw = RawSources(spark, folder)
    clean = RawSources(spark, f"{warehouse.folder}/clean_sources")
    reasons_by_source = {}
    for source in tables:
        quarantined = spark.read.parquet(f"{warehouse.folder}/quarantine/{source}")
        assert quarantined.columns == [*SCHEMAS[source], "reason"]
        combined = clean[source].union(quarantined.drop("reason"))
        assert_same_rows(combined.collect(), raw[source].collect())
        reasons_by_source[source] = sorted(row.reason for row in quarantined.collect())
    assert {
        source: reasons for source, reasons in reasons_by_source.items() if reasons
    } == {
        "sites": ["not_null site_code"],
        "interfaces": ["not_null is_monitored", *["unique interface_id"] * 2],
        "interface_polls": ["not_null interface_id", "not_null metric_ts"],
        "syslog_events": ["not_null event_id", "unique event_id"],
        "incidents": [*["not_null incident_number"] * 2, "not_null opened_ts"],
    }
    assert collect_by_key(clean["syslog_events"], "event_id", "event_ts") == {
        1: at("09:30"),
        2: None,
    }
