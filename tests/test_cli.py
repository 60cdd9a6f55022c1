"""Tests for the CLI, run against a small shared warehouse."""

from __future__ import annotations

import csv

import pytest

from netweft import jobs
from netweft.cli import main
from netweft.sources.raw import RawSources
from tests.support import (
    assert_same_rows,
    at,
    make_valid_network,
    event,
    incident,
    poll,
    write_records,
    write_sources,
)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    source_dir = write_sources(
        tmp_path_factory.mktemp("sources"), **make_valid_network()
    )
    options = [
        "--sources",
        source_dir,
        "--warehouse",
        str(tmp_path_factory.mktemp("warehouse")),
    ]
    assert main(["build", *options, "--as-of", "2024-04-01"]) == 0
    return options


@pytest.fixture
def result_of(spark, tmp_path):
    def run(*args):
        assert main([*args, "--output", str(tmp_path / "result")]) == 0
        return spark.read.parquet(str(tmp_path / "result")).collect()

    return run


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(jobs.JOBS) and all(descriptions.values())


def test_metrics_command_combines_multiple_marts(folders, result_of):
    args = "peak_utilization incident_count --by site_region --grain month".split()
    rows = result_of("metrics", *args, *folders[2:], "--where", "site_code = 'A'")
    assert rows == [("month", at("2024-03-01"), "north", 10, 1)]


@pytest.mark.parametrize(
    "options",
    [
        [],
        ["--by", "match_method"],
        ["--by", "vendor", "--where", "incident_severity = 'S1'"],
    ],
)
def test_fill_gaps_uses_stored_time_spine(spark, folders, result_of, options):
    args = ["incident_count", "--grain", "year", "--fill-gaps", *options]
    rows = result_of("metrics", *args, *folders[2:])
    counts = sorted((row.period_start.year, row.incident_count) for row in rows)
    assert counts == [(year, int(year == 2024)) for year in range(2019, 2025)]


def test_sql_command_queries_views_and_stored_tables(folders, result_of):
    query = "SELECT match_method, site_region FROM ci_resolved JOIN dim_device USING (device_id)"
    assert result_of("sql", query, *folders) == [("exact", "north")]


def test_settings_are_passed_to_job(folders, result_of):
    assert (
        result_of("run", "incident_scope", *folders[:2], "--severities", "S3", "S4")
        == []
    )


def test_exit_code_reflects_check_results(folders):
    assert main(["check", *folders]) == 0
    assert main(["freshness", *folders[:2], "--as-of", "2024-03-31 23:00"]) == 0
    assert main(["freshness", *folders[:2], "--as-of", "2024-04-05 00:00"]) == 1


@pytest.mark.parametrize("source", ["interfaces", "syslog_events"])
def test_source_round_trips_through_csv(spark, folders, tmp_path, source):
    original_df = RawSources(spark, folders[1])[source].drop("received_ts")
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows([original_df.columns, *original_df.collect()])
    assert (
        main(
            ["load-csv", source, str(tmp_path / "export.csv"), "--into", str(tmp_path)]
        )
        == 0
    )

    loaded_sources = RawSources(spark, str(tmp_path))
    loaded_sources.verify(source)
    assert_same_rows(
        loaded_sources[source].drop("received_ts").collect(), original_df.collect()
    )


def test_streamed_polls_update_all_downstream_tables(spark, folders, tmp_path):
    landing_dir = tmp_path / "landed"
    warehouse_dir = tmp_path / "live"
    polls = [poll("10:00"), poll("01:00", received="10:00")]
    write_records(landing_dir / "first.parquet", "interface_polls", polls)
    path_args = [str(landing_dir), *folders[:2], "--warehouse", str(warehouse_dir)]
    assert main(["stream", "interface_polls", *path_args]) == 0
    table_dirs = [
        path for path in warehouse_dir.iterdir() if not path.name.startswith("_")
    ]
    assert [spark.read.parquet(str(table_dir)).count() for table_dir in table_dirs] == [
        1
    ] * 5


def test_streamed_incidents_and_syslog_combine_with_existing_sources(
    spark, folders, tmp_path
):
    update = incident("INC2", update_id=1, received_ts=at("12:00"))
    records_by_source = {
        "incident_updates": update,
        "incidents": incident("INC3"),
        "syslog_events": event(2, "09:45"),
    }
    for source, record in records_by_source.items():
        write_records(tmp_path / f"{source}/first.parquet", source, [record])

    def run_stream(source, table, *extra_args):
        path_args = [
            str(tmp_path / source),
            *folders[:2],
            "--warehouse",
            str(tmp_path / "live"),
        ]
        assert main(["stream", source, *path_args, *extra_args]) == 0
        return sorted(
            row[0] for row in spark.read.parquet(f"{tmp_path}/live/{table}").collect()
        )

    assert run_stream("incident_updates", "incident_telemetry_correlation") == [
        "INC1",
        "INC2",
    ]
    incident_args = ["--incidents", str(tmp_path / "incidents")]
    assert run_stream("syslog_events", "incident_critical_events", *incident_args) == [
        "INC3"
    ]


def test_invalid_request_exits_with_error_message(folders, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["metrics", "uptime", *folders[2:]])
    assert "unknown metric 'uptime'" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        main(["metrics", "device_count", "--warehouse", str(tmp_path)])
    assert "dim_device has not been built" in capsys.readouterr().err
