"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from netweft.plain_sql import plain_sql
from netweft.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp. A time without a date defaults to 2024-03-31."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-31 {text}")


def device(number: int, hostname: str | None = None, **columns) -> dict:
    hostname = f"sw-{number}" if hostname is None else hostname
    names = {"hostname": hostname, "fqdn": f"{hostname}.net.example"}
    return {"device_id": f"DEV-{number}", **names, **columns}


def interface(number: int, on_device: int = 1, **columns) -> dict:
    ids = {"interface_id": f"IF-{number}", "device_id": f"DEV-{on_device}"}
    return {**ids, "is_monitored": True, **columns}


def poll(
    time: str, load: float | None = 10.0, on: int = 1, received: str = "", **columns
) -> dict:
    timestamps = {"metric_ts": at(time), "received_ts": at(received or time)}
    readings = {"utilization_pct_out": load, "poll_status": "ok"}
    return {"interface_id": f"IF-{on}", **timestamps, **readings, **columns}


def event(
    number: int, time: str, severity: int | None = 3, received: str = "", **columns
) -> dict:
    timestamps = {"event_ts": at(time), "received_ts": at(received or time)}
    return {
        "event_id": number,
        "device_id": "DEV-1",
        "severity": severity,
        **timestamps,
        **columns,
    }


def incident(
    number: str, opened: str | None = "10:00", ci: str | None = "sw-1", **columns
) -> dict:
    fields = {"opened_ts": opened and at(opened), "cmdb_ci": ci, "severity": "S1"}
    return {"incident_number": number, **fields, **columns}


def change(
    number: str, start: str | None, end: str | None, ci: str = "sw-1", **columns
) -> dict:
    timestamps = {
        "planned_start_ts": start and at(start),
        "planned_end_ts": end and at(end),
    }
    return {"change_number": number, "cmdb_ci": ci, **timestamps, **columns}


def make_valid_network() -> dict[str, list[dict]]:
    """Return a dataset with one record per table that passes every declared check."""
    return {
        "sites": [{"site_code": "A", "region": "north"}],
        "devices": [device(1, site_code="A")],
        "interfaces": [interface(1)],
        "interface_polls": [poll("09:30")],
        "device_health": [{"device_id": "DEV-1", "metric_ts": at("09:30")}],
        "syslog_events": [event(1, "09:30")],
        "incidents": [incident("INC1")],
        "change_requests": [change("CHG1", "09:00", "11:00", outcome="successful")],
        "issues": [{"issue_key": "NET-1"}],
    }


def list_data_files(folder) -> set[str]:
    """Return relative Parquet paths under `folder`. Spark uses new file names on every write."""
    root = Path(str(folder))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def final_plan(df) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def broadcast_keys(df) -> set[str]:
    """Return the join keys of the broadcast hash joins in the `final_plan`."""
    keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", final_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(keys)))


@contextmanager
def logged_events(spark, folder: Path):
    """Capture Spark events logged during the block. The yielded list is populated on exit."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    folder.mkdir()
    log_uri = jvm.java.net.URI(folder.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, log_uri, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_text().splitlines()))


def get_initial_plans(events: list[dict]) -> list[str]:
    """Return the initial physical plan of each query captured by `logged_events`."""
    start_events = (
        entry for entry in events if entry["Event"].endswith("SQLExecutionStart")
    )
    return [entry["physicalPlanDescription"] for entry in start_events]


def make_arrow_table(columns: dict[str, str], records: list[dict]) -> pa.Table:
    unknown_columns = {name for record in records for name in record} - set(columns)
    assert not unknown_columns, f"unknown columns {unknown_columns}"
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema: str, rows):
    """A DataFrame from tuples, with a schema like "key string, ts timestamp_ntz"."""
    columns = dict(field.split() for field in schema.split(","))
    table = make_arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    return spark.createDataFrame(table, schema)


def write_records(path: Path, source: str, records: list[dict]) -> None:
    """Write a source's records to one Parquet file, filling omitted columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[source], records), path)


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to `folder` and return its path. Omitted tables are empty."""
    assert set(tables) <= set(SCHEMAS)
    for source in SCHEMAS:
        write_records(folder / f"{source}.parquet", source, tables.get(source, []))
    return str(folder)


def collect_by_key(df, key: str, *columns: str) -> dict:
    """Collect `columns` into a dict indexed by `key`, which must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_sql(source_dir: str, sql: str):
    connection = duckdb.connect()
    for source in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{source}.parquet").create_view(source)
    return connection.sql(sql)


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, with a float tolerance for summation order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.6f}" for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, name: str, source_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the named reference SQL query."""
    expected = run_sql(source_dir, plain_sql(name))
    spark_types = [
        SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())
