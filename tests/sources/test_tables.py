"""Tests for table overwrites and merges, including recovery from interrupted runs."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, format_string, raise_error, when

from netweft.session import session_options
from netweft.sources.tables import TableSpec
from tests.support import assert_same_rows, at, list_data_files, make_df

PARTITIONED_SPEC = TableSpec(
    "notes", keys=("key",), cluster_by="ts", partition_by="day", rows_move=True
)
UNPARTITIONED_SPEC = TableSpec("notes", keys=("key",))
MONDAY = at("2024-04-01 09:00")
TUESDAY = at("2024-04-02 09:00")
FRIDAY = at("2024-04-05 09:00")
INITIAL_ROWS = [
    ("a", MONDAY, 1),
    ("b", TUESDAY, 1),
    ("c", TUESDAY, 1),
    ("undated", None, 1),
]


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(
        spark, "key string, ts timestamp_ntz, version int", rows
    )


def assert_table_rows(table, expected):
    """Assert that both the table API and a direct Parquet read return the expected rows."""
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(
        table.spark.read.parquet(str(table.folder)).drop("day").collect(), expected
    )


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=["dated", "flat"]
)
def test_merge_upserts_rows_and_is_idempotent(warehouse, notes, spec):
    table = warehouse.table(spec).merge(notes(*INITIAL_ROWS))
    changes = [("b", TUESDAY, None), ("d", FRIDAY, 2), ("e", None, 2)]
    for _ in range(2):
        assert_table_rows(
            table.merge(notes(*changes)), [INITIAL_ROWS[0], *INITIAL_ROWS[2:], *changes]
        )
    assert not list_data_files(warehouse.folder / "_staging")


def test_each_file_is_sorted_by_time(warehouse, notes):
    rows = [
        (str(n), at(f"2024-04-0{1 + n % 2} {n * 7 % 24:02}:{n % 60:02}"), 1)
        for n in range(99)
    ]
    table = (
        warehouse.table(PARTITIONED_SPEC)
        .replace(notes(*rows[:60]))
        .merge(notes(*rows[60:]))
    )
    assert len(list_data_files(table.folder)) == 2
    for name in list_data_files(table.folder):
        timestamps = pq.ParquetFile(f"{table.folder}/{name}").read()["ts"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_merge_rewrites_only_affected_partitions(warehouse, notes):
    table = warehouse.table(PARTITIONED_SPEC).replace(notes(*INITIAL_ROWS))
    files_before = list_data_files(table.folder)
    table.merge(notes()).merge(notes(("b", TUESDAY, 2)))
    assert {
        Path(name).parent.name for name in files_before ^ list_data_files(table.folder)
    } == {"day=2024-04-02"}


def test_merge_leaves_no_stale_rows_after_partition_move_or_delete(warehouse, notes):
    table = warehouse.table(PARTITIONED_SPEC).replace(notes(*INITIAL_ROWS))
    moved_rows = [("a", FRIDAY, 2), ("undated", FRIDAY, 2)]
    table.merge(notes(*moved_rows), withdrawn=notes(INITIAL_ROWS[0], INITIAL_ROWS[1]))
    assert_table_rows(table, [*moved_rows, INITIAL_ROWS[2]])


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(
    spark, warehouse, notes
):
    table = warehouse.table(PARTITIONED_SPEC).replace(notes(*INITIAL_ROWS))
    with session_options(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert_table_rows(
            table.replace(table.read().where("key = 'a'")), INITIAL_ROWS[:1]
        )


def test_failed_replace_preserves_existing_rows(warehouse, notes):
    table = warehouse.table(PARTITIONED_SPEC).replace(notes(*INITIAL_ROWS))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            notes(*INITIAL_ROWS).withColumn(
                "version", raise_error("broken").cast("int")
            )
        )
    assert_table_rows(warehouse.table(PARTITIONED_SPEC).merge(notes()), INITIAL_ROWS)


def test_staged_merge_is_not_visible_until_next_run_publishes_it(warehouse, notes):
    warehouse.table(PARTITIONED_SPEC).replace(notes(*INITIAL_ROWS)).stage_merge(
        notes(("d", FRIDAY, 2))
    )
    reopened_table = warehouse.table(PARTITIONED_SPEC)
    assert_table_rows(reopened_table, INITIAL_ROWS)
    assert reopened_table.high_water_mark("ts") == FRIDAY
    updated_row = ("d", FRIDAY, 3)
    assert_table_rows(
        reopened_table.merge(notes(updated_row)).merge(notes()),
        [*INITIAL_ROWS, updated_row],
    )


@pytest.mark.parametrize(
    ("spec", "lost"), [(PARTITIONED_SPEC, "/day=2024-04-02"), (UNPARTITIONED_SPEC, "")]
)
def test_publish_recovers_rows_after_interrupted_write(warehouse, notes, spec, lost):
    table = warehouse.table(spec).replace(notes(*INITIAL_ROWS))
    table.stage_merge(notes(("b", TUESDAY, 2)))
    # Simulate a crash after the old files are deleted but before the new ones are in place.
    notes().write.mode("overwrite").parquet(f"{table.folder}{lost}")
    reopened_table = warehouse.table(spec)
    reopened_table.publish()
    assert_table_rows(
        reopened_table, [INITIAL_ROWS[0], ("b", TUESDAY, 2), *INITIAL_ROWS[2:]]
    )


def test_high_water_mark_skips_empty_and_null_partitions(warehouse, notes):
    table = warehouse.table(PARTITIONED_SPEC)
    assert table.high_water_mark("ts") is None
    assert table.replace(notes()).high_water_mark("ts") is None
    table.merge(notes(*INITIAL_ROWS, ("d", FRIDAY, 1))).merge(notes(("d", MONDAY, 2)))
    assert table.high_water_mark("ts") == TUESDAY


def test_merge_rejects_schema_mismatch(warehouse, notes):
    table = warehouse.table(PARTITIONED_SPEC).replace(notes(*INITIAL_ROWS))
    with pytest.raises(ValueError, match="rebuild it in full"):
        table.merge(notes(*INITIAL_ROWS).drop("version"))


def test_replace_does_not_overwrite_non_table_directory(warehouse, notes):
    table = warehouse.table(PARTITIONED_SPEC)
    (table.folder / "precious.txt").create_text("keep")
    with pytest.raises(FileExistsError):
        table.replace(notes(*INITIAL_ROWS))
    assert (table.folder / "precious.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "grain, folder", [("day", "2024-04-02"), ("hour", "2024-04-02/hour=9")]
)
def test_table_keeps_original_partition_grain(spark, warehouse, notes, grain, folder):
    monthly_spec = replace(PARTITIONED_SPEC, partition_by="noted_month", grain="month")
    with session_options(spark, {"spark.netweft.folderGrain.notes": grain}):
        files_before = list_data_files(
            warehouse.table(monthly_spec).replace(notes(*INITIAL_ROWS)).folder
        )
    table = warehouse.table(monthly_spec).merge(notes(("b", TUESDAY, 2)))
    rewritten_partitions = {
        str(Path(name).parent) for name in files_before ^ list_data_files(table.folder)
    }
    assert rewritten_partitions == {f"noted_day={folder}"}
    table.merge(notes(("undated", FRIDAY, 2)), withdrawn=notes(INITIAL_ROWS[2]))
    assert_same_rows(
        table.read().collect(),
        [INITIAL_ROWS[0], ("b", TUESDAY, 2), ("undated", FRIDAY, 2)],
    )
    assert table.read_since(TUESDAY).count() == 2


def test_append_once_is_idempotent_per_token(warehouse, notes):
    table = warehouse.table(PARTITIONED_SPEC)
    for token in ("first", "second", "first"):
        table.append_once(notes(*INITIAL_ROWS), token)
    assert_table_rows(table, INITIAL_ROWS * 2)


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=["dated", "flat"]
)
def test_invalid_rows_are_quarantined_and_valid_rows_replace_table(
    warehouse, notes, spec
):
    table = warehouse.table(spec)
    quarantine = warehouse.table(TableSpec("quarantine"))
    reason = when(col("version") > 1, format_string("version = %d/2", "version"))
    invalid_rows = [("d", TUESDAY, 2), (None, None, 3)]
    for valid_rows, rejected_rows in (
        (INITIAL_ROWS, invalid_rows),
        (INITIAL_ROWS[:1], []),
        ([], invalid_rows[:1]),
    ):
        flagged_df = notes(*valid_rows, *rejected_rows).withColumn("reason", reason)
        assert_same_rows(
            table.replace_setting_aside(flagged_df, quarantine).read().collect(),
            valid_rows,
        )
        assert_table_rows(
            quarantine, [(*row, f"version = {row[2]}/2") for row in rejected_rows]
        )
    assert not list_data_files(warehouse.folder / "_appends")


def test_replace_with_quarantine_sorts_by_time_and_preserves_files_on_failure(
    warehouse, notes
):
    table = warehouse.table(PARTITIONED_SPEC)
    quarantine = warehouse.table(TableSpec("quarantine"))
    rows = [
        (str(n), at(f"2024-04-01 {n * 7 % 24:02}:{n:02}"), n % 3) for n in range(60)
    ]
    flagged_df = notes(*rows).withColumn(
        "reason", when(col("version") == 0, "no version")
    )
    table.replace_setting_aside(flagged_df, quarantine)
    failing_df = flagged_df.withColumn("version", raise_error("broken").cast("int"))
    with pytest.raises(SparkRuntimeException):
        table.replace_setting_aside(failing_df, quarantine)
    (name,) = list_data_files(table.folder)
    arrow_table = pq.ParquetFile(f"{table.folder}/{name}").read()
    assert arrow_table.column_names == ["key", "ts", "version"]
    assert arrow_table["ts"].to_pylist() == sorted(
        ts for _, ts, version in rows if version
    )
