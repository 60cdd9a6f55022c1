"""Tests for CSV ingestion. All input lines, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import random
from dataclasses import replace

import pytest

from netweft import jobs
from netweft.plans.ingest.loads import CsvFeed, append_csv_folder, load_csv_folder
from netweft.session import session_options
from netweft.sources import csv_files
from netweft.sources.files import SharedPath
from netweft.sources.schemas import INCIDENT
from netweft.sources.tables import TableSpec
from tests.support import assert_same_rows, at, collect_by_key, make_df

FEED = CsvFeed(
    "notes_", {"text": "string", "ts": "timestamp_ntz", "n": "int"}, TableSpec("notes")
)


def test_each_line_is_loaded_or_quarantined_with_reason(warehouse, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    rejected_lines = {
        "Text,TS,n": "bad_value",
        "x,2023-02-30 00:00:00,1": "bad_value",
        "x,,2147483648": "bad_value",
        'x"y,,1': "malformed_line",
        '"x,,1': "malformed_line",
        "x,,1,": "malformed_line",
        " ": "malformed_line",
    }
    valid_lines = ['" Zürn, ""A"" ",2024-03-31 02:30:00,-1', '"",,', '"",,', ""]
    (landing_dir / "notes_1.csv").write_text(
        "\r\n".join(["Text,TS,n", *valid_lines, *rejected_lines]), "utf-8"
    )
    (landing_dir / "notes_2.csv").write_text("text,n,ts\nx,,\n")
    (landing_dir / "notes_3.csv.gz").write_bytes(
        gzip.compress(b"text,ts,n\npacked,,3\n")
    )
    (landing_dir / "notes_4.csv").write_text("")
    (landing_dir / "other.csv").write_text("text,ts,n\nignored,,1\n")

    assert_same_rows(
        load_csv_folder(warehouse, str(landing_dir), FEED).read().collect(),
        [
            (' Zürn, "A" ', at("02:30"), -1, "notes_1.csv"),
            *[(None, None, None, "notes_1.csv")] * 2,
            ("packed", None, 3, "notes_3.csv.gz"),
        ],
    )
    expected = [
        ("notes_1.csv", line, reason) for line, reason in rejected_lines.items()
    ]
    quarantined_rows = warehouse.table(FEED.quarantine).read().collect()
    assert_same_rows(
        quarantined_rows, [*expected, ("notes_2.csv", "x,,", "bad_header")]
    )


def test_lines_round_trip_across_part_files_and_input_splits(spark, tmp_path):
    lines = ["text,ts,n", *(f"line {number % 150},," for number in range(200))]
    rows = [("007", line_no, text) for line_no, text in enumerate(lines, start=1)]
    lines_df = make_df(
        spark, "file_name string, line_no bigint, line_text string", reversed(rows)
    )
    csv_files.write_files(lines_df, str(tmp_path / "files"), lines_per_part=80)
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = csv_files.read_lines(spark, str(tmp_path / "files")).collect()
    assert_same_rows(actual, [("007", lines[0], text) for text in lines[1:]])


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "b", c ' * 30_000
    line = '"' + text.replace('"', '""') + '",,1'
    lines_df = make_df(spark, "header string, line_text string", [("text,ts,n", line)])
    assert csv_files.parse_lines(lines_df, FEED.columns).first().record == (
        text,
        None,
        1,
    )


def test_random_text_round_trips_through_quoting_and_parsing(spark):
    rng = random.Random(5)

    def encode_field(text: str) -> str:
        needs_quotes = '"' in text or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [
        tuple(
            "".join(rng.choices('"", \t\\#a\u00a0😀', k=rng.randrange(5)))
            for _ in "xyz"
        )
        for _ in range(3000)
    ]
    lines_df = make_df(
        spark,
        "line_text string",
        [(",".join(map(encode_field, row)),) for row in records],
    )
    parsed_df = csv_files.parse_lines(lines_df, dict.fromkeys("xyz", "string")).select(
        "record.*"
    )
    assert_same_rows(
        parsed_df.collect(), [[text or None for text in row] for row in records]
    )


def test_loader_and_report_agree_on_byte_order_marks_and_carriage_returns(
    spark, sources
):
    header = ",".join(INCIDENT)
    embedded_cr = 'a,,,,,,"x\ry",,,,'
    trailing_cr = "b,,,,,,,,,,c\r"
    files = {
        "incidents_1": [header, embedded_cr, trailing_cr],
        "incidents_2": [f"\ufeff{header}", embedded_cr],
    }
    line_records = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    source_dir = sources(csv_lines=line_records)
    report = collect_by_key(
        jobs.csv_load_report(spark, source_dir),
        "file_name",
        "header_ok",
        "loaded_lines",
    )
    assert report == {"incidents_1": (True, 2), "incidents_2": (False, 0)}
    text_columns = ("short_description", "linked_change_number")
    loaded = collect_by_key(
        jobs.csv_ingest_incidents(spark, source_dir), "incident_number", *text_columns
    )
    assert loaded == {"a": ("x\ry", None), "b": (None, "c\r")}


def test_append_loads_each_file_exactly_once_after_interruption(
    warehouse, tmp_path, monkeypatch
):
    feed = replace(FEED, stamps_arrival=True, required=("text",))
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    original_move = SharedPath.move_data_files

    def load_batch(time: str, *texts: str):
        for text in texts:
            (landing_dir / f"notes_{text}.csv").write_text(
                f"text,ts,n\n{text},,\n{text},,\n,,\n"
            )
        return append_csv_folder(warehouse, str(landing_dir), feed, at(time))

    def move_then_interrupt(staging_dir, target):
        original_move(staging_dir, target)
        if str(target).endswith("/notes"):
            raise InterruptedError

    load_batch("01:00", "a")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_data_files", move_then_interrupt)
        load_batch("02:00", "b")
    load_batch("03:00", "c")
    stored_rows = load_batch("04:00").read().select("text", "received_ts").collect()
    assert_same_rows(
        stored_rows, [("a", at("01:00")), ("b", at("02:00")), ("c", at("03:00"))] * 2
    )
    reasons = collect_by_key(
        warehouse.table(feed.quarantine).read(), "file_name", "rejection"
    )
    assert reasons == {f"notes_{text}.csv": "missing_value" for text in "abc"}
