"""Test the pipeline end to end with one case per stage, and each stage on edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from netweft.sources.scratch import materialize
from tests.llm.corpus import labels, prose
from tests.support import make_df

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
INTERNAL_COLUMN_NAMES = (
    "block copy count document length piece rate removed_spans shuffle_key".split()
)
NULL = (1, None, None, None, None)
EMPTY = (2, "", "en", "a", 0)
LONG = (3, prose(3, 10_000), "en", "a", None)
ORIGINAL = (4, prose(4), "en", "b", 7)
COPY = (5, prose(4), None, "b", 7)
NAMELESS = (None, prose(4), "en", None, 7)
EDGE_CASE_ROWS = [NULL, NULL, EMPTY, LONG, ORIGINAL, ORIGINAL, COPY, NAMELESS]


@pytest.fixture
def apply_stage(spark, tmp_path):
    """Run one stage with no valid labels and extra input columns that clash with internal names."""
    labels(spark, "toxic", [(None, 1), (4, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    def run_stage(stage_name: str, rows) -> list:
        docs_df = make_df(spark, COLUMNS, [(*row, "") for row in rows])
        docs_df = docs_df.withColumns(
            {column: lit("x") for column in INTERNAL_COLUMN_NAMES}
        )
        return dict(STAGES)[stage_name](spark, docs_df, str(tmp_path)).collect()

    return run_stage


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insults are synthetic test data.
    texts = {
        n: prose(n) + " you stupid idiot, loser" * (n % 5 == 0) for n in range(100)
    }
    passage = prose(500, 60)
    texts |= {101: prose(1), 102: f"{prose(2)} and more", 103: None, 104: ""}
    texts |= {106: f"{prose(106)} {passage}", 107: f"{prose(107)}\t{passage}"}
    rows = [
        (n, text, None, "a" if n % 3 else None, len(text or ""), "")
        for n, text in texts.items()
    ]
    labels_df = labels(spark, "toxic", [(n, int(n % 5 == 0)) for n in range(80)])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = make_df(spark, COLUMNS, rows)
    outputs = []
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs.append(docs_df.collect())
    non_toxic, deduplicated, trimmed, mixed, packed = outputs

    assert all(tuple(output[0].asDict()) == DOCUMENT_COLUMNS for output in outputs[:-1])
    assert {row.doc_id for row in non_toxic} == {n for n in texts if n % 5}
    assert set(deduplicated) == {
        row for row in non_toxic if row.doc_id not in (101, 102)
    }
    trimmed_text = f"{prose(107)}\t"
    assert set(trimmed) - set(deduplicated) == {
        (107, trimmed_text, None, "a", len(trimmed_text))
    }
    assert len(trimmed) == len(deduplicated)
    assert set(mixed) < set(trimmed) and len(mixed) > len(set(mixed))
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("name", dict(STAGES))
def test_empty_input_returns_no_rows(apply_stage, name):
    assert apply_stage(name, []) == []


@pytest.mark.parametrize(
    "name, expected",
    [
        ("toxicity", EDGE_CASE_ROWS),
        ("near_duplicates", [NULL, NULL, EMPTY, LONG, ORIGINAL, NAMELESS]),
        (
            "repeated_passages",
            [(5, "", None, "b", 0) if row is COPY else row for row in EDGE_CASE_ROWS],
        ),
    ],
)
def test_filters_retain_expected_edge_case_rows(apply_stage, name, expected):
    assert Counter(apply_stage(name, EDGE_CASE_ROWS)) == Counter(expected)


def test_mixing_preserves_edge_case_values_and_replicates_duplicates_equally(
    apply_stage,
):
    copy_counts = Counter(apply_stage("mixing", EDGE_CASE_ROWS))
    assert copy_counts and set(copy_counts) <= set(EDGE_CASE_ROWS)
    assert copy_counts[NULL] % 2 == copy_counts[ORIGINAL] % 2 == 0


def test_packing_includes_every_edge_case_row(apply_stage):
    chunks = apply_stage("packing", EDGE_CASE_ROWS)
    first_chunk_doc_ids = [chunk.doc_id for chunk in chunks if chunk.piece == 0]
    assert Counter(first_chunk_doc_ids) == Counter(row[0] for row in EDGE_CASE_ROWS)
    assert {chunk.length for chunk in chunks if chunk.doc_id in (1, 2)} == {1}
    assert max(chunk.offset + chunk.length for chunk in chunks) == 4096
