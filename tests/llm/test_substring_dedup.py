"""Test suffix arrays and substring deduplication against brute-force implementations."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from netweft.llm import jobs
from netweft.llm.passages import Anchoring, find_repeated_spans
from netweft.llm.substring_dedup import strip_spans, remove_duplicate_substrings
from netweft.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import make_documents_df, prose

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)


def brute_force_dedup(
    texts: dict[int, bytes], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        windows = [text[pos : pos + length] for pos in range(len(text) - length + 1)]
        mask = bytearray(len(text))
        for pos, window in enumerate(windows):
            if window in seen:
                mask[pos : pos + length] = b"x" * length
        seen.update(windows)
        kept_bytes = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", mask)
        )
        results[doc_id] = [run.span() for run in re.finditer(b"x+", mask)], kept_bytes
    return results


@given(st.lists(small_alphabet_bytes | st.binary(max_size=20), max_size=5))
@settings(deadline=None)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    bounds = np.cumsum([0, *map(len, texts)])
    expected = [
        offset + start
        for text, offset in zip(texts, bounds)
        for _, start in sorted((text[pos:], pos) for pos in range(len(text)))
    ]
    assert build_suffix_arrays(b"".join(texts), bounds).tolist() == expected


@pytest.mark.parametrize("length, choices", [(1, 1), (7, 4), (12, 11), (16, 9)])
def test_finds_all_duplicate_windows_with_frequent_anchors(length, choices):
    rng = Random(length)
    texts = [bytes(rng.choices(b"a\0", k=rng.randrange(60))) for _ in range(200)]
    anchoring = Anchoring(length, choices)
    column = pa.array(texts)
    ids = np.arange(len(texts))
    passages = anchoring.cut(column).to_table(column, ids, 0 * ids).sort_by("anchor")
    span_table = pa.concat_tables(find_repeated_spans(passages, anchoring))
    spans = [row.values() for row in span_table.to_pylist()]
    expected = brute_force_dedup(dict(enumerate(texts)), length)
    assert {(doc_id, i) for doc_id, start, end in spans for i in range(start, end)} == {
        (doc_id, i)
        for doc_id, (runs, _) in expected.items()
        for run in runs
        for i in range(*run)
    }


@pytest.mark.parametrize("hot_anchor_count", [100_000, 3])
def test_edge_case_documents_match_brute_force(spark, hot_anchor_count):
    shared, long_text = prose(1, 30), prose(2, 60_000)
    window = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    texts = [
        None,
        "",
        "short",
        "short",
        shared + shared,
        shared,
        window,
        window,
        window[:49],
    ]
    texts += ["a" * 5000, "b" + "a" * 70, long_text, long_text[1000:-1000]]
    texts += [f"é{window}", f"©{window}!"]
    texts += [f"{prose(n, 5)} {shared[n:]} {prose(n + 100, 5)}" for n in range(40)]
    rows = list(enumerate(texts, -5))
    df = make_documents_df(
        spark, [*rows, rows[5], (None, shared)], "start", "anchor", "kept_bytes"
    )

    result = remove_duplicate_substrings(df, hot_anchor_count=hot_anchor_count)
    actual = result.withColumn(
        "left", strip_spans(col("text"), col("removed_spans"))
    ).collect()

    expected = brute_force_dedup(
        {doc_id: (text or "").encode() for doc_id, text in rows}, 50
    )
    expected[None] = [], shared.encode()
    assert len(actual) == len(rows) + 2
    for row in actual:
        assert ([*map(tuple, row.removed_spans)], row.kept_bytes) == expected[
            row.doc_id
        ]
        assert (row.start, row.anchor) == ("start", "anchor")
    # The two non-ASCII characters share their last UTF-8 byte, so the span splits the second one.
    assert [(row.kept_bytes, row.left) for row in actual if row.doc_id == 9] == [
        (b"\xc2!", "!")
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (
            n,
            len(texts[n]),
            len(texts[n]) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for n, (spans, deduped) in brute_force_dedup(texts, 50).items()
    ]
    assert (
        sorted(map(tuple, jobs.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
