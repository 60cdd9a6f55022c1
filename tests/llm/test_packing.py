"""Test the subset-sum solver against brute force and round-trip documents through packing."""

from __future__ import annotations

import os
from itertools import combinations, pairwise
from math import ceil
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from netweft.llm import jobs
from netweft.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_minimum_slack_bins,
    pack_pieces,
)
from netweft.llm.tokens import load_encoder, tokenize_and_chunk
from tests.llm.corpus import make_documents_df, prose
from tests.support import make_df


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoders(tokenizer_file) -> list:
    tokenizer_json = Path(tokenizer_file).read_text()
    return [load_encoder(tokenizer_json, word_level) for word_level in (True, False)]


def expected_pieces(
    tokenizer_file: str, rows, max_length: int
) -> list[tuple[int, int, bytes]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), max_length):
            chunks.append(
                (doc_id, start, token_ids[start : start + max_length].tobytes())
            )
    return chunks


@given(st.lists(st.integers(1, 30), max_size=8), st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    subsets = [
        subset for n in range(len(lengths) + 1) for subset in combinations(lengths, n)
    ]
    actual = tuple(reversed(solve_subset_sum(iter(lengths), capacity)))
    assert actual in subsets
    assert sum(actual) == max(total for total in map(sum, subsets) if total <= capacity)


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        sorted(lengths[i] for i in indices)
        for indices in pack_minimum_slack_bins(lengths, 10)
    ]
    assert bins == [[2, 3, 5], [2, 4, 4]]


@given(st.text("abenzAEßäéñœÿÉİΣ\N{COMBINING ACUTE ACCENT}'.,!%7 \n\xa0", max_size=40))
def test_word_level_encoding_matches_full_text_encoding(encoders, text):
    word_encoder, text_encoder = encoders
    assert word_encoder(text.encode()) == text_encoder(text.encode())


def test_encoders_agree_on_unicode_letters_before_punctuation(encoders):
    word_encoder, text_encoder = encoders
    text = " ".join(
        f"{letter}. a{letter} {letter}b," for letter in map(chr, range(0x41, 0x1000))
    )
    assert word_encoder(text.encode()) == text_encoder(text.encode())


@pytest.mark.parametrize("word_level", [True, False])
def test_packed_sequences_round_trip_every_chunk(spark, tokenizer_file, word_level):
    special_text = (
        "It's I'LL. J̌ İ ́e ΟΔΟΣ, Éa! a\xa0b a\x1fb 12.5% 語。😀 x<|endoftext|>y ..."
    )
    texts = [
        None,
        "",
        " \n",
        special_text,
        "x" * 500,
        "a " * 63,
        "a " * 64,
        prose(1, 3000),
    ]
    rows = list(enumerate(texts + [prose(n, n) for n in range(1, 40)]))
    rows += rows[3:5]
    docs_df = make_documents_df(spark, rows, "length", "piece")
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_file, 64, end_id=1, word_level=word_level
    )

    sequences = assemble_sequences(
        pack_pieces(chunks_df, 64, pieces_per_lot=50)
    ).collect()

    assert all(len(sequence.token_ids) <= 4 * 64 for sequence in sequences)
    unpacked = [
        (doc_id, sequence.token_ids[4 * start : 4 * end])
        for sequence in sequences
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, 64])
        )
    ]
    expected = expected_pieces(tokenizer_file, rows, 64)
    assert sorted(unpacked) == sorted(
        (doc_id, token_bytes) for doc_id, _, token_bytes in expected
    )


def test_sample_packs_into_minimum_number_of_sequences(
    spark, sample_dir, sample_texts, tokenizer_file
):
    rows = jobs.packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(tokenizer_file, sample_texts.items(), 4096)
    assert sorted(row[:5] for row in rows) == sorted(
        (doc_id, start // 4096, start, len(token_bytes) // 4, crc32(token_bytes))
        for doc_id, start, token_bytes in expected
    )
    assert len({row.sequence_id for row in rows}) == ceil(
        sum(row.length for row in rows) / 4096
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.packing_layout(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, "length int", [(0,), (None,), (11,), (10,)]), 10)
