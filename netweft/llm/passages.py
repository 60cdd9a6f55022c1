"""Executor-side operations on byte passages for substring deduplication.

A window is a substring of the minimum length that counts as a duplicate. Its anchor (minimizer) is
the minimum hash of the shorter substrings it contains, so equal windows have equal anchors. A
passage covers a run of consecutive windows with the same anchor, and every window of a text belongs
to exactly one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from netweft.llm.arrays import (
    concat_ranges,
    run_start_mask,
    find_run_lengths,
    mix_uint64,
)
from netweft.llm.suffix_array import build_suffix_arrays

_SORT_BATCH_BYTES = 1 << 19
_MAX_PASSAGES_PER_TEXT = 16
_HASH_BASE = 0x100000001B3


class Passages(NamedTuple):
    """Passages from a batch of texts, as parallel arrays of source row, byte range and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def to_table(
        self, texts: pa.Array, doc_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> pa.Table:
        """Build a table of passages and their bytes, given each text's document id and offset."""
        content, offsets = _concat_texts(texts)
        byte_starts, byte_ends = (
            (offsets[self.rows] + bound).tolist() for bound in (self.starts, self.ends)
        )
        return pa.table(
            {
                "doc_id": doc_ids[self.rows],
                "start": (doc_offsets[self.rows] + self.starts).astype(np.int32),
                "end": (doc_offsets[self.rows] + self.ends).astype(np.int32),
                "anchor": self.anchors.view(np.int64),
                "passage": pa.array(
                    [content[start:end] for start, end in zip(byte_starts, byte_ends)],
                    pa.binary(),
                ),
            }
        )


class Anchoring(NamedTuple):
    """Minimizer scheme with `length`-byte windows and `choices` candidate anchors per window."""

    length: int
    choices: int

    def finer(self) -> Anchoring:
        """Return a scheme with longer, more selective anchors, up to the full window length."""
        return self._replace(choices=max(self.choices // 3, 1))

    def cut(self, texts: pa.Array) -> Passages:
        content, offsets = _concat_texts(texts)
        hashes = np.frombuffer(content, np.uint8).astype(np.uint64)
        for level, step in enumerate(_doubling_steps(self.length - self.choices + 1)):
            shifted = hashes[:-step] * np.uint64(pow(_HASH_BASE, 2**level, 2**64))
            hashes = np.add(shifted, hashes[step:], out=shifted)
        minimizers = mix_uint64(hashes)
        for step in _doubling_steps(self.choices):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        is_start = run_start_mask(minimizers)
        boundaries = np.concatenate(
            [offsets, np.maximum(offsets[1:] - self.length + 1, offsets[:-1])]
        )
        is_start[boundaries[boundaries < len(minimizers)]] = True
        starts = np.flatnonzero(is_start)
        # Split runs longer than `choices` windows, which only occur in periodic text.
        num_parts = -(-np.diff(starts, append=len(minimizers)) // self.choices)
        starts = concat_ranges(starts, num_parts, self.choices)
        ends = np.append(starts, len(minimizers))[1:] + self.length - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        return Passages(
            rows,
            starts - offsets[rows],
            ends - offsets[rows],
            mix_uint64(minimizers[starts]),
        )


def deduplicate_passages(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the rows with the lowest `doc_id` per `passage`, and the merged spans of the rest."""
    codes, _, min_doc_ids = _factorize_passages(passages)
    is_duplicate = passages["doc_id"].to_numpy() > min_doc_ids[codes]
    duplicate_spans = (
        passages[name].to_numpy()[is_duplicate] for name in ("doc_id", "start", "end")
    )
    return passages.filter(~is_duplicate), merge_spans(*duplicate_spans)


def find_repeated_spans(passages: pa.Table, anchoring: Anchoring) -> Iterator[pa.Table]:
    """Yield the spans of windows that also occur in a document with a lower `doc_id`.

    `passages` must be sorted by `anchor`. Each distinct passage is attributed to its lowest
    `doc_id`, and one suffix array is built over the distinct passages of each anchor. Anchors whose
    passages all belong to the same document are skipped. Skewed anchors with many distinct passages
    are first split using finer anchors.
    """
    passages, duplicate_spans = deduplicate_passages(passages)
    yield duplicate_spans
    codes, unique_passages, min_doc_ids = _factorize_passages(passages)
    anchors = np.empty(len(min_doc_ids), np.int64)
    anchors[codes] = passages["anchor"].to_numpy()
    run_starts, run_lengths = find_run_lengths(anchors)
    has_multiple_docs = np.minimum.reduceat(
        min_doc_ids, run_starts
    ) < np.maximum.reduceat(min_doc_ids, run_starts)
    is_skewed = (
        has_multiple_docs
        & (run_lengths > _MAX_PASSAGES_PER_TEXT)
        & (anchoring.choices > 1)
    )

    occurrences = passages.select(["doc_id", "start"]).append_column(
        "kind", pa.array(codes, pa.int64())
    )
    candidate_codes = np.flatnonzero(
        (has_multiple_docs & ~is_skewed).repeat(run_lengths)
    )
    for batch in _batch_by_anchor(
        candidate_codes, anchors, pc.binary_length(unique_passages).to_numpy()
    ):
        rows, relative_starts = _find_duplicate_windows(
            unique_passages.take(batch),
            anchors[batch],
            min_doc_ids[batch],
            anchoring.length,
        )
        relative_spans = merge_spans(
            batch[rows], relative_starts, relative_starts + anchoring.length
        )
        relative_spans = relative_spans.rename_columns(["kind", "low", "high"])
        matches = occurrences.join(
            relative_spans, "kind", join_type="inner", use_threads=False
        )
        starts, relative_starts, relative_ends = (
            matches[name].to_numpy() for name in ("start", "low", "high")
        )
        yield merge_spans(
            matches["doc_id"].to_numpy(),
            starts + relative_starts,
            starts + relative_ends,
        )

    if is_skewed.any():
        skewed_passages = passages.filter(is_skewed.repeat(run_lengths)[codes])
        finer_anchoring = anchoring.finer()
        texts = skewed_passages["passage"]
        doc_ids = skewed_passages["doc_id"]
        doc_offsets = skewed_passages["start"]
        split_passages = finer_anchoring.cut(texts).to_table(
            texts, doc_ids.to_numpy(), doc_offsets.to_numpy()
        )
        yield from find_repeated_spans(
            split_passages.sort_by("anchor"), finer_anchoring
        )


def merge_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Merge overlapping or adjacent half-open spans into (`doc_id`, `start`, `end`) rows."""
    unique_doc_ids, ranks = np.unique(doc_ids, return_inverse=True)
    starts = np.sort(ranks << 32 | starts)
    ends = np.sort(ranks << 32 | ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return pa.table(
        {
            "doc_id": unique_doc_ids[starts >> 32],
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _find_duplicate_windows(
    passages: pa.Array, anchors: np.ndarray, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and offset of each window also found under a lower `doc_id`."""
    text, offsets = _concat_texts(passages)
    suffixes = build_suffix_arrays(
        text, offsets[np.append(run_start_mask(anchors), True)]
    )
    rows = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))[suffixes]
    in_bounds = suffixes + length <= offsets[rows + 1]
    suffixes = suffixes[in_bounds]
    rows = rows[in_bounds]
    # Suffixes that start with the same window are adjacent in the suffix array.
    windows = sliding_window_view(np.frombuffer(text, np.uint8), length)[suffixes]
    run_starts, run_lengths = find_run_lengths(windows.view(f"S{length}").ravel())
    is_duplicate = doc_ids[rows] > np.minimum.reduceat(
        doc_ids[rows], run_starts
    ).repeat(run_lengths)
    return rows[is_duplicate], suffixes[is_duplicate] - offsets[rows[is_duplicate]]


def _batch_by_anchor(
    indices: np.ndarray, anchors: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Split `indices` at anchor boundaries into batches of bounded size."""
    run_starts = np.flatnonzero(run_start_mask(anchors[indices]))
    byte_offsets = (np.cumsum(sizes[indices]) - sizes[indices])[run_starts]
    batch_starts = run_starts[run_start_mask(byte_offsets // _SORT_BATCH_BYTES)]
    return (
        indices[start:stop] for start, stop in pairwise([*batch_starts, len(indices)])
    )


def _factorize_passages(passages: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return row codes, distinct passages in order of appearance, and their minimum `doc_id`s."""
    encoded = passages["passage"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, passages["doc_id"].to_numpy())
    return codes, encoded.dictionary, min_doc_ids


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, ending with the total length."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    return b"".join(parts), np.cumsum([0, *map(len, parts)])


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the offsets that build a rolling aggregate over `width` inputs by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
