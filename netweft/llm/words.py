"""Executor-side tokenization and hashing of text batches with Arrow and NumPy.

Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh3_64_intdigest

from netweft.llm.arrays import run_start_mask, mix_uint64

_SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    For each word, `codes` holds its index in `vocabulary` and `rows` the index of its text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_rows)

    def total(self, weights: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the word weights in each text, given one weight per vocabulary entry."""
        return np.bincount(self.rows, np.asarray(weights)[self.codes], self.n_rows)

    def distinct(self) -> Words:
        """Deduplicate the words within each text."""
        packed_pairs = np.sort(self.rows << 32 | self.codes)
        packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
        return self._replace(
            codes=packed_pairs.astype(np.int32), rows=packed_pairs >> 32
        )

    def hashes(self) -> np.ndarray:
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_pylist()
        return np.fromiter(map(xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.codes
        ]


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of about 1 MB of text, to limit the size of intermediate arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 16
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    return pairwise([*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(texts)])


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about 1 MB of `text`."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch["text"]):
            yield batch[start:stop]


def split_words(texts: pa.Array) -> Words:
    """Tokenize `texts` on ASCII whitespace. Null texts produce no words."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def dictionary_encode_lists(token_lists: pa.Array) -> Words:
    """Flatten and dictionary-encode an array of string lists, dropping empty strings."""
    tokens = pc.list_flatten(token_lists)
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        row_indices.to_numpy(),
        len(token_lists),
    )


def hash_ngrams(
    word_hashes: np.ndarray, row_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and 64-bit hashes of all word n-grams within text boundaries."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        ngram_hashes = mix_uint64(ngram_hashes + word_hashes[offset : offset + count])
    starts = np.flatnonzero(row_indices[:count] == row_indices[n - 1 : n - 1 + count])
    return starts, ngram_hashes[starts]
