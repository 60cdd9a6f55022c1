"""Per-document text counts and the quality signals derived from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, make_valid_utf8

from netweft.llm.arrays import find_sorted, mix_uint64
from netweft.llm.runtime import ship_library
from netweft.llm.words import (
    Words,
    dictionary_encode_lists,
    iter_slice_bounds,
    split_words,
    hash_ngrams,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_distinct_words",
    "n_echo_words",
    "n_stop_words",
    "n_upper_words",
    "n_letterless_words",
    "n_exclamations",
)
_REPEAT_WINDOW = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# The most common function words in English, German, French and Spanish.
_STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "auf das den der die ein eine für ist mit nicht sich und von zu "
    "dans de des du en est et la le les pour que sur un une "
    "con del el las los no para por se una y"
).split()


def with_text_counts(texts: DataFrame) -> DataFrame:
    """Replace `text` with the `COUNT_COLUMNS`, which are all 0 for null or empty text.

    `word_chars` counts code points in words. Lines are split on line feeds, ignoring blank lines.
    `n_dup_lines` counts duplicates of an earlier line, `n_repeat_words` counts words in a 5-gram
    that repeats within the text, and `n_echo_words` counts words equal to the preceding word.
    """
    ship_library(texts.sparkSession)

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def text_counts_udf(batch: pa.Array) -> pa.Array:
        counts = np.zeros((len(COUNT_COLUMNS), len(batch)), np.int64)
        for start, stop in iter_slice_bounds(batch):
            slice_counts = _compute_text_counts(batch[start:stop])
            counts[:, start:stop] = [slice_counts[name] for name in COUNT_COLUMNS]
        return pa.StructArray.from_arrays(list(counts), COUNT_COLUMNS)

    other_columns = texts.drop("text", *COUNT_COLUMNS).columns
    return texts.withColumn("text", text_counts_udf(make_valid_utf8("text"))).select(
        *other_columns, "text.*"
    )


def quality_signals() -> dict[str, Column]:
    """Return named feature expressions over `COUNT_COLUMNS` for training quality models."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "upper_word_share": ratio("n_upper_words", "n_words"),
        "echo_word_share": ratio("n_echo_words", "n_words"),
        "letterless_word_share": ratio("n_letterless_words", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "ended_line_share": ratio("n_ended_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "n_words": col("n_words").cast("double"),
    }


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    vocabulary = words.vocabulary
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]")
    last_character = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    return {
        "n_words": words.counts(),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN)),
        "n_dup_lines": lines.total(has_word) - lines.distinct().total(has_word),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.total(has_word),
        "n_ended_lines": lines.total(pc.is_in(last_character, pa.array(list('.!?"')))),
        "n_distinct_words": words.distinct().counts(),
        "n_echo_words": np.bincount(
            words.rows[1:][repeats_previous], minlength=words.n_rows
        ),
        "n_stop_words": words.total(
            pc.is_in(pc.utf8_lower(vocabulary), pa.array(_STOP_WORDS))
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": words.total(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_exclamations": words.total(pc.count_substring(vocabulary, "!")),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    row_word_hashes = mix_uint64((words.rows << 32 | words.codes).astype(np.uint64))
    starts, hashes = hash_ngrams(row_word_hashes, words.rows, _REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    repeat_starts = starts[
        find_sorted(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], hashes)[
            0
        ]
    ]
    covered = np.zeros(len(words.rows), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return np.bincount(words.rows[covered], minlength=words.n_rows)
