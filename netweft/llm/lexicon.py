"""Toxicity lexicon: normalize obfuscated spellings and learn terms from labelled data.

A term is either a whole word or a prefix ending in `*`, which matches any longer word with that
prefix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    substring,
    when,
)

from netweft.llm.runtime import materialize_to_storage
from netweft.llm.words import Words, split_words, iter_text_slices

# Common English insults and profanity. Other words and languages are learned from labels.
_INSULTS = (
    "asshole* bastard* bitch* bullshit clown clowns cretin* crap disgusting dumb dumbass* filth* "
    "fool fools fuck* garbage idiot* imbecile* jerk jerks loser losers moron* pathetic scum* "
    "shit* slut* stupid* trash ugly useless vermin whore* worthless"
).split()
SEED_TERMS = sorted({*_INSULTS, *(term.rstrip("*") for term in _INSULTS)})

_STEM_LENGTHS = range(3, 9)
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_STRIP_CHARS = punctuation + "«»“”„‘’…¿¡–—"
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_TRIPLE_LETTER_PATTERN = "|".join(3 * letter for letter in ascii_lowercase)

_MAX_CANDIDATES = 50_000
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_MIN_PRECISION = 0.6
_VOTES_PER_DOCUMENT = 3
_MIN_VOTES = 2


def normalize_words(words: Words) -> tuple[Words, np.ndarray]:
    """Return lowercased, deobfuscated `words` and an obfuscation mask over the original vocabulary.

    Obfuscation covers leetspeak, punctuation between letters, and repeated letters.
    """
    stripped = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(
        stripped, rf"[a-z][0-9@$!*._]|[0-9][a-z]|{_TRIPLE_LETTER_PATTERN}"
    )
    deobfuscated = [
        _deobfuscate(word) for word in stripped.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        stripped, is_obfuscated, pa.array(deobfuscated, stripped.type)
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    return words._replace(vocabulary=normalized.dictionary, codes=codes), np.asarray(
        is_obfuscated
    )


def find_first_match(vocabulary: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return the index of the first matching term for each word, or `len(terms)` if none match."""
    terms_by_prefix_length: dict[int | None, dict[str, int]] = {}
    for index, term in enumerate(terms):
        prefix_length = len(term) - 1 if term.endswith("*") else None
        terms_by_prefix_length.setdefault(prefix_length, {}).setdefault(
            term[:prefix_length], index
        )
    first_match = np.full(len(vocabulary), len(terms))
    for prefix_length, term_indices in terms_by_prefix_length.items():
        lookup_keys = vocabulary
        if prefix_length is not None:
            is_longer = pc.greater(pc.utf8_length(vocabulary), prefix_length)
            lookup_keys = pc.if_else(
                is_longer, pc.utf8_slice_codeunits(vocabulary, 0, prefix_length), None
            )
        matches = (
            pc.index_in(lookup_keys, pa.array(list(term_indices)))
            .fill_null(len(term_indices))
            .to_numpy()
        )
        first_match = np.minimum(
            first_match, np.array([*term_indices.values(), len(terms)])[matches]
        )
    return first_match


def learn_terms(sample: DataFrame) -> list[str]:
    """Learn the terms most predictive of the positive class (`label` 1) in `sample`.

    Candidates are terms that are significantly overrepresented in positive documents. Each positive
    document then votes for its top few candidates, which filters out incidental words from heavily
    duplicated documents.
    """
    candidates = _rank_candidate_terms(sample)

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = normalize_words(split_words(batch["text"]))[0]
            matches = words._replace(
                codes=find_first_match(words.vocabulary, candidates)[words.codes]
            )
            _, term_indices, rows, _ = matches.distinct()
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            top_candidates = term_indices[
                (ranks < _VOTES_PER_DOCUMENT) & (term_indices < len(candidates))
            ]
            yield pa.record_batch({"candidate": top_candidates})

    vote_counts = (
        sample.where("label = 1")
        .mapInArrow(emit_votes, "candidate int")
        .groupBy("candidate")
        .count()
    )
    selected = vote_counts.where(col("count") >= _MIN_VOTES).collect()
    return [candidates[index] for index, _ in sorted(selected)]


def _rank_candidate_terms(sample: DataFrame) -> list[str]:
    """Return candidate terms in descending order of log-likelihood ratio.

    Within a document, a term is counted once per distinct matching word.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = normalize_words(split_words(batch["text"]))[0].distinct()
            positive_codes = words.codes[batch["label"].to_numpy()[words.rows] == 1]
            counts = (
                np.bincount(codes, minlength=len(words.vocabulary))
                for codes in (positive_codes, words.codes)
            )
            yield pa.record_batch(
                [words.vocabulary, *counts], ["word", "marked", "uses"]
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("marked", "uses")]
    word_counts = sample.mapInArrow(
        count_document_frequencies, "word string, marked long, uses long"
    )
    word_counts = materialize_to_storage(
        word_counts.where("word != ''").groupBy("word").agg(*sum_exprs)
    )
    positive_count, total_count = word_counts.agg(*sum_exprs).first()
    if not positive_count or positive_count == total_count:
        return []
    stems = [
        when(F.length("word") > length, concat(substring("word", 1, length), lit("*")))
        for length in _STEM_LENGTHS
    ]
    base_rate = positive_count / total_count
    precision = col("marked") / col("uses")
    negative_contribution = (col("uses") - col("marked")) * log(
        (1 - precision) / (1 - base_rate)
    )
    log_likelihood_ratio = col("marked") * log(precision / base_rate) + coalesce(
        negative_contribution, lit(0.0)
    )
    top_terms = (
        word_counts.withColumn("term", explode(array_compact(array("word", *stems))))
        .groupBy("term")
        .agg(*sum_exprs)
        .where(
            (precision > max(_MIN_PRECISION, base_rate))
            & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .orderBy(
            log_likelihood_ratio.desc(),
            col("term").endswith("*"),
            F.length("term").desc(),
            "term",
        )
        .limit(_MAX_CANDIDATES)
    )
    return [row.term for row in top_terms.collect()]


def _deobfuscate(word: str) -> str:
    letters = "".join(filter(str.isalpha, word.translate(_LEETSPEAK_TABLE)))
    return _REPEATED_CHAR_PATTERN.sub(r"\1", letters)
