"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import gc
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_lowercase
from threading import Timer

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from netweft.llm.memory import release_unused_memory
from netweft.llm.runtime import ship_library
from netweft.llm.words import iter_text_slices, select_texts
from netweft.sources.files import SharedPath

ID_BYTES = 4
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 40
_IDLE_TIMEOUT_SECONDS = 20
_TRAILING_PUNCTUATION = b'.,:;!?#$%&*)"'
# Non-ASCII lowercase letters used in Western European languages.
_ACCENTED_LETTERS = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
_ACCENTED_WORD_PATTERN = re.compile(f"[a-z{_ACCENTED_LETTERS}]+")

# Per-worker idle timer, started when the most recent tokenization task finished.
_idle_timers: list[Timer] = []


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    end_id: int,
    word_level: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of at most `max_length` ids.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `token_ids` (packed little-endian uint32). Null or empty text yields only `end_id`,
    and duplicate rows yield duplicate chunks. `tokenizer_file` is any path that Spark can read.

    Set `word_level` for a tokenizer that lowercases, discards whitespace and never merges letters
    with punctuation. Texts are then encoded word by word, with the ids cached on each worker.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    spark = documents.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        SharedPath(spark, tokenizer_file).read_text()
    )
    eos_bytes = _pack_token_ids([end_id])
    chunk_bytes = max_length * ID_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while _idle_timers:
            _idle_timers.pop().cancel()
        encode = load_encoder(definition.value, word_level)
        for batch in iter_text_slices(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            encoded = [encode(text) + eos_bytes for text in texts]
            chunk_starts = [
                (row, offset)
                for row, ids in enumerate(encoded)
                for offset in range(0, len(ids), chunk_bytes)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take([row for row, _ in chunk_starts]),
                    "piece": pa.array(
                        [offset // chunk_bytes for _, offset in chunk_starts],
                        pa.int32(),
                    ),
                    "token_ids": [
                        encoded[row][offset : offset + chunk_bytes]
                        for row, offset in chunk_starts
                    ],
                }
            )
        _release_encoder_when_idle()

    return (
        select_texts(documents)
        .mapInArrow(tokenize_partition, "doc_id long, piece int, token_ids binary")
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * max_length).alias("start"),
            (octet_length("token_ids") / ID_BYTES).cast("long").alias("length"),
            "token_ids",
        )
    )


class _WordCache(dict):
    """A bounded cache that maps words to packed token ids.

    Frequent words tend to appear early, so a full cache does not evict entries. It is cleared only
    after a large number of misses, in case the input language has changed.
    """

    __slots__ = ("_encode", "_misses")

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        self._encode, self._misses = encode, 0

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        self._misses += 1
        if self._misses % (16 * _MAX_CACHED_WORDS) == 0:
            self.clear()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def load_encoder(definition: str, word_level: bool) -> Callable[[bytes], bytes]:
    """Return an encoder from UTF-8 bytes to packed token ids, cached per worker across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return _pack_token_ids(encoding.ids)

    return _make_cached_encoder(tokenizer, encode) if word_level else encode


def _make_cached_encoder(
    tokenizer: Tokenizer, encode: Callable[[bytes], bytes]
) -> Callable[[bytes], bytes]:
    """Speed up `encode` with a per-word cache.

    Words containing only lowercase letters go directly to the tokenizer's model, skipping
    normalization and pre-tokenization, which account for most of the cost.
    """
    tokenize = tokenizer.model.tokenize
    normalize = tokenizer.normalizer.normalize_str
    translation_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))[0][0]
        for letter in ascii_lowercase + _ACCENTED_LETTERS
    }

    def encode_word(word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            return _pack_token_ids([token.id for token in tokenize(word.decode())])
        base_word = word.rstrip(_TRAILING_PUNCTUATION).lower()
        decoded = base_word.decode(errors="replace")
        if base_word != word and _normalizes_to_letters(decoded):
            return cache[base_word] + cache[word[len(base_word) :]]
        if _ACCENTED_WORD_PATTERN.fullmatch(decoded):
            return _pack_token_ids(
                [token.id for token in tokenize(decoded.translate(translation_table))]
            )
        return encode(word)

    def encode_by_words(text: bytes) -> bytes:
        return b"".join(map(cache.__getitem__, text.split()))

    cache = _WordCache(encode_word)
    return encode_by_words


def _normalizes_to_letters(word: str) -> bool:
    """Check that `word` is alphabetic both before and after normalization.

    Normalization splits a combining mark off some letters, which would merge with any trailing
    punctuation.
    """
    return word.isalpha() and unicodedata.normalize("NFC", word).lower().isalpha()


def _release_encoder_when_idle() -> None:
    """Free the encoder after an idle timeout, since later jobs reuse the worker and its memory."""

    def release() -> None:
        load_encoder.cache_clear()
        gc.collect()
        release_unused_memory()

    release_unused_memory()
    timer = Timer(_IDLE_TIMEOUT_SECONDS, release)
    timer.daemon = True
    timer.start()
    _idle_timers.append(timer)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
