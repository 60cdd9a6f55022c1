"""Compute corpus-wide counts of each document's fingerprints without a per-fingerprint join.

Most substrings and shingles in a corpus occur only once, so they cannot match anything. Documents
are hash-partitioned into blocks. Each block pre-aggregates its fingerprints and shuffles them to
their buckets, packed as four bytes plus a count each. Buckets return totals only for duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from netweft.llm.arrays import find_sorted, run_start_mask
from netweft.llm.hashing import hash_bucket
from netweft.llm.memory import release_unused_memory
from netweft.llm.runtime import materialize_to_storage, ship_library
from netweft.llm.words import iter_text_slices

_BLOCK_BYTES = 4 << 20
_FINGERPRINTS_PER_BUCKET = 1 << 20
_RESIDUE_BITS = 32
_MAX_COUNT = np.iinfo(np.uint16).max
_MESSAGE_SCHEMA = "block long, bucket long, residues binary, counts binary"


class FingerprintCounts(NamedTuple):
    """Per-block lookup table: sorted `keys` of duplicate fingerprints and their global `counts`."""

    keys: np.ndarray
    counts: np.ndarray
    dropped_bits: int

    def occurrences(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the approximate corpus-wide count of each fingerprint.

        Counts are consistent across blocks, and are 1 only if the fingerprint is unique. They are
        not exact: fewer than one fingerprint in a thousand has a key collision, and each block's
        contribution to a count is capped at 65,535.
        """
        found, positions = find_sorted(
            self.keys, fingerprints >> np.uint64(self.dropped_bits)
        )
        counts = np.ones(len(fingerprints), np.int64)
        counts[found] = self.counts[positions]
        return counts


def map_with_fingerprint_counts(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.Array], np.ndarray],
    bytes_per_fingerprint: float,
    map_fn: Callable[[list[pa.RecordBatch], FingerprintCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Count fingerprints across `texts` (`doc_id`, `text`), then apply `map_fn` to each block.

    `fingerprint_fn` must return uniformly distributed unsigned 64-bit integers.
    `bytes_per_fingerprint` is an estimate used only to size the buckets. The result is
    materialized to shared storage.
    """
    spark = texts.sparkSession
    ship_library(spark)
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + 16)).first()[0] or 0
    )
    n_blocks = max(
        -(-total_bytes // _BLOCK_BYTES), spark.sparkContext.defaultParallelism
    )
    n_buckets = int(total_bytes / bytes_per_fingerprint / _FINGERPRINTS_PER_BUCKET)
    dropped_bits = 64 - _RESIDUE_BITS - max(n_buckets.bit_length(), 5)

    def count_fingerprints(block: pa.Table) -> pa.Table:
        hashes = [
            fingerprint_fn(batch["text"])
            for batch in iter_text_slices(block.to_batches())
        ]
        keys = np.concatenate(hashes) >> np.uint64(dropped_bits)
        keys, counts = np.unique(keys, return_counts=True)
        buckets = (keys >> np.uint64(_RESIDUE_BITS)).astype(np.int64)
        blocks = np.full(len(keys), block["block"][0].as_py())
        capped_counts = counts.clip(max=_MAX_COUNT).astype(np.uint16)
        return _pack_messages(blocks, buckets, keys.astype(np.uint32), capped_counts)

    def merge_counts(messages: pa.Table) -> pa.Table:
        blocks, buckets, residues, counts = _unpack_messages(messages, np.uint16)
        group_ids = np.unique(residues, return_inverse=True)[1]
        totals = np.bincount(group_ids, counts).astype(np.int64)[group_ids]
        return _pack_messages(
            *(column[totals > 1] for column in (blocks, buckets, residues, totals))
        )

    def map_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        _, buckets, residues, counts = _unpack_messages(
            messages.sort_by("bucket"), np.int64
        )
        keys = buckets.astype(np.uint64) << np.uint64(_RESIDUE_BITS) | residues
        result = map_fn(
            list(iter_text_slices(block.to_batches())),
            FingerprintCounts(keys, counts, dropped_bits),
        )
        release_unused_memory()
        return result

    by_block = texts.withColumn("block", hash_bucket(n_blocks, "doc_id")).groupBy(
        "block"
    )
    partial_counts = by_block.applyInArrow(count_fingerprints, _MESSAGE_SCHEMA)
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, _MESSAGE_SCHEMA
    )
    return materialize_to_storage(
        by_block.cogroup(global_counts.groupBy("block")).applyInArrow(map_block, schema)
    )


def _pack_messages(
    blocks: np.ndarray, buckets: np.ndarray, residues: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same block and bucket into one message."""
    starts = np.flatnonzero(run_start_mask(blocks, buckets))
    runs = list(pairwise([*starts.tolist(), len(residues)]))
    return pa.table(
        {
            "block": blocks[starts],
            "bucket": buckets[starts],
            "residues": pa.array(
                [residues[a:b].tobytes() for a, b in runs], pa.binary()
            ),
            "counts": pa.array([counts[a:b].tobytes() for a, b in runs], pa.binary()),
        }
    )


def _unpack_messages(messages: pa.Table, count_dtype: type) -> tuple[np.ndarray, ...]:
    packed = messages["residues"].to_pylist()
    lengths = [len(residues) * 8 // _RESIDUE_BITS for residues in packed]
    return (
        np.repeat(messages["block"].to_numpy(), lengths),
        np.repeat(messages["bucket"].to_numpy(), lengths),
        np.frombuffer(b"".join(packed), np.uint32),
        np.frombuffer(b"".join(messages["counts"].to_pylist()), count_dtype),
    )
