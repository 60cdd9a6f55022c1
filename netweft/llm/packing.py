"""Pack tokenized pieces into as few sequences as possible using the minimum bin slack heuristic.

Based on Gupta and Ho (1999), with each bin seeded by the longest remaining piece (Fleszar and
Hindi, 2002).
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from netweft.llm.hashing import hash_bucket
from netweft.llm.runtime import materialize_to_storage, ship_library

_SEQUENCES_PER_BATCH = 1 << 32


def pack_pieces(
    pieces: DataFrame, capacity: int, *, pieces_per_lot: int = 12_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `length` must be between 1 and `capacity`. Existing `sequence_id` and `offset` columns are
    overwritten; other columns are preserved. Duplicate rows are packed as separate pieces. Pieces
    are hash-partitioned into batches of about `pieces_per_lot`, each packed by one task. Every
    batch therefore covers the full length distribution, and batching wastes about half a sequence
    per batch.
    """
    ship_library(pieces.sparkSession)
    indexed_pieces = materialize_to_storage(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("number"),
        )
    )
    total, valid_count = indexed_pieces.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total:
        raise ValueError(
            f"{total - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_batch(batch: pa.Table) -> pa.Table:
        lengths = batch["length"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        first_id = batch["lot"][0].as_py() * _SEQUENCES_PER_BATCH
        for sequence_id, piece_indices in enumerate(
            pack_minimum_slack_bins(lengths, capacity), first_id
        ):
            offset = 0
            for index in piece_indices:
                sequence_ids[index], offsets[index] = sequence_id, offset
                offset += lengths[index]
        return pa.table(
            {"piece": batch["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = (
        indexed_pieces.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    num_batches = max(1, -(-total // pieces_per_lot))
    return (
        indexed_pieces.select(
            "piece", "length", hash_bucket(num_batches, "number").alias("lot")
        )
        .groupBy("lot")
        .applyInArrow(pack_batch, output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id` with `token_ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_minimum_slack_bins(
    lengths: Sequence[int], capacity: int
) -> Iterator[list[int]]:
    """Yield bins of indices into `lengths`, each with minimum slack given the remaining items."""
    indices_by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        indices_by_length[length].append(index)
    available_lengths = sorted(indices_by_length)

    def pop_item(length: int) -> int:
        if len(indices_by_length[length]) == 1:
            del available_lengths[bisect_right(available_lengths, length) - 1]
        return indices_by_length[length].pop()

    def iter_candidate_lengths(slack: int) -> Iterator[int]:
        for i in reversed(range(bisect_right(available_lengths, slack))):
            length = available_lengths[i]
            yield from [length] * min(len(indices_by_length[length]), slack // length)

    while available_lengths:
        slack = capacity - available_lengths[-1]
        seed_index = pop_item(available_lengths[-1])
        yield [
            seed_index,
            *map(pop_item, solve_subset_sum(iter_candidate_lengths(slack), slack)),
        ]


def solve_subset_sum(lengths: Iterator[int], capacity: int) -> list[int]:
    """Return the subset of `lengths` with the largest sum up to `capacity`, preferring early items.

    Uses a bitset in which bit s is set if sum s is reachable. Stops early on an exact fit.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, history = 1, []
    for length in lengths:
        history.append((length, reachable))
        reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    remaining_sum = reachable.bit_length() - 1
    subset = []
    for length, previous_reachable in reversed(history):
        if not (previous_reachable >> remaining_sum) & 1:
            subset.append(length)
            remaining_sum -= length
    return subset
