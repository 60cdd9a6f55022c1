"""Exact top-k cosine similarity search over vector batches, and merging of per-batch results."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, exists, forall, lit, row_number

MATCH_SCHEMA = "query_id long, vec_id long, score double"
_ROUNDING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Vectors scaled by powers of two, which prevents overflow and preserves cosine similarity."""

    ids: np.ndarray
    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dimension: int) -> Vectors:
        """Build from the `id` and `embedding` columns, zero-padding shorter vectors."""
        lengths = pc.list_value_length(table["embedding"]).to_numpy()
        rows = np.zeros((len(lengths), dimension))
        rows[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
            table["embedding"]
        )
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
        return cls(table["id"].to_numpy(), rows, np.sqrt((rows * rows).sum(axis=1)))

    def units(self) -> np.ndarray:
        return self.rows / self.norms[:, None]


def filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return `id` and `embedding` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return df.select(col(id_column).cast("long").alias("id"), "embedding").where(
        col("id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def find_nearest_candidates(queries: Vectors, candidates: Vectors, k: int) -> pa.Table:
    """Return each query's `k` nearest candidates, excluding itself. Ties go to the smaller id.

    The matrix product is used only to shortlist candidates, because its rounding error depends on
    the batch shape. Scores are recomputed row by row so that identical vectors get identical
    scores regardless of their batch or position.
    """
    approx_scores = queries.units() @ candidates.units().T
    approx_scores[queries.ids[:, None] == candidates.ids] = -np.inf
    is_duplicate = np.ones(len(candidates.ids), bool)
    is_duplicate[np.unique(candidates.ids, return_index=True)[1]] = False
    approx_scores[:, is_duplicate] = -np.inf
    cutoffs = (
        np.partition(approx_scores, -k)[:, -k]
        if len(candidates.ids) > k
        else np.full(len(approx_scores), -1.0)
    )
    matches = [(queries.ids[:0], queries.ids[:0], queries.norms[:0])]
    for (query_id, query, norm), estimates, cutoff in zip(
        zip(*queries), approx_scores, cutoffs.clip(-1)
    ):
        shortlist = np.flatnonzero(estimates >= cutoff - _ROUNDING_TOLERANCE)
        scores = (candidates.rows[shortlist] * query).sum(axis=1) / (
            candidates.norms[shortlist] * norm
        )
        top_k = np.lexsort((candidates.ids[shortlist], -scores))[:k]
        matches.append(
            (
                np.full(len(top_k), query_id),
                candidates.ids[shortlist[top_k]],
                scores[top_k],
            )
        )
    return pa.table(
        [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "score"]
    )


def select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches for each query, with a 1-based `rank`."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def find_exact_neighbours(vectors: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded batch of `queries` in a single scan of `vectors`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = Vectors.of(batch, queries.rows.shape[1])
            yield from find_nearest_candidates(queries, candidates, k).to_batches()

    return select_top_k_matches(vectors.mapInArrow(search_partition, MATCH_SCHEMA), k)
