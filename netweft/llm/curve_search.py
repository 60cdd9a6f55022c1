"""Approximate nearest neighbour search using shifted space-filling curves.

Every vector is mapped onto several Hilbert curves, and each curve is sorted by range partitioning.
A query scans the window of vectors around its own key on each curve; the windows are merged and
ranked by exact cosine similarity (following Liao, Lopez and Leutenegger, 2001). The required window
size depends on the data, so it is calibrated against brute-force search on a sample of the queries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    spark_partition_id,
)

from netweft.functions.numbers import integer_divide
from netweft.llm.cosine import (
    MATCH_SCHEMA,
    Vectors,
    find_nearest_candidates,
    find_exact_neighbours,
    select_top_k_matches,
    filter_valid_vectors,
)
from netweft.llm.hashing import hash_bucket, sample_rows
from netweft.llm.hilbert import HilbertCurves
from netweft.llm.runtime import materialize_to_storage, ship_library
from netweft.operators.joins import join_lookup

_MAX_PAGE_ROWS = 2048
_QUERIES_PER_BATCH = 1024
_MIN_SEARCH_RADIUS = 32

log = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    n_curves: int = 32,
    reach: int | None = None,
    target_recall: float = 0.97,
    fit_rows: int = 4096,
    calibration_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate `k` nearest `vectors` for each of `queries` (`query_id`, `embedding`).

    Returns `query_id`, `rank`, `vec_id` and the exact cosine similarity as `score`. Ties go to the
    smaller id. A vector whose `vec_id` equals the query's id is excluded. Null ids and null, zero
    or non-finite vectors are dropped, shorter vectors are zero-padded, duplicate rows count once,
    and other columns are ignored.

    The curves are fitted on a sample of `fit_rows` vectors, then used to index all vectors. `reach`
    is the search radius: a window covers at least that many vectors in each direction. By default
    it is calibrated to achieve `target_recall` on a sample of `calibration_queries` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    valid_vectors = filter_valid_vectors(vectors, "vec_id")
    valid_queries = filter_valid_vectors(queries, "query_id")
    combined = valid_vectors.withColumn("indexed", lit(True)).union(
        valid_queries.withColumn("indexed", lit(False))
    )
    n_indexed, n_total, dimension = combined.agg(
        count_if("indexed"), count("*"), F.max(size("embedding"))
    ).first()
    if not 0 < n_indexed < n_total:
        return select_top_k_matches(spark.createDataFrame([], MATCH_SCHEMA), k)

    curves = HilbertCurves.fit(
        _sample_vectors(valid_vectors, fit_rows, dimension).units(), n_curves, seed
    )
    positions = _compute_curve_positions(combined, curves, n_indexed)
    vector_positions = positions.where("indexed")
    query_positions = positions.where("not indexed")
    if reach is None:
        ground_truth = find_exact_neighbours(
            valid_vectors,
            _sample_vectors(valid_queries, calibration_queries, dimension),
            k,
        )
        reach = _calibrate_search_radius(
            materialize_to_storage(ground_truth),
            vector_positions,
            query_positions,
            target_recall,
        )
        reach = max(reach, _MIN_SEARCH_RADIUS, k + 1)
        log.info(
            "windows reach %d of %d vectors each way on %d curves",
            reach,
            n_indexed,
            n_curves,
        )

    page_size = min(reach, _MAX_PAGE_ROWS)

    def to_page(position: Column) -> Column:
        return integer_divide(
            least(greatest(position, lit(0)), lit(n_indexed - 1)), page_size
        )

    page_range = sequence(to_page(col("place") - reach), to_page(col("place") + reach))
    vector_pages = vector_positions.select(
        "id", "curve", to_page(col("place")).alias("page")
    )
    query_pages = query_positions.select(
        "id", "curve", explode(page_range).alias("page")
    )
    return select_top_k_matches(
        _rank_pages(
            vector_pages, valid_vectors, query_pages, valid_queries, dimension, k
        ),
        k,
    )


def _sample_vectors(vectors: DataFrame, sample_size: int, dimension: int) -> Vectors:
    sample = sample_rows(vectors, "id", sample_size).collect()
    return Vectors.of(pa.Table.from_pylist([row.asDict() for row in sample]), dimension)


def _compute_curve_positions(
    vectors: DataFrame, curves: HilbertCurves, n_indexed: int
) -> DataFrame:
    """Compute `place` for each `id` and `curve`: the number of indexed vectors that precede it."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = Vectors.of(batch, len(curves.centre)).units()
            for curve, keys in enumerate(curves.keys(unit_vectors)):
                columns = [
                    batch["id"],
                    batch["indexed"],
                    np.full(len(keys), curve),
                    keys,
                ]
                yield pa.record_batch(columns, ["id", "indexed", "curve", "key"])

    def add_local_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            is_indexed = np.asarray(batch["indexed"])
            yield batch.append_column(
                "before", pa.array(offset + np.cumsum(is_indexed) - is_indexed)
            )
            offset += int(is_indexed.sum())

    # Breaking ties by id spreads identical vectors across partitions. Queries sort before indexed
    # vectors with the same key, so their windows include the smallest ids among those vectors.
    partitioned = materialize_to_storage(
        vectors.mapInArrow(
            compute_keys, "id long, indexed boolean, curve long, key long"
        )
        .repartitionByRange("curve", "key", "indexed", "id")
        .sortWithinPartitions("curve", "key", "indexed", "id")
        .select("id", "indexed", "curve", spark_partition_id().alias("range"))
        .mapInArrow(
            add_local_positions,
            "id long, indexed boolean, curve long, range int, before long",
        )
    )
    sizes = dict(partitioned.groupBy("range").agg(count_if("indexed")).collect())
    offsets = np.cumsum(
        [0, *(sizes.get(partition_id, 0) for partition_id in range(max(sizes)))]
    )
    position = lit(offsets)[col("range")] + col("before") - col("curve") * n_indexed
    return partitioned.select("id", "indexed", "curve", position.alias("place"))


def _calibrate_search_radius(
    ground_truth: DataFrame,
    vector_positions: DataFrame,
    query_positions: DataFrame,
    recall: float,
) -> int:
    """Return the search radius that achieves `recall` on `ground_truth`, which must be small.

    A neighbour counts as found if it is within the radius on at least one curve.
    """
    query_side = query_positions.selectExpr(
        "id as query_id", "curve", "place as query_place"
    )
    vector_side = vector_positions.selectExpr("id as vec_id", "curve", "place")
    gaps = (
        broadcast(query_side.join(broadcast(ground_truth), "query_id").distinct())
        .join(vector_side, ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(col("place") - col("query_place"))).alias("gap"))
    )
    sorted_gaps = sorted(row.gap for row in gaps.collect())
    return (
        sorted_gaps[max(ceil(recall * len(sorted_gaps)) - 1, 0)] if sorted_gaps else 0
    )


def _rank_pages(
    vector_pages: DataFrame,
    vectors: DataFrame,
    query_pages: DataFrame,
    queries: DataFrame,
    dimension: int,
    k: int,
) -> DataFrame:
    """Return the top `k` matches per query and page, salting hot pages to mitigate skew."""

    def rank_page(page_vectors: pa.Table, page_queries: pa.Table) -> pa.Table:
        return find_nearest_candidates(
            Vectors.of(page_queries, dimension), Vectors.of(page_vectors, dimension), k
        )

    page_keys = ["curve", "page"]
    salt_counts = query_pages.groupBy(*page_keys).agg(
        F.ceil(count("*") / _QUERIES_PER_BATCH).alias("copies")
    )
    salt_counts = materialize_to_storage(salt_counts)
    all_salts = explode(sequence(lit(0), col("copies") - 1))
    replicated_pages = vector_pages.join(salt_counts, page_keys).select(
        "id", *page_keys, all_salts.alias("copy")
    )
    query_salt = hash_bucket(col("copies"), "id")
    query_pages = query_pages.join(salt_counts, page_keys).select(
        "id", *page_keys, query_salt.alias("copy")
    )
    replicated_pages, query_pages = (
        join_lookup(assignments, embeddings.dropDuplicates(["id"]), ["id"])
        .toDF("id", *page_keys, "copy", "embedding")
        .groupBy(*page_keys, "copy")
        for assignments, embeddings in (
            (replicated_pages, vectors),
            (query_pages, queries),
        )
    )
    return replicated_pages.cogroup(query_pages).applyInArrow(rank_page, MATCH_SCHEMA)
