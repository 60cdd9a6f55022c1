"""Test Hilbert key adjacency and nearest-neighbour search against exact cosine similarity."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from netweft.llm import jobs
from netweft.llm.curve_search import find_nearest_neighbours
from netweft.llm.hilbert import compute_hilbert_keys


def search(spark, rows, query_filter: str, k: int, **options) -> list[tuple]:
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = vectors_df.withColumns(
        {name: lit(name) for name in ("id", "score", "curve")}
    )
    queries_df = vectors_df.where(query_filter).withColumnRenamed("vec_id", "query_id")
    return sorted(
        map(
            tuple,
            find_nearest_neighbours(vectors_df, queries_df, k, **options).collect(),
        )
    )


def recall(neighbours: list[tuple], vectors: np.ndarray, k: int) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [row[3] for row in neighbours] == pytest.approx(
        [unit_vectors[q] @ unit_vectors[v] for q, _, v, _ in neighbours]
    )
    query_ids = range(0, len(unit_vectors), 50)
    ground_truth = {
        (q, v)
        for q in query_ids
        for v in np.argsort(-(unit_vectors @ unit_vectors[q]))[1 : k + 1]
    }
    assert [row[:2] for row in neighbours] == list(product(query_ids, range(1, k + 1)))
    return len(ground_truth & {(q, v) for q, _, v, _ in neighbours}) / len(ground_truth)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    neighbours = sorted(
        map(tuple, jobs.embedding_neighbours(spark, str(data_root / "sf0.1")).collect())
    )
    assert recall(neighbours, np.array(table["embedding"].to_pylist()), 5) >= 0.95


def test_narrow_windows_give_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(300, 32)), (10, 1)) + rng.normal(
        0, 0.15, (3000, 32)
    )
    rows = list(enumerate(vectors.tolist()))
    neighbours = search(spark, rows, "vec_id % 50 = 0", 5, n_curves=8, reach=8)
    assert recall(neighbours, vectors, 5) >= 0.95


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [-2.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    expected = [(0, 1, 1, pytest.approx(0.6)), (0, 2, 3, 0.0), (0, 3, 2, -1.0)]
    assert search(spark, rows, "vec_id = 0 or vec_id >= 10", 5) == expected


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rows = [(n, [0.3, 0.7, 0.1]) for n in range(600)]
    neighbours = search(spark, rows, "vec_id in (1, 550)", 2, n_curves=2)
    assert [row[:3] for row in neighbours] == [
        (1, 1, 0),
        (1, 2, 2),
        (550, 1, 0),
        (550, 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert search(spark, [], "true", 5) == []
