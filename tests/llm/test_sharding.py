"""Test hypergeometric sampling against its distribution and verify exact shard sizes."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from netweft.llm import jobs
from netweft.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shard_rows,
)
from tests.llm.corpus import make_documents_df
from tests.support import final_plan


def assert_round_robin_assignment(rows, n_rows: int, n_shards: int) -> None:
    assignments = sorted((row.slot, row.shard) for row in rows)
    assert assignments == [divmod(n, n_shards) for n in range(n_rows)]


def test_samples_follow_hypergeometric_distribution(spark):
    param_sets = [(7, 13, 10), (5, 0, 3), (0, 0, 0), (10**10, 3 * 10**10, 400)]
    sample_cols = [
        sample_hypergeometric(*(lit(n).cast("long") for n in params), col("id"))
        for params in param_sets
    ]
    small_counts, constant_counts, zero_counts, large_counts = np.array(
        spark.range(4000).select(*sample_cols).collect()
    ).T
    expected = [comb(7, k) * comb(13, 10 - k) / comb(20, 10) for k in range(8)]
    assert np.bincount(small_counts, minlength=8) / 4000 == pytest.approx(
        expected, abs=0.02
    )
    assert (set(constant_counts), set(zero_counts)) == ({3}, {0})
    assert (large_counts.mean(), large_counts.std()) == pytest.approx(
        (100, 75**0.5), abs=0.5
    )


def test_communication_matrix_has_exact_marginals_and_random_entries(spark):
    counts_df = spark.range(1, 128).select(
        col("id").alias("partition"), lit(60).alias("count")
    )
    shard_sizes = [3810, 2540, 1270]
    rows = sorted(sample_communication_matrix(counts_df, 7, shard_sizes, 1).collect())
    matrix = np.array([row.sent for row in rows])
    assert matrix.sum(axis=0).tolist() == shard_sizes
    assert matrix.sum(axis=1).tolist() == [0] + [60] * 127
    assert matrix[1:, 0].std() == pytest.approx(15**0.5, rel=0.2)


def test_sharding_is_balanced_shuffled_and_deterministic(spark):
    docs_df = spark.range(5003).toDF("doc_id")
    rows = sorted(shard_rows(docs_df, 7).collect())
    assert_round_robin_assignment(rows, 5003, 7)
    assert np.abs(np.corrcoef(np.array(rows).T) - np.eye(3)).max() < 0.06
    assert sorted(shard_rows(docs_df.repartition(5), 7).collect()) == rows


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    edge_case_rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "x" * 1_000_000),
        (3, "same"),
        (4, "same"),
    ]
    rows = shard_rows(
        make_documents_df(spark, edge_case_rows, "partition", "row", "shard"), 24
    ).collect()
    assert_round_robin_assignment(rows, 6, 24)
    assert {row[:4] for row in rows} == {
        (*row, "partition", "row") for row in edge_case_rows
    }
    assert shard_rows(make_documents_df(spark, []), 24).collect() == []


def test_job_shards_every_document_without_python_udfs(spark, sample_dir, sample_texts):
    result_df = jobs.shuffled_shards(spark, sample_dir)
    assert "Python" not in final_plan(result_df)
    rows = result_df.collect()
    assert_round_robin_assignment(rows, len(sample_texts), 24)
    assert all(row.size == len(sample_texts[row.doc_id].encode()) + 8 for row in rows)
