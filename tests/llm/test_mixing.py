"""Test Poisson sampling against its distribution and source mixtures against target weights."""

from __future__ import annotations

from collections import Counter
from math import exp, factorial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from netweft.llm import jobs
from netweft.llm.mixing import sample_poisson, compute_sampling_rates, replicate
from tests.support import collect_by_key, final_plan, make_df

COLUMNS = "doc_id bigint, text string, source string"


def test_counts_follow_poisson_distribution(spark):
    sample_cols = [sample_poisson(lit(mean), col("id")) for mean in (0.0, 1.5, 900.0)]
    zero_counts, low_counts, high_counts = np.array(
        spark.range(4000).select(*sample_cols).collect()
    ).T
    assert not zero_counts.any()
    expected = [exp(-1.5) * 1.5**count / factorial(count) for count in range(6)]
    assert np.bincount(low_counts)[:6] / 4000 == pytest.approx(expected, abs=0.02)
    assert (high_counts.mean(), high_counts.std()) == pytest.approx((900, 30), abs=1.5)


def test_sampling_rates_match_hand_computed_values(spark):
    docs_df = make_df(
        spark, COLUMNS, [(1, "x" * 15, "a"), (2, "é", None), (3, None, None)]
    )
    assert collect_by_key(
        compute_sampling_rates(docs_df), "source", "rate"
    ) == pytest.approx({"a": 20 * (4 / 6) / 16, None: 20 * (2 / 6) / 4})
    weighted_rates_df = compute_sampling_rates(
        docs_df, {None: 1, "absent": 5}, epochs=2
    )
    assert collect_by_key(weighted_rates_df, "source", "rate") == {"a": 0, None: 10}


def test_mixture_matches_weights_in_deterministic_order(spark):
    rows = [(n, "text", "large" if n % 10 else None) for n in range(3000)]
    docs_df = make_df(spark, COLUMNS, rows).withColumns(
        {"rate": lit("own"), "copy": lit("old")}
    )
    rates_df = compute_sampling_rates(docs_df, {"large": 1, None: 1})
    mixture = replicate(docs_df, rates_df).collect()
    source_counts = Counter(row.source for row in mixture)
    assert source_counts == pytest.approx({"large": 1500, None: 1500}, rel=0.1)
    assert Counter(row.source for row in mixture[:400])[None] == pytest.approx(
        200, abs=40
    )
    copy_counts = Counter(row.doc_id for row in mixture)
    expected = {
        (doc_id, copy, "own")
        for doc_id in copy_counts
        for copy in range(copy_counts[doc_id])
    }
    assert {(row.doc_id, row["copy"], row.rate) for row in mixture} == expected
    assert replicate(docs_df.repartition(7), rates_df).collect() == mixture
    assert replicate(docs_df, rates_df, seed=1).collect() != mixture


def test_duplicates_get_equal_copy_counts_and_empty_input_returns_no_rows(spark):
    docs_df = make_df(
        spark, COLUMNS, [(1, "x" * 100_000, "a")] * 2 + [(None, None, "a")]
    )
    mixture = replicate(docs_df, compute_sampling_rates(docs_df, epochs=20)).collect()
    occurrences = Counter((row.doc_id, row["copy"]) for row in mixture)
    assert {(doc_id, count) for (doc_id, _), count in occurrences.items()} == {
        (1, 2),
        (None, 1),
    }
    assert (
        replicate(docs_df.limit(0), compute_sampling_rates(docs_df.limit(0))).collect()
        == []
    )


def test_job_uses_no_python_udfs(spark, sample_dir):
    plan = final_plan(jobs.source_mixture(spark, sample_dir))
    assert "Python" not in plan and "Arrow" not in plan
