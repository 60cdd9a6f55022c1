"""Test percentiles, lookup joins and latest-row selection for correctness and skew handling."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col, when, xxhash64

from netweft.operators.joins import (
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    join_lookup,
    full_outer_join_all,
)
from netweft.operators.quantiles import nearest_rank_percentile
from netweft.operators.versions import keep_latest
from netweft.session import session_options
from tests.support import assert_same_rows, final_plan, make_df


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_percentiles_are_exact_inside_and_outside_usual_range(spark, percent):
    rng = random.Random(3)
    groups = {
        "spread": [rng.uniform(0, 100) for _ in range(500)],
        "one bin": [50 + rng.random() / 1e6 for _ in range(100)],
        "outside": [rng.uniform(-900, 900) for _ in range(100)],
        "extreme": [-math.inf, 0.0, 100.0, math.inf, math.nan],
        "single": [7.0],
    }
    rows = [
        (name, value, rng.randint(1, 4))
        for name in groups
        for value in groups[name] * 2
    ]
    expected = []
    for name in groups:
        values = [value for group, value, n in rows if group == name for _ in range(n)]
        values.sort(key=lambda value: (math.isnan(value), value))
        expected.append((name, values[math.ceil(percent * len(values) / 100) - 1]))
    counts_df = make_df(spark, "name string, value double, n bigint", rows)
    result = nearest_rank_percentile(
        counts_df, ["name"], "value", "n", percent, usual_range=(0, 100)
    )
    assert_same_rows(result.collect(), expected)


def test_join_to_aggregated_lookup_splits_skewed_partition(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    df = spark.range(0, 60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(9000).groupBy((col("id") % 5000).alias("key")).count()
    skew_options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_options(spark, skew_options):
        assert "skew=true" not in final_plan(df.join(lookup_df, "key", "left"))
        assert "skew=true" in final_plan(join_lookup(df, lookup_df, ["key"], "left"))


def test_fits_broadcast_respects_row_limit(spark):
    assert fits_broadcast(spark.range(MAX_BROADCAST_ROWS))
    assert not fits_broadcast(spark.range(MAX_BROADCAST_ROWS + 1))


def test_full_outer_join_matches_null_keys(spark):
    left = make_df(spark, "key string, x int", [("a", 1), (None, 2)])
    right = make_df(spark, "key string, y int", [("b", 3), (None, 4)])
    expected = [("a", 1, None), ("b", None, 3), (None, 2, 4)]
    assert_same_rows(full_outer_join_all([left, right], ["key"]).collect(), expected)


def test_keep_latest_deduplicates_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id % 7 AS version")
    latest_df = keep_latest(df, ["key"], ["version"])
    assert_same_rows(latest_df.collect(), [(0, 6), (1, 6)])
    assert "row_number(), 1, Partial" in final_plan(latest_df)
