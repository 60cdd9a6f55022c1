"""Test that many-to-many joins emit each pair once and spread hot keys across partitions."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from netweft.operators.joins import join_pairs
from tests.support import assert_same_rows, make_df


def test_join_pairs_matches_inner_join(spark):
    left_rows = [(key, n % 150) for n in range(300) for key in ("hot", None)]
    left = make_df(spark, "key string, a int", left_rows)
    right = make_df(
        spark, "key string, b int", [("hot", n) for n in range(130)] + [("other", 1)]
    )
    assert_same_rows(
        join_pairs(left, right, ["key"]).collect(), left.join(right, "key").collect()
    )


def test_join_pairs_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(1000).selectExpr("'hot' as key", f"id as {n}") for n in "ab"
    )
    pairs_df = join_pairs(left, right, ["key"])
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 400_000
