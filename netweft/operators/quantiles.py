"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit

from netweft.functions.numbers import integer_divide

_NUM_BINS = 10_000


def nearest_rank_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percent: int,
    usual_range: tuple[float, float],
) -> DataFrame:
    """Return each group's value at rank ceil(percent * n / 100), in ascending order.

    `weight_col` is the number of observations per row. Values and group keys must not be null.
    A histogram over `usual_range` locates the bin containing the target rank, and only that bin's
    distinct values are sorted. Out-of-range values fall into the first or last bin, so the range
    affects how work is distributed but never the result. `df` is read twice.
    """
    low, high = usual_range
    clamped = least(greatest(col(value_col), lit(low)), lit(high))
    binned = df.withColumn("_bin", floor((clamped - low) * (_NUM_BINS / (high - low))))

    group_window = Window.partitionBy(*group_cols)
    target_rank = integer_divide(F.sum("_n").over(group_window) * percent + 99, 100)
    count_below_bin = F.sum("_n").over(group_window.orderBy("_bin")) - col("_n")
    target_bins = (
        binned.groupBy(*group_cols, "_bin")
        .agg(F.sum(weight_col).alias("_n"))
        .withColumn("_position", target_rank - count_below_bin)
        .where(col("_position").between(1, col("_n")))
        .drop("_n")
    )
    return (
        binned.join(target_bins, [*group_cols, "_bin"])
        .groupBy(*group_cols, "_position", value_col)
        .agg(F.sum(weight_col).alias("_n"))
        .withColumn("_reached", F.sum("_n").over(group_window.orderBy(value_col)))
        .where(col("_reached") >= col("_position"))
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias(value_col))
    )
