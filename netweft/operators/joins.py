"""Join and union helpers: skew-safe joins, broadcast size checks and schema-tolerant unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from netweft.sources.scratch import materialize

# About 100 MB in memory, assuming a few ids or labels per row.
MAX_BROADCAST_ROWS = 750_000
_TILE_SIDE = 128


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join to `lookup` so that adaptive query execution (AQE) can split hot keys in `df`.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. A lookup
    that was just grouped by the join key is already partitioned by it and is not reshuffled, which
    would pin the hot key to one task. Passing its keys through a generator forces a shuffle, at a
    cost of one row per key. A lookup that turns out to be small is still broadcast.
    """
    value_cols = [name for name in lookup.columns if name not in on]
    return df.join(
        lookup.select(inline(array(struct(*on))), *value_cols), list(on), how
    )


def join_pairs(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a salted inner equi-join for keys that may have many rows on both sides.

    AQE detects skew from task input size, so it misses keys with small input but very large join
    output. This join salts both sides to split each key's cross product into square tiles, based
    on its row counts, and distributes them over a fixed number of partitions. Both inputs are read
    twice.
    """
    on, salt_cols = list(on), ["_tile_row", "_tile_column"]
    left_salt_counts, right_salt_counts = (
        df.groupBy(on).agg(ceil(count("*") / _TILE_SIDE).alias(name))
        for df, name in zip((left, right), salt_cols)
    )
    salt_counts = materialize(left_salt_counts.join(right_salt_counts, on))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        return (
            join_lookup(df, salt_counts, on)
            .withColumn(hashed_col, pmod(xxhash64(*df.columns), col(hashed_col)))
            .withColumn(exploded_col, explode(sequence(lit(0), col(exploded_col) - 1)))
            .repartition(num_partitions, *on, *salt_cols)
        )

    return (
        add_salt(left, *salt_cols)
        .join(add_salt(right, *reversed(salt_cols)), [*on, *salt_cols])
        .drop(*salt_cols)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast, based on its row count.

    Spark's own estimate uses file size, which ignores filters and compression ratio.
    """
    return df.count() <= MAX_BROADCAST_ROWS


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join in one shuffle. Each input must be unique on `keys`."""
    unioned = union_by_name(dfs)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*(F.max(name).alias(name) for name in value_cols))
