"""A uniform shuffle into shards of exact sizes, in built-in functions only.

A matrix says how many rows each partition sends to each shard. It is drawn from the multivariate
hypergeometric distribution that a uniform permutation would produce. Partitions permute their rows
and cut them into runs of those lengths, and shards permute what they receive (Gustedt, "Efficient
sampling of random permutations", 2008).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from netweft.llm.hashing import hash_bucket, uniform
from netweft.operators.joins import MAX_BROADCAST_ROWS
from netweft.sources.scratch import materialize

# There are between 2**6 and 2**20 partitions, so one array can hold a number for each.
_DEPTH_RANGE = range(6, 21)
_SPLIT_LEVELS_PER_SHUFFLE = 6


def shard_rows(
    rows: DataFrame,
    shards: int,
    *,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Give every row a `shard` from 0, and a `slot` that counts the shard's rows from 0.

    Shard sizes are at most one apart, and the first shards are the larger ones. All columns are
    kept; ones named `shard` or `slot` are replaced. The outcome depends on `seed` and the set of
    `key` values, not on how the input is partitioned. Rows with a null or repeated key each get a
    slot, but which of them takes which is open. Equal texts are dealt independently. No task sorts
    much more than `rows_per_task` rows of distinct keys, however few shards there are.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    total = rows.count()
    depth = next(
        (d for d in _DEPTH_RANGE if total <= rows_per_task * 2**d), _DEPTH_RANGE[-1]
    )
    keyed = rows.select(
        struct("*").alias("row"),
        hash_bucket(2**depth, lit("partition"), lit(seed), *key).alias("partition"),
        xxhash64(lit("before"), lit(seed), *key).alias("order"),
    )
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = sample_communication_matrix(
        keyed.groupBy("partition").count(), depth, sizes, seed
    )
    runs = materialize(matrix.select("partition", _array_cumsum("sent").alias("ends")))
    # Both lookups below hold no more numbers than the matrix has.
    lookup = (
        broadcast if 2**depth * shards <= MAX_BROADCAST_ROWS else lambda table: table
    )

    def dealt(rows: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy("partition").orderBy("order"))
        place = (lit(seed), "partition", "rank")
        return (
            rows.withColumn("rank", rank)
            .join(lookup(runs), "partition")
            .withColumn("shard", size(F.filter("ends", lambda end: end < col("rank"))))
            .withColumn(
                "cell", hash_bucket(-(-(2**depth) // shards), lit("cell"), *place)
            )
            .withColumn("order", xxhash64(lit("after"), *place))
        )

    # A shard is permuted in random cells that are laid end to end. Counting them reads keys only.
    up_to_cell = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    cells = dealt(keyed.drop("row")).groupBy("shard", "cell").count()
    cells = materialize(cells.withColumn("first_slot", up_to_cell - col("count")))
    in_cell = row_number().over(Window.partitionBy("shard", "cell").orderBy("order"))
    kept = [col("row")[name].alias(name) for name in rows.drop("shard", "slot").columns]
    return (
        dealt(keyed)
        .withColumn("in_cell", in_cell)
        .join(lookup(cells), ["shard", "cell"])
        .select(*kept, "shard", (col("first_slot") + col("in_cell") - 1).alias("slot"))
    )


def sample_communication_matrix(
    counts: DataFrame, depth: int, shard_sizes: Sequence[int], seed: int
) -> DataFrame:
    """For each `partition` below 2**depth, the array `sent` of its rows for each shard.

    `counts` has `partition` and `count`. The range of partitions is halved again and again. Each
    halving draws which of the range's places go to its lower half, so ranges work in parallel.
    """
    every_partition = counts.sparkSession.range(2**depth).toDF("partition")
    listed = collect_list(struct("partition", coalesce("count", lit(0)).alias("count")))
    ranges = every_partition.join(counts, "partition", "left").select(
        lit(0).cast("long").alias("partition"),
        sort_array(listed)["count"].alias("counts"),
        lit(list(shard_sizes)).cast("array<long>").alias("sent"),
    )
    for level in range(depth):
        half = 2 ** (depth - level - 1)
        lower_counts = F.slice("counts", 1, half)
        upper_counts = F.slice("counts", half + 1, half)
        keys = (lit(seed), lit(level), col("partition"))
        drawn = sample_multivariate_hypergeometric(
            col("sent"), _array_sum(lower_counts), *keys
        )
        halves = (
            (lower_counts, col("drawn")),
            (
                upper_counts,
                zip_with("sent", "drawn", lambda places, taken: places - taken),
            ),
        )
        children = [
            struct(
                (col("partition") * 2 + side).alias("partition"),
                own_counts.alias("counts"),
                sent.alias("sent"),
            )
            for side, (own_counts, sent) in enumerate(halves)
        ]
        if level and level % _SPLIT_LEVELS_PER_SHUFFLE == 0:
            ranges = ranges.repartition(min(2**level, 4096), "partition")
        ranges = ranges.withColumn("drawn", drawn).select(inline(array(*children)))
    return ranges.select("partition", "sent")


def sample_multivariate_hypergeometric(
    urn: Column, draws: Column, *keys: Column
) -> Column:
    """How many of each kind come out in `draws` draws without replacement from counts `urn`."""

    def state(taken: Column, to_draw: Column, in_urn: Column) -> Column:
        return struct(
            taken.alias("taken"), to_draw.alias("to_draw"), in_urn.alias("in_urn")
        )

    def draw_kind(at: Column, good: Column) -> Column:
        bad = at["in_urn"] - good
        drawn = sample_hypergeometric(
            good, bad, at["to_draw"], *keys, size(at["taken"])
        )
        return transform(
            array(drawn),
            lambda n: state(array_append(at["taken"], n), at["to_draw"] - n, bad),
        )[0]

    start = state(array().cast("array<long>"), draws, _array_sum(urn))
    return aggregate(urn, start, draw_kind, lambda at: at["taken"])


def sample_hypergeometric(
    good: Column, bad: Column, draws: Column, *keys: Column
) -> Column:
    """How many good items come out in `draws` draws without replacement, fixed by `keys`.

    Each outcome's log-probability follows from its neighbour's, and the outcome wins whose
    log-probability plus Gumbel noise is highest. Outcomes so far from the mean that together they
    have less probability than a double can express are not visited.
    """

    def state(weight: Column, best: Column, winner: Column) -> Column:
        return struct(
            weight.alias("weight"), best.alias("best"), winner.alias("winner")
        )

    def visit(at: Column, k: Column) -> Column:
        bid = at["weight"] - log(-log(uniform(*keys, k)))
        onward = (
            (good - k).cast("double") * (draws - k) / (k + 1) / (bad - draws + k + 1)
        )
        winner = when(bid > at["best"], k).otherwise(at["winner"])
        return state(at["weight"] + log(onward), greatest(bid, at["best"]), winner)

    mean = draws * (good / greatest(good + bad, lit(1)))
    reach = 9 * sqrt(least(mean, draws - mean)) + 30
    lowest = greatest(lit(0), draws - bad, floor(mean - reach))
    highest = least(draws, good, ceil(mean + reach))
    start = state(lit(0.0), lit(float("-inf")), lit(0).cast("long"))
    return aggregate(sequence(lowest, highest), start, visit, lambda at: at["winner"])


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)


def _array_cumsum(numbers: str) -> Column:
    return transform(numbers, lambda _, at: _array_sum(F.slice(numbers, 1, at + 1)))
