"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

from __future__ import annotations

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from netweft.llm.hashing import uniform
from netweft.operators.joins import fits_broadcast
from netweft.sources.scratch import materialize

# A larger mean is split into equal parts whose draws are added, which is again Poisson. That keeps
# exp(-mean) from underflowing, and bounds the steps of one inversion.
_MAX_POISSON_MEAN = 64.0


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """How often each `source` must be repeated to hold its target share of the mixture's bytes.

    `weights` are relative. A source that they omit gets none, and the weight of a source without
    documents goes to the others. Without `weights`, a source weighs its size to the power
    `exponent`: 1 keeps the natural mixture and 0 makes all sources equal. The mixture is `epochs`
    times as large as the corpus. A null source is a source of its own, and a document's size is its
    UTF-8 bytes plus one for its end, so null and empty texts count too.

    Returns `source`, `n_bytes`, `target_share` and `rate`.
    """
    if not all(
        isfinite(number) and number >= 0
        for number in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("epochs and weights must be finite and not negative")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    weight = (
        F.pow("n_bytes", exponent)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sizes = documents.groupBy("source").agg(F.sum(size).alias("n_bytes"))
    sources = materialize(sizes.withColumn("weight", weight))
    all_bytes, all_weight = sources.agg(F.sum("n_bytes"), F.sum("weight")).first()
    share = col("weight") / (all_weight or 1.0)
    rate = share * (epochs * (all_bytes or 0)) / col("n_bytes")
    return sources.select(
        "source", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def replicate(documents: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Repeat each document a Poisson number of times and put all copies in one random order.

    The mean is the `rate` of its `source`; a source without a rate is left out. All columns are
    kept. `copy` numbers a document's copies from 0, and the rows are sorted by `shuffle_key`, which
    restores the order after any later shuffle. Input columns with these two names are replaced.
    Counts and keys depend only on `seed`, `doc_id` and the rate, so repeated rows draw alike.
    """
    rates = rates.select("source", "rate")
    if fits_broadcast(rates):
        rates = broadcast(rates)
    whole = documents.drop("copy", "shuffle_key").select(struct("*").alias("document"))
    doc_id = col("document.doc_id")
    return (
        whole.join(rates, col("document.source").eqNullSafe(col("source")))
        .select(
            "document", sample_poisson(col("rate"), lit(seed), doc_id).alias("copies")
        )
        .select("document", explode(_index_sequence(col("copies"))).alias("copy"))
        .withColumn("shuffle_key", xxhash64(lit("order"), lit(seed), doc_id, "copy"))
        .select("document.*", "copy", "shuffle_key")
        .orderBy("shuffle_key")
    )


def sample_poisson(mean: Column, *keys: Column) -> Column:
    """A Poisson count fixed by `keys`, by inverting the distribution function."""
    parts = greatest(ceil(mean / _MAX_POISSON_MEAN).cast("int"), lit(1))
    return aggregate(
        sequence(lit(1), parts),
        lit(0),
        lambda total, part: total
        + _poisson_quantile(mean / parts, uniform(*keys, part)),
    )


def _poisson_quantile(mean: Column, level: Column) -> Column:
    """The number of counts whose cumulative probability lies below `level`."""

    def state(mass: Column, cumulative: Column, passed: Column) -> Column:
        return struct(
            mass.alias("mass"), cumulative.alias("cumulative"), passed.alias("passed")
        )

    def advance(at: Column, count: Column) -> Column:
        mass = at["mass"] * mean / count
        onward = state(mass, at["cumulative"] + mass, count)
        return when(at["cumulative"] < level, onward).otherwise(at)

    # The probability of a count beyond this is smaller than the resolution of `level`.
    last = ceil(mean + 9 * sqrt(mean) + 12).cast("int")
    at_zero = state(exp(-mean), exp(-mean), lit(0))
    return aggregate(sequence(lit(1), last), at_zero, advance, lambda at: at["passed"])


def _index_sequence(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    listed = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*listed, lit(0.0))
