"""Deterministic hash-based sampling and bucketing, so retried tasks produce the same values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_FRACTION_BITS = 52


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniformly distributed number in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(*keys), 64 - _FRACTION_BITS)
    return (bits.cast("double") + 0.5) / float(2**_FRACTION_BITS)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash `keys` to a uniformly distributed bucket id in [0, `n_buckets`)."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def sample_rows(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return up to `sample_size` rows with the lowest hashes of `key`.

    Most other rows are filtered out first, so tasks do not each send `sample_size` rows to the
    final sort.
    """
    n_keys = df.agg(approx_count_distinct(key)).first()[0]
    oversample_fraction = (2 * sample_size + 100) / max(n_keys, 1)
    return (
        df.where(uniform(key) < oversample_fraction)
        .orderBy(uniform(key))
        .limit(sample_size)
    )
