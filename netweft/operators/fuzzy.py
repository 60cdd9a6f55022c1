"""An exact edit-distance join that uses signature blocking to limit candidate pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from netweft.functions.numbers import integer_divide

# The number of deletion variants grows quickly with length, so longer names use segment signatures.
_MAX_SHORT_NAME_LENGTH = 48


def fuzzy_join(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, max_distance: int
) -> DataFrame:
    """Join rows whose strings are at most `max_distance` edits apart, adding `edit_distance`.

    A pair is returned once per shared signature, so aggregate or deduplicate the result.

    Short names use deletion variants as signatures: two strings within k edits become equal after
    deleting at most k characters from each. Long names are split into k + 1 segments instead:
    after k edits, at least one segment is unchanged and has shifted by at most k positions.
    """
    name_is_short = length(name_col) <= _MAX_SHORT_NAME_LENGTH
    name_signatures = _build_deletion_signatures(
        names.where(name_is_short), name_col, max_distance
    ).unionByName(
        _build_segment_signatures(
            names.where(~name_is_short), name_col, max_distance, slack=0
        )
    )
    short_texts = texts.where(length(text_col) <= _MAX_SHORT_NAME_LENGTH + max_distance)
    long_texts = texts.where(length(text_col) > _MAX_SHORT_NAME_LENGTH - max_distance)
    text_signatures = _build_deletion_signatures(
        short_texts, text_col, max_distance
    ).unionByName(
        _build_segment_signatures(
            long_texts, text_col, max_distance, slack=max_distance
        )
    )
    # Spark's size estimates ignore the signature fan-out, so prevent a broadcast of either side.
    return (
        text_signatures.join(name_signatures.hint("merge"), "_signature")
        .withColumn("edit_distance", levenshtein(text_col, name_col, max_distance))
        .where(col("edit_distance") >= 0)
        .drop("_signature")
    )


def _build_deletion_signatures(
    df: DataFrame, column: str, max_distance: int
) -> DataFrame:
    variants = df.withColumns({"_variant": col(column), "_at": lit(1)})
    # Delete characters from left to right. Deleting past the end is a no-op.
    past_end = length("_variant") + 1
    for _ in range(max_distance):
        variants = variants.withColumn(
            "_at", explode(sequence(least("_at", past_end), past_end))
        ).withColumn("_variant", overlay("_variant", lit(""), "_at", 1))
    return variants.select(*df.columns, xxhash64("_variant").alias("_signature"))


def _build_segment_signatures(
    df: DataFrame, column: str, max_distance: int, slack: int
) -> DataFrame:
    """Hash each segment for every length difference and position shift of at most `slack`."""

    def get_boundary(index: Column) -> Column:
        return integer_divide(col("_length") * index, max_distance + 1).cast("int")

    offsets = sequence(lit(-slack), lit(slack))
    start = get_boundary(col("_index"))
    end = get_boundary(col("_index") + 1)
    segment = substr(column, start + col("_shift") + 1, end - start)
    return (
        df.withColumn("_extra", explode(offsets))
        .withColumn("_length", length(column) + col("_extra"))
        .withColumn("_index", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("_shift", explode(offsets))
        .where(start + col("_shift") >= 0)
        .select(*df.columns, xxhash64("_length", "_index", segment).alias("_signature"))
    )
