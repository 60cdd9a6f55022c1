"""Substring matching of known names in free text, using equi-joins instead of a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    substr,
)

# Extracting a substring scans the text from its start, so long texts are first split into
# overlapping chunks that begin this many characters apart.
_CHUNK_STRIDE = 256


def extract_candidate_names(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str
) -> DataFrame:
    """Replace `text_col` with `name_col`, emitting a row per substring that may be a known name.

    Every occurrence of a non-empty name is returned, regardless of position or word boundaries.
    A subsequent equi-join on `name_col` removes the false positives.

    Each name is indexed by its longest prefix whose length is a power of two. Each position in a
    text is looked up among the distinct (prefix, name length) pairs, and yields one substring per
    matching length. The cost per position is therefore independent of how many names exist or
    share a prefix, and a very short name does not make the lookup less selective for the others.
    """
    passthrough_cols = [column for column in texts.columns if column != text_col]
    name_length = length(name_col)
    prefix_width = F.pow(2, length(F.bin(name_length)) - 1).cast("int")
    names = names.where(name_length > 0)
    prefixes = names.select(
        left(name_col, prefix_width).alias("_head"), name_length.alias("_length")
    )
    distinct_widths = names.agg(collect_set(prefix_width)).scalar()

    width = col("_width")
    stride = lit(_CHUNK_STRIDE)
    # Fill nulls so Spark does not evaluate every substring two more times for null checks.
    chunks = (
        texts.fillna({text_col: ""})
        .withColumn("_width", explode(distinct_widths))
        .where(length(text_col) >= width)
        .withColumn(
            "_at", explode(sequence(lit(1), length(text_col) - width + 1, stride))
        )
        .select(
            *passthrough_cols,
            width,
            substr(text_col, "_at", stride + 2 * width).alias("_piece"),
        )
    )
    last_position = least(stride, length("_piece") - width + 1)
    positions = (
        chunks.withColumn("_at", explode(sequence(lit(1), last_position)))
        .withColumn("_rest", substr("_piece", "_at", 2 * width - 1))
        .select(*passthrough_cols, "_rest", left("_rest", width).alias("_head"))
    )
    return (
        positions.join(prefixes.distinct(), "_head")
        .where(length("_rest") >= col("_length"))
        .select(*passthrough_cols, left("_rest", "_length").alias(name_col))
    )
