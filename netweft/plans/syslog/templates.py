"""Mine log message templates so that unparsed and new event types can be counted.

Variable tokens are detected in two steps. First, regexes mask obvious values: quoted text, values
after an equals sign, and any token containing a digit. This reduces the events to a much smaller
set of masked messages, called shapes. Then shapes that differ at only one position are compared. A
position with many distinct tokens is also treated as a variable, such as a user or site name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    lit,
    md5,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from netweft.functions.times import DAY
from netweft.operators.joins import join_lookup, union_by_name
from netweft.operators.measures import (
    Measures,
    combine_aggregates,
    max_measure,
    min_measure,
    partial_aggregates,
    count_measure,
)
from netweft.plans.staging.models import Staged
from netweft.sources.scratch import materialize

WILDCARD = "<*>"

_QUOTED_OR_ASSIGNED = r'"[^"]*+"|(?<=\w=)[^\s"]++'
# Matches tokens with a digit, except tags like %PORT-3-WENT_DOWN:, where the digit is the severity.
_WORD_WITH_DIGIT = r"(?<!\S)(?!%\w++-\d-\w++:)[^\s\d]*+\d\S*+"
# Matches consecutive wildcards, so that a value list of any length collapses to one wildcard.
_REPEATED_WILDCARD = r"(?<=<\*>) <\*>(?!\S)"


def mask_message(message: Column | str) -> Column:
    """Normalize a message's whitespace and replace obvious values with wildcards."""
    shape = trim(regexp_replace(message, r"\s+", " "))
    shape = regexp_replace(shape, _QUOTED_OR_ASSIGNED, WILDCARD)
    shape = regexp_replace(shape, _WORD_WITH_DIGIT, WILDCARD)
    return regexp_replace(shape, _REPEATED_WILDCARD, "")


def derive_templates(shapes: DataFrame, max_variants: int) -> DataFrame:
    """Map each distinct `shape` to its `template`.

    Positions with up to `max_variants` distinct tokens stay literal, since tokens such as "up" and
    "down" distinguish event types. Iterates until no new wildcards are added, also comparing each
    template with shapes that differ at its wildcard positions. The last literal token is never
    masked.
    """
    tokenized = materialize(shapes.select("shape", split("shape", " ").alias("words")))
    candidates = tokenized.limit(0)
    while True:
        patterns = materialize(
            _build_wildcard_patterns(tokenized, candidates, max_variants)
        )
        if patterns.isEmpty():
            template = regexp_replace(array_join("words", " "), _REPEATED_WILDCARD, "")
            return tokenized.select("shape", template.alias("template"))
        candidates = materialize(_apply_pattern_masks(tokenized, patterns))
        tokenized = materialize(
            _apply_most_general_pattern(
                tokenized, candidates.join(patterns, "words", "left_semi")
            )
        )


def syslog_template_mining(
    spark: SparkSession, source_dir: str, *, max_variants: int = 5
) -> DataFrame:
    """Return the templates of all raw messages, with event counts and first and last timestamps.

    `mnemonic` is the most frequent mnemonic among the template's parsed events, so it likely also
    applies to its `unparsed_count` unparsed events. It is null if none of the events were parsed.
    Duplicate deliveries are counted, consistent with the other syslog volume metrics.
    """
    events = Staged.open(spark, source_dir).syslog.where(col("raw_message").isNotNull())
    measures = _template_measures()
    shape_stats = events.groupBy(mask_message("raw_message").alias("shape"), "mnemonic")
    shape_stats = materialize(shape_stats.agg(*partial_aggregates(measures)))
    templates = derive_templates(shape_stats.select("shape").distinct(), max_variants)
    mnemonic_frequency = when(
        col("mnemonic").isNotNull(), struct("event_count", "mnemonic")
    )
    return (
        shape_stats.join(templates, "shape")
        .groupBy("template", "mnemonic")
        .agg(*combine_aggregates(measures))
        .groupBy(md5("template").alias("template_id"), "template")
        .agg(
            F.max(mnemonic_frequency)["mnemonic"].alias("mnemonic"),
            *combine_aggregates(measures),
        )
    )


def relay_message_templates(
    spark: SparkSession, source_dir: str, *, max_variants: int = 5
) -> DataFrame:
    """Return templates of unparsed relay messages, flagging those first seen in the last 24 hours.

    Redelivered messages are deduplicated and blank messages are excluded.
    """
    messages = Staged.open(spark, source_dir).raw["relay_messages"]
    shape = mask_message("raw_message").alias("shape")
    masked = messages.select("message_id", shape, "received_ts")
    measures = {
        "message_count": count_measure(),
        "first_received_ts": min_measure("received_ts"),
        "last_received_ts": max_measure("received_ts"),
        "example_message_id": min_measure("message_id"),
    }
    masked = masked.where(col("shape") != "").distinct()
    masked = materialize(masked.groupBy("shape").agg(*partial_aggregates(measures)))
    max_received_ts = masked.agg(F.max("last_received_ts")).scalar()
    return (
        masked.join(derive_templates(masked.select("shape"), max_variants), "shape")
        .groupBy(md5("template").alias("template_id"), "template")
        .agg(*combine_aggregates(measures))
        .withColumn("is_new", col("first_received_ts") > max_received_ts - lit(DAY))
    )


def _build_wildcard_patterns(
    tokenized: DataFrame, candidates: DataFrame, max_variants: int
) -> DataFrame:
    """Build patterns from `tokenized` by masking a position with over `max_variants` distinct tokens.

    Tokens are counted across rows that match at every other position. `candidates` contribute to
    the count but do not produce patterns on their own.
    """
    literal_count = size(array_remove("words", WILDCARD))
    token_hashes = transform("words", lambda token, pos: xxhash64(token, pos))
    sequence_hash = aggregate(
        token_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashed = (
        union_by_name([tokenized.withColumn("is_mapped", lit(True)), candidates])
        .where(literal_count > 1)
        .groupBy("words")
        .agg(F.max("is_mapped").alias("is_mapped"))
        .withColumn("whole", sequence_hash)
    )
    # XOR one token's hash out of the sequence hash to get a grouping key for the remaining tokens.
    other_tokens_hash = col("whole").bitwiseXOR(xxhash64("word", "place"))
    example_hash = F.min(when(col("is_mapped"), col("whole")))
    variable_positions = (
        hashed.select("whole", "is_mapped", posexplode("words").alias("place", "word"))
        .where(col("word") != WILDCARD)
        .groupBy(other_tokens_hash.alias("others"), "place")
        .agg(count("*").alias("variants"), example_hash.alias("whole"))
        .where(col("variants") > max_variants)
    )
    pattern = _with_wildcards(array("place")).alias("words")
    return variable_positions.join(hashed, "whole").select(pattern).distinct()


def _apply_pattern_masks(tokenized: DataFrame, patterns: DataFrame) -> DataFrame:
    """Apply each distinct wildcard mask in `patterns` to every shape with the same token count."""
    positions = transform("words", lambda token, pos: when(token == WILDCARD, pos))
    masks = patterns.select(
        size("words").alias("length"), array_compact(positions).alias("mask")
    )
    joined = join_lookup(
        tokenized.withColumn("length", size("words")), masks.distinct(), ["length"]
    )
    return joined.select("shape", _with_wildcards(col("mask")).alias("words"))


def _apply_most_general_pattern(tokenized: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace each shape's `words` with the matching pattern that covers the most shapes, if any."""
    best_patterns = (
        join_lookup(matches, matches.groupBy("words").count(), ["words"])
        .groupBy("shape")
        .agg(F.max(struct("count", "words"))["words"].alias("pattern"))
    )
    joined = tokenized.join(best_patterns, "shape", "left")
    return joined.select("shape", coalesce("pattern", "words").alias("words"))


def _with_wildcards(positions: Column) -> Column:
    return transform(
        "words",
        lambda token, pos: when(array_contains(positions, pos), WILDCARD).otherwise(
            token
        ),
    )


def _template_measures() -> Measures:
    return {
        "event_count": count_measure(),
        "unparsed_count": count_measure(col("mnemonic").isNull()),
        "critical_count": count_measure(col("is_critical_event")),
        "first_event_ts": min_measure("event_ts"),
        "last_event_ts": max_measure("event_ts"),
        "example_event_id": min_measure("event_id"),
    }
