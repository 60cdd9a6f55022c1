"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory.
Every stage ignores columns other than `DOCUMENT_COLUMNS`, accepts nulls in any of them, processes
text without truncation, and returns empty output for empty input. Exact duplicate rows count as
near duplicates; the other stages treat every copy the same way.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from netweft.llm.jaccard_join import drop_near_duplicates
from netweft.llm.jobs import packing_layout, read_table
from netweft.llm.mixing import compute_sampling_rates, replicate
from netweft.llm.runtime import run_materialized_steps
from netweft.llm.substring_dedup import strip_spans, remove_duplicate_substrings
from netweft.llm.toxicity import drop_toxic, train_toxicity_model

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `labels`. Drops nothing without labels."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity over five-word shingles.

    Keeps the lowest id in each connected component, and all documents with no words.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document. Rows are kept even if left empty."""
    has_removed_spans = size("removed_spans") > 0
    return (
        remove_duplicate_substrings(docs.select(*DOCUMENT_COLUMNS), min_length=50)
        .withColumn("text", strip_spans(col("text"), col("removed_spans")))
        .withColumn(
            "n_chars", when(has_removed_spans, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting sources by sqrt(size). Copies keep their id."""
    return replicate(docs, compute_sampling_rates(docs)).select(*DOCUMENT_COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each chunk of each document copy in 4096-token sequences.

    Null text is treated as empty.
    """
    return packing_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each in the shared directory."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_materialized_steps(read_table(spark, sf_dir, "documents"), steps)
