"""Jobs that run each corpus operator on a directory of tables, using production parameters.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html) as `<name>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from netweft.llm.curve_search import find_nearest_neighbours
from netweft.llm.jaccard_join import similar_groups
from netweft.llm.main_text import extract_main_text
from netweft.llm.mixing import compute_sampling_rates, replicate
from netweft.llm.packing import pack_pieces
from netweft.llm.quality_ranking import train_ranker, score_quality
from netweft.llm.quality_rules import apply_rules, learn_rules
from netweft.llm.sharding import shard_rows
from netweft.llm.substring_dedup import remove_duplicate_substrings
from netweft.llm.tokens import tokenize_and_chunk
from netweft.llm.toxicity import train_toxicity_model, score_toxicity

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 24
_ID_BYTES = 8


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document statistics on removing 50-byte substrings seen in earlier documents."""
    n_bytes = octet_length(_text_bytes()).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, corpus_dir, "documents"), 50
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents = read_table(spark, corpus_dir, "documents")
    rules = learn_rules(documents, read_table(spark, corpus_dir, "labels"))
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_rules(documents, rules)
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "rejected_by")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    documents = read_table(spark, corpus_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        documents, read_table(spark, corpus_dir, "labels").where(~is_held_out)
    )
    return _select_predictions(score_toxicity(documents, model), is_held_out)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker, holding out a third of the labels."""
    documents = read_table(spark, corpus_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    ranker = train_ranker(
        documents, read_table(spark, corpus_dir, "labels").where(~is_held_out)
    )
    return _select_predictions(score_quality(documents, ranker), is_held_out)


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    queries = embeddings.where("vec_id % 50 = 0").selectExpr(
        "vec_id as query_id", "embedding"
    )
    return find_nearest_neighbours(embeddings, queries, 5)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's group and match count at 85% similarity of four-word shingles."""
    return similar_groups(
        read_table(spark, corpus_dir, "documents"), 4, 0.85, count_links=True
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return texts.select("page_id", "url", "text", "n_chars")


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    documents = read_table(spark, corpus_dir, "documents")
    return replicate(documents, compute_sampling_rates(documents))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, corpus_dir, "documents"))


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack `documents`, replacing each chunk's token ids with a checksum."""
    tokenizer_dir = (
        tokenizer_dir or Path(os.environ["TOKENIZER_DIR"]).absolute().as_uri()
    )
    chunks = tokenize_and_chunk(
        documents,
        f"{tokenizer_dir}/{TOKENIZER_FILE}",
        SEQUENCE_LENGTH,
        end_id=END_OF_DOCUMENT,
        word_level=True,
    )
    checksums = chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksums, SEQUENCE_LENGTH)


def shuffled_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's position in 24 uniformly shuffled shards with equal row counts."""
    checksums = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (octet_length(_text_bytes()).cast("long") + _ID_BYTES).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return shard_rows(checksums, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
