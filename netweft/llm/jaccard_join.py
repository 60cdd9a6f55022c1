"""Group near-duplicate documents with an exact Jaccard self-join on their word shingles.

1. Count all shingles. A document with too many unique shingles cannot match any other.
2. Deduplicate identical shingle sets.
3. Apply prefix filtering: similar sets must share one of their rarest shingles (their prefix). Each
   set is bucketed by its most frequent prefix shingle (the `home` column), and buckets are split
   into tiles of bounded size.
4. Join tiles whose buckets share a prefix shingle using their signature trees (`signature_tree`).
   Every set belongs to one tile, so each pair is compared once, and document pairs are never
   materialized as rows.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from netweft.llm.arrays import run_start_mask
from netweft.llm.census import FingerprintCounts, map_with_fingerprint_counts
from netweft.llm.hashing import hash_bucket
from netweft.llm.runtime import keeps_only_result, materialize_to_storage
from netweft.llm.signature_tree import Tile, summarize_links
from netweft.llm.words import split_words, select_texts, hash_ngrams
from netweft.operators.graphs import connected_components
from netweft.operators.joins import join_lookup

_BYTES_PER_WORD = 6
# A set occupies one tile slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2048
_SET_FIELDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)


@keeps_only_result
def similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    tile_places: int = 512,
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the component.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words forms a single
    shingle. Null texts and texts without words have no shingles and match nothing; rows with a null
    id also match nothing. Duplicate rows count as copies of each other. Other columns are ignored.

    `count_links` adds `n_links`, the number of other rows that a row is similar to. This requires
    comparing all tile pairs in a large near-duplicate group. Otherwise tiles are compared only with
    the group's first tile, and sets connected by that pass are not compared again. `tile_places`
    is the number of slots per tile and does not affect the result.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    shingle_sets = _build_shingle_sets(documents, shingle_words, min_similarity)
    candidates = shingle_sets.where(col("digest").isNotNull())
    distinct_sets = materialize_to_storage(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("n_shingles", "shared", "prefix")),
        )
    )
    edges = _TileJoin(distinct_sets, min_similarity, tile_places).links(
        every_pair=count_links
    )

    components = materialize_to_storage(
        connected_components(edges.selectExpr("node as a", "root as b"))
    )
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    groups_by_digest = (
        distinct_sets.join(
            join_lookup(components, component_ids, ["component"]), "node", "left"
        )
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "digest",
            coalesce("component_id", "node").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    singletons = shingle_sets.where(col("digest").isNull()).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0).cast("long")}
    )
    result = join_lookup(candidates, groups_by_digest, ["digest"]).unionByName(
        singletons
    )
    return result.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each of the `similar_groups`, preserving all columns.

    Duplicate rows are kept once. Rows with no words or a null id are in no group and are all kept.
    """
    groups = similar_groups(documents, shingle_words, threshold).where(
        col("n_shingles") > 0
    )
    is_canonical = col("doc_id") == col("component_id")
    retained_docs = documents.join(groups.where(~is_canonical), "doc_id", "left_anti")
    duplicate_ids = (
        groups.where(is_canonical).groupBy("doc_id").count().where(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    deduplicated = retained_docs.join(
        duplicate_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return retained_docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    counts = words.counts()
    pad_rows = np.repeat(
        np.arange(len(texts)), np.where(counts > 0, (shingle_words - counts).clip(0), 0)
    )
    pad_positions = np.cumsum(counts)[pad_rows]
    row_ids = np.insert(words.rows, pad_positions, pad_rows)
    starts, hashes = hash_ngrams(
        np.insert(words.hashes(), pad_positions, 0), row_ids, shingle_words
    )
    row_ids = row_ids[starts]
    row_range = np.arange(len(texts) + 1)
    for start, stop in pairwise(np.searchsorted(row_ids, row_range).tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(row_ids, hashes)
    return hashes[distinct_mask], np.searchsorted(row_ids[distinct_mask], row_range)


def _build_shingle_sets(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each set's size, plus the digest, shared shingles and prefix if it could match."""

    def iter_set_rows(
        batch: pa.RecordBatch, shingle_counts: FingerprintCounts
    ) -> Iterator[dict]:
        hashes, offsets = hash_shingles(batch["text"], shingle_words)
        occurrences = shingle_counts.occurrences(hashes)
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            row = {"doc_id": doc_id, "n_shingles": stop - start}
            shingles = hashes[start:stop].view(np.int64)
            counts = occurrences[start:stop]
            shared = shingles[counts > 1]
            min_overlap = -(
                -len(shingles) * threshold.numerator // threshold.denominator
            )
            if doc_id is not None and 0 < min_overlap <= len(shared):
                frequency_order = np.argsort(counts[counts > 1], kind="stable")
                row["prefix"] = shared[frequency_order[: len(shared) - min_overlap + 1]]
                row["digest"], row["shared"] = (
                    xxh3_128_digest(shingles.tobytes()),
                    shared.tobytes(),
                )
            yield row

    def build_set_table(
        batches: list[pa.RecordBatch], shingle_counts: FingerprintCounts
    ) -> pa.Table:
        rows = [
            row for batch in batches for row in iter_set_rows(batch, shingle_counts)
        ]
        return pa.Table.from_pylist(rows, _SET_FIELDS)

    return map_with_fingerprint_counts(
        select_texts(documents),
        lambda texts: hash_shingles(texts, shingle_words)[0],
        _BYTES_PER_WORD,
        build_set_table,
        "doc_id long, n_shingles long, digest binary, shared binary, prefix array<long>",
    )


class _TileJoin:
    """Tiled similarity self-join of distinct shingle `sets`, keyed by `node`."""

    def __init__(self, sets: DataFrame, threshold: Fraction, tile_places: int) -> None:
        self.sets = sets
        self.threshold = threshold
        self.tile_places = tile_places

    def links(self, every_pair: bool) -> DataFrame:
        """Return edges (`node`, `root`, `links`) that transitively connect all similar sets."""
        postings = self._postings()
        buckets = postings.groupBy("node", "places").agg(
            F.max(struct("count", "shingle"))["shingle"].alias("home")
        )
        assignments = self._place(buckets.withColumn("connected", lit(False)))
        oversized = assignments.where(col("parts") > 1)
        if every_pair or oversized.isEmpty():
            return self._compare(
                assignments, _find_candidate_tile_pairs(postings, assignments)
            )
        first_tile_pairs = oversized.selectExpr(
            "home", "part", "home as other_home", "0L as other_part"
        )
        initial_edges = self._compare(oversized, first_tile_pairs.distinct())
        assignments = self._place(self._rehome_connected(assignments, initial_edges))
        return initial_edges.unionByName(
            self._compare(
                assignments, _find_candidate_tile_pairs(postings, assignments)
            )
        )

    def _postings(self) -> DataFrame:
        """Build an inverted index of prefix shingles in multiple sets, with their set `count`."""
        n_slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
        postings = self.sets.select("node", n_slots, explode("prefix").alias("shingle"))
        frequencies = postings.groupBy("shingle").count().where(col("count") > 1)
        return materialize_to_storage(join_lookup(postings, frequencies, ["shingle"]))

    def _place(self, buckets: DataFrame) -> DataFrame:
        """Split each bucket into `parts` tiles and hash each set to one `part`."""
        n_tiles = ceil(F.sum("places") / self.tile_places).alias("parts")
        with_tile_counts = join_lookup(
            buckets, buckets.groupBy("home").agg(n_tiles), ["home"]
        )
        return materialize_to_storage(
            with_tile_counts.withColumn("part", hash_bucket(col("parts"), "node"))
        )

    def _rehome_connected(self, assignments: DataFrame, edges: DataFrame) -> DataFrame:
        """Move each component larger than a tile to its own bucket, flagged as `connected`."""
        components = materialize_to_storage(
            connected_components(edges.selectExpr("node as a", "root as b"))
        )
        sizes = (
            components.join(assignments, "node")
            .groupBy("component")
            .agg(F.sum("places").alias("n"))
        )
        oversized = join_lookup(
            components, sizes.where(col("n") > self.tile_places), ["component"]
        )
        is_connected = col("component").isNotNull()
        return assignments.join(oversized, "node", "left").select(
            "node",
            "places",
            when(is_connected, xxhash64("component"))
            .otherwise(col("home"))
            .alias("home"),
            is_connected.alias("connected"),
        )

    def _compare(self, assignments: DataFrame, tile_pairs: DataFrame) -> DataFrame:
        threshold = self.threshold

        def compare_tile_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                summaries = []
                for left_bytes, right_bytes in zip(batch["tile"], batch["other_tile"]):
                    left = Tile.from_bytes(left_bytes.as_py())
                    right = (
                        left
                        if right_bytes == left_bytes
                        else Tile.from_bytes(right_bytes.as_py())
                    )
                    summaries.append(summarize_links(left, right, threshold))
                columns = [np.concatenate(column) for column in zip(*summaries)]
                yield pa.record_batch(columns, ["node", "root", "links"])

        tiles = materialize_to_storage(
            self.sets.select("node", "copies", "n_shingles", "shared")
            .join(assignments.select("node", "home", "part"), "node")
            .groupBy("home", "part")
            .applyInArrow(_serialize_tile, "home long, part long, tile binary")
        )
        other_tiles = tiles.toDF("other_home", "other_part", "other_tile")
        # Serialized tiles are small but costly to compare, so don't coalesce partitions by size.
        n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return materialize_to_storage(
            join_lookup(tiles, tile_pairs, ["home", "part"])
            .join(other_tiles, ["other_home", "other_part"])
            .repartition(n_partitions, *tile_pairs.columns)
            .select("tile", "other_tile")
            .mapInArrow(compare_tile_pairs, "node long, root long, links long")
        )


def _find_candidate_tile_pairs(
    postings: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return tile pairs whose buckets share a prefix shingle, except within a connected bucket."""
    bucket_postings = postings.join(assignments, "node").select(
        "shingle", "home", "parts", "connected"
    )
    bucket_postings = bucket_postings.distinct()
    other_postings = bucket_postings.selectExpr(
        "shingle", "home as other_home", "parts as other_parts"
    )
    return (
        join_lookup(bucket_postings, other_postings, ["shingle"])
        .where("home < other_home or home = other_home and not connected")
        .select("home", "parts", "other_home", "other_parts")
        .distinct()
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .repartition("home", "part", "other_home")
        .withColumn("other_part", explode(sequence(lit(0), col("other_parts") - 1)))
        .where("home != other_home or part <= other_part")
        .select("home", "part", "other_home", "other_part")
    )


def _serialize_tile(members: pa.Table) -> pa.Table:
    sets = [np.frombuffer(shared, np.int64) for shared in members["shared"].to_pylist()]
    tile = Tile.of(
        *(members[name].to_numpy() for name in ("node", "copies", "n_shingles")), sets
    )
    return members.select(["home", "part"])[:1].append_column(
        "tile", pa.array([tile.to_bytes()])
    )
