"""Exact deduplication of substrings of a minimum length that occur in an earlier document.

A suffix array of the whole corpus would not fit on one machine, so suffixes are partitioned by
anchor (see `passages`): windows with different anchors cannot be equal. A counting pass filters out
anchors that occur once. The remaining passages are shuffled by anchor and searched for equal
windows with suffix arrays. Hashes only determine where bytes are compared, so collisions never
affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from netweft.llm.census import FingerprintCounts, map_with_fingerprint_counts
from netweft.llm.memory import release_unused_memory
from netweft.llm.passages import (
    Anchoring,
    Passages,
    deduplicate_passages,
    merge_spans,
    find_repeated_spans,
)
from netweft.llm.runtime import keeps_only_result, materialize_to_storage
from netweft.llm.words import select_texts
from netweft.operators.joins import join_lookup, union_by_name

_SEARCH_BATCH_BYTES = 8 << 20
_SPAN_COLUMNS = ("doc_id", "start", "end")
_SPAN_SCHEMA = "doc_id long, start int, end int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    *,
    hot_anchor_count: int = 100_000,
    waves: int = 2,
) -> DataFrame:
    """Add `removed_spans` (maximal duplicate byte ranges) and `kept_bytes` (the remaining bytes).

    A byte of the UTF-8 text is removed if it lies in a `min_length`-byte window that also occurs in
    a document with a smaller `doc_id`. Repeats within a single document are kept. Null text is
    treated as empty, rows with a null id are excluded from matching and keep their text, and
    duplicate rows get the same result. All columns are preserved; existing `removed_spans` or
    `kept_bytes` columns are replaced.

    `hot_anchor_count` limits the passages per anchor in a task. Anchors are searched in `waves`
    passes, with shuffle files for only one pass at a time. Neither setting affects the result.
    """
    if min(min_length, waves) < 1:
        raise ValueError("min_length and waves must be at least 1")
    spans_by_document = _find_spans_to_remove(
        documents, min_length, hot_anchor_count, waves
    )
    retained_segments = _slice_outside_spans(col("text"), col("removed_spans"))
    return (
        documents.drop("removed_spans", "kept_bytes")
        .join(spans_by_document, "doc_id", "left")
        .withColumn(
            "removed_spans", coalesce("removed_spans", array().cast(_SPANS_TYPE))
        )
        .withColumn("kept_bytes", array_join(retained_segments, "").cast("binary"))
    )


def strip_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text`, dropping partial UTF-8 characters at the span boundaries."""
    valid_segments = transform(
        _slice_outside_spans(text, spans),
        lambda segment: btrim(
            make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}")
        ),
    )
    return when(size(spans) > 0, array_join(valid_segments, "")).otherwise(text)


@keeps_only_result
def _find_spans_to_remove(
    documents: DataFrame, length: int, hot_count: int, waves: int
) -> DataFrame:
    # Anchors just over half a window long rarely repeat by chance but still yield long passages.
    anchoring = Anchoring(length, length * 9 // 20 + 1)
    candidates = _find_candidate_passages(documents, anchoring, hot_count)
    spans = [candidates.where(col("hot").isNull())]
    for wave in range(waves):
        in_wave = ~col("hot") & (pmod("anchor", lit(waves)) == wave)
        spans.append(
            materialize_to_storage(
                _search_passages(candidates.where(in_wave), anchoring)
            )
        )
    if not candidates.where("hot").isEmpty():
        spans.append(_search_hot_anchors(candidates.where("hot"), length))
    return (
        union_by_name(df.select(*_SPAN_COLUMNS) for df in spans)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .select("doc_id", _merge_span_array(col("spans")).alias("removed_spans"))
    )


def _find_candidate_passages(
    documents: DataFrame, anchoring: Anchoring, hot_count: int
) -> DataFrame:
    """Return passages with a repeated anchor. Duplicates within a block are emitted as spans only."""

    def select_candidates(
        batch: pa.RecordBatch, anchor_counts: FingerprintCounts
    ) -> pa.Table:
        all_passages = anchoring.cut(batch["text"])
        counts = anchor_counts.occurrences(all_passages.anchors)
        passages = Passages(*(column[counts > 1] for column in all_passages))
        table = passages.to_table(
            batch["text"], batch["doc_id"].to_numpy(), np.zeros(len(batch))
        )
        return table.append_column("hot", pa.array(counts[counts > 1] > hot_count))

    def process_block(
        batches: list[pa.RecordBatch], anchor_counts: FingerprintCounts
    ) -> pa.Table:
        passages = pa.concat_tables(
            select_candidates(batch, anchor_counts) for batch in batches
        )
        return pa.concat_tables(
            deduplicate_passages(passages), promote_options="default"
        )

    return map_with_fingerprint_counts(
        select_texts(documents).where(col("doc_id").isNotNull()),
        lambda texts: anchoring.cut(texts).anchors,
        (anchoring.choices + 1) / 2,
        process_block,
        f"{_SPAN_SCHEMA}, anchor long, passage binary, hot boolean",
    )


def _search_passages(passages: DataFrame, anchoring: Anchoring) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor_groups in _rebatch_by_anchor(batches):
            for spans in find_repeated_spans(anchor_groups, anchoring):
                yield from spans.to_batches()
        release_unused_memory()

    by_anchor = (
        passages.drop("hot").repartition("anchor").sortWithinPartitions("anchor")
    )
    return by_anchor.mapInArrow(search_partition, _SPAN_SCHEMA)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if (
            last_anchor_start
            and sum(part.nbytes for part in buffer) >= _SEARCH_BATCH_BYTES
        ):
            yield pa.Table.from_batches([*buffer, batch[:last_anchor_start]])
            buffer = [batch[last_anchor_start:]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _search_hot_anchors(passages: DataFrame, length: int) -> DataFrame:
    """Find duplicate spans for anchors too skewed for one task by grouping on individual windows.

    All suffixes in a group start with the same window, so only the minimum `doc_id` is needed.
    Passages are deduplicated first, so boilerplate is exploded into windows only once.
    """

    def with_min_doc_id(df: DataFrame) -> DataFrame:
        min_doc_ids = df.groupBy("passage").agg(F.min("doc_id").alias("owner"))
        return join_lookup(df, min_doc_ids, ["passage"])

    passages = materialize_to_storage(
        with_min_doc_id(passages.select(*_SPAN_COLUMNS, "passage"))
    )
    offsets = sequence(lit(0), col("end") - col("start") - length)
    windows = (
        passages.where("doc_id = owner")
        .withColumn("offset", explode(offsets))
        .select(
            "doc_id",
            (col("start") + col("offset")).alias("start"),
            (col("start") + col("offset") + length).alias("end"),
            substring("passage", col("offset") + 1, length).alias("passage"),
        )
    )
    return passages.unionByName(with_min_doc_id(windows)).where("doc_id > owner")


def _merge_span_array(spans: Column) -> Column:
    @arrow_udf(_SPANS_TYPE)
    def merge_spans_udf(span_lists: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        merged = merge_spans(
            pc.list_parent_indices(span_lists).to_numpy(), starts, ends
        )
        offsets = np.searchsorted(
            merged["doc_id"].to_numpy(), np.arange(len(span_lists) + 1)
        )
        ranges = merged.select(["start", "end"]).to_struct_array().combine_chunks()
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ranges)

    return merge_spans_udf(spans)


def _slice_outside_spans(text: Column, spans: Column) -> Column:
    """Return the byte segments of `text` outside `spans`, as strings that may be invalid UTF-8."""

    def slice_segments(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], octet_length(text))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the bytes to a lambda variable so they are copied once rather than once per span.
    return transform(array(text.cast("binary")), slice_segments)[0]
