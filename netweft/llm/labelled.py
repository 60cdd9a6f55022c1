"""Sample a bounded set of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from netweft.llm.hashing import sample_rows
from netweft.llm.runtime import materialize_to_storage
from netweft.llm.words import select_texts
from netweft.operators.joins import MAX_BROADCAST_ROWS

MAX_TRAINING_ROWS = 20_000


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return up to `max_rows` rows (`doc_id`, `text`, `label`), sampled by a hash of their id.

    Labels other than 0 and 1 and labels with no matching document are ignored. Identical texts are
    deduplicated, keeping the highest label if their labels conflict.
    """
    if not 0 < max_rows <= MAX_BROADCAST_ROWS:
        raise ValueError(f"a training sample has from 1 to {MAX_BROADCAST_ROWS} rows")
    valid_labels = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .where(col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    return materialize_to_storage(
        select_texts(documents)
        .join(broadcast(sample_rows(valid_labels, "doc_id", max_rows)), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )


def collect_training_arrays(
    sample: DataFrame, features: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the `features` and labels from the output of `sample_labelled_documents`.

    Rows are returned in a deterministic pseudorandom order.
    """
    rows = sorted(sample.select(xxhash64("doc_id"), "label", *features).collect())
    matrix = np.array(rows, float).reshape(len(rows), len(features) + 2)
    return matrix[:, 2:], matrix[:, 1] == 1


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
