"""Scratch files in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet. This protects them from executor loss, truncates their
lineage, and lets Spark plan the next step from their actual size instead of an estimate.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from netweft.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ScratchFolder(SharedPath):
    """A uniquely named directory owned by this run. No other path type supports deletion."""

    def __init__(self, parent: SharedPath) -> None:
        super().__init__(parent.spark, f"{parent}/netweft-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


_scoped_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_process_folders: dict[str, ScratchFolder] = {}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_location(spark: SparkSession) -> str:
    """Return a unique path, cleaned up by the enclosing `scratch_scope` or else at process exit."""
    return f"{_scoped_folder.get() or get_process_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch files created inside the block when it exits."""
    folder = ScratchFolder(SharedPath(spark, get_checkpoint_root(spark)))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Write `df` to scratch storage and read it back, using the `spark` session if given.

    `split_by` partitions the output so that filters on it use partition pruning. It must be a
    low-cardinality column.
    """
    spark = spark or df.sparkSession
    location = scratch_location(spark)
    df.write.parquet(location, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(location)


def get_process_folder(spark: SparkSession) -> ScratchFolder:
    """Return the directory for scratch files that must last until the process exits."""
    root = get_checkpoint_root(spark)
    if root not in _process_folders:
        _process_folders[root] = ScratchFolder(SharedPath(spark, root))
    return _process_folders[root]


@atexit.register
def _remove_process_folders() -> None:
    for folder in _process_folders.values():
        # If the JVM has already shut down, cleanup is left to the cluster's retention policy.
        with suppress(Py4JError, OSError):
            folder.remove()
