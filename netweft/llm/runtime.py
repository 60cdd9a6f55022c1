"""Runtime support for corpus operators: shipping code and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable
from functools import wraps
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from netweft.session import session_options
from netweft.sources.files import SharedPath
from netweft.sources.scratch import (
    ScratchFolder,
    materialize,
    get_process_folder,
    scratch_location,
    scratch_scope,
)

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so Python workers can import it without installing it.

    A library loaded from an archive is skipped, since `--py-files` has already shipped it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        archive = (
            get_process_folder(spark) / f"{_PACKAGE_DIR.name}-{sc.applicationId}.zip"
        )
        if _PACKAGE_DIR.is_dir() and not archive.exists():
            archive.create_bytes(_zip_library())
            sc.addPyFile(archive.uri())


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files.

    Downstream steps read the stored copy, so losing an executor recomputes only the current step.
    """
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def run_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` to `df` in order, materializing each result as the input to the next step.

    Once a result is written, the step's scratch files and the previous result are deleted. Shared
    storage therefore holds at most two copies of the corpus, regardless of the number of steps.
    """
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = ScratchFolder(SharedPath(spark, scratch_location(spark)))
        with scratch_scope(spark), session_options(spark, _SHUFFLE_CLEANUP_CONF):
            result = step(df)
            result.write.parquet(str(folder))
        if previous_folder is not None:
            previous_folder.remove()
        df = spark.read.schema(result.schema).parquet(str(folder))
        previous_folder = folder
    return df


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its scratch files."""

    @wraps(operator)
    def wrapper(documents: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        return run_materialized_steps(
            documents, [lambda df: operator(df, *args, **kwargs)]
        )

    return wrapper


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
