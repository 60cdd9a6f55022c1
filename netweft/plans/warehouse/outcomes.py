"""Check each model as soon as it is built, so that failures can block downstream models."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from netweft.operators.checks import Suite, run_checks
from netweft.plans.warehouse.models import MODELS, BuildRun
from netweft.session import submit
from netweft.sources.schemas import Columns, to_ddl

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's build status, row count and check results. Skipped models have only a status."""

    is_built: bool
    row_count: int | None = None
    checks: Sequence[Row] = ()

    @property
    def failed_checks(self) -> list[str]:
        return [result.check_name for result in self.checks if result.failures]


def build_and_check(
    run: BuildRun,
    names: Sequence[str],
    suite: Suite,
    blocking: Collection[str] | None = None,
    count_rows: bool = True,
) -> dict[str, ModelResult]:
    """Build and check the named models, given in topological order. Sources are only checked.

    A model is skipped if a parent was skipped or failed a check listed in `blocking`.
    By default every check is blocking. Independent models are built concurrently.
    If `count_rows` is false, models without checks are not scanned for a row count.
    """
    futures: dict[str, Future[ModelResult]] = {}

    def blocks_downstream(parent: ModelResult) -> bool:
        blockers = [
            name
            for name in parent.failed_checks
            if blocking is None or name in blocking
        ]
        return bool(blockers) or not parent.is_built

    def run_model(name: str) -> ModelResult:
        parents = MODELS[name].parents if name in MODELS else ()
        if any(blocks_downstream(futures[parent].result()) for parent in parents):
            log.warning("%s is skipped because of a failed check upstream", name)
            return ModelResult(is_built=False)
        if name not in suite:
            df = run.model(name)
            return ModelResult(True, df.count() if count_rows else None)
        check_results = run_checks({name: suite[name]}, run.model).collect()
        result = ModelResult(True, check_results[0].model_rows, check_results)
        if result.failed_checks:
            log.warning(
                "%s fails %d of %d checks",
                name,
                len(result.failed_checks),
                len(check_results),
            )
        return result

    with ThreadPoolExecutor(len(names)) as pool:
        for name in names:
            futures[name] = submit(pool, run.warehouse.spark, run_model, name)
    return {name: future.result() for name, future in futures.items()}


def create_report_df(
    spark: SparkSession, columns: Columns, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small report DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    records = lit(json.dumps([dict(zip(columns, row)) for row in rows], default=str))
    parsed = from_json(records, f"array<struct<{to_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
