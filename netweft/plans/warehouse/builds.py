"""Entry points that build models, run data quality checks and report the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netweft.operators.checks import CHECK_RESULT_SCHEMA, Suite, run_checks
from netweft.plans.quality.suites import MART_CHECKS, SOURCE_CHECKS, STAGING_CHECKS
from netweft.plans.resolution.rates import ResolutionRateCheck
from netweft.plans.staging.models import STAGING_MODELS, Staged
from netweft.plans.warehouse.models import (
    MODELS,
    BuildRun,
    publish_models,
    with_ancestors,
)
from netweft.plans.warehouse.outcomes import create_report_df, build_and_check
from netweft.settings import DEFAULTS, Settings
from netweft.sources.raw import RawSources
from netweft.sources.tables import TableSpec, Warehouse

CHECK_RESULTS = TableSpec("check_results", keys=("model", "column_name", "check_name"))

_BUILD_REPORT_SCHEMA = {
    "model": "string",
    "materialization": "string",
    "status": "string",
    "row_count": "bigint",
}
_GATED_REPORT_SCHEMA = {
    "model": "string",
    "status": "string",
    "row_count": "bigint",
    "failed_checks": "bigint",
}


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the checks declared on the raw inventory and ticket tables."""
    return run_checks(SOURCE_CHECKS, RawSources(spark, source_dir).table)


def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the nine staging views and run all of their checks."""
    return BuildRun(Staged.open(spark, source_dir), Warehouse(spark)).check(
        STAGING_CHECKS
    )


def mart_quality_report(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the mart models regardless of upstream data quality, and run all of their checks."""
    run = BuildRun(
        Staged.open(spark, source_dir), Warehouse(spark, warehouse_dir), settings
    )
    return run.check(MART_CHECKS).drop("model_rows")


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    select: Sequence[str] | None = None,
    as_of: datetime | None = None,
    full_refresh: bool = False,
    skip_checks: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build every model, or those in `select` with their ancestors, and store the check results.

    Only the resolution rate check is blocking: if too few incidents resolve to a device, the
    correlation would be misleading and is skipped.

    Args:
        warehouse_dir: Directory where the tables are stored.
        select: Names of the models to build.
        as_of: Reference time for the time spine and device history. Defaults to the latest poll.
        full_refresh: Rebuild the incremental tables instead of merging into them.
        skip_checks: Run only the resolution rate check, and skip row counts for other models.
            Checks and counts scan full tables, which may be too expensive for frequent refreshes.
        settings: Model settings, such as the lookback, severities and minimum resolution rate.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = BuildRun(
        Staged.open(spark, source_dir), warehouse, settings, as_of, full_refresh
    )
    names = with_ancestors(select or MODELS)
    if skip_checks:
        sources = []
        suite = {"ci_resolved": [ResolutionRateCheck(settings.min_resolution_rate)]}
    else:
        inputs = (STAGING_MODELS[name][0] for name in names if name in STAGING_MODELS)
        sources = [name for name in inputs if name in SOURCE_CHECKS]
        suite = _all_checks(settings)

    model_results = build_and_check(
        run,
        [*sources, *names],
        suite,
        blocking={ResolutionRateCheck.name},
        count_rows=not skip_checks,
    )
    check_results = [
        check for result in model_results.values() for check in result.checks
    ]
    warehouse.table(CHECK_RESULTS).merge(
        create_report_df(spark, CHECK_RESULT_SCHEMA, check_results)
    )

    report = []
    for name in names:
        status = "built" if model_results[name].is_built else "skipped"
        report.append(
            (name, MODELS[name].materialization, status, model_results[name].row_count)
        )
    return create_report_df(spark, _BUILD_REPORT_SCHEMA, report)


def gated_build(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    select: Sequence[str] | None = None,
    as_of: datetime | None = None,
    full_refresh: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and check each model, skipping everything downstream of a failed check.

    Independent models are still built, and the tables of skipped models are left unchanged. By
    default this covers every model that has checks, which excludes the device history.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = BuildRun(
        Staged.open(spark, source_dir), warehouse, settings, as_of, full_refresh
    )
    names = with_ancestors(select or [*STAGING_CHECKS, *MART_CHECKS])

    report = []
    for name, result in build_and_check(run, names, _all_checks(settings)).items():
        if result.is_built:
            failed_count = len(result.failed_checks)
            report.append(
                (
                    name,
                    "failed" if failed_count else "passed",
                    result.row_count,
                    failed_count,
                )
            )
        else:
            report.append((name, "skipped", None, None))
    return create_report_df(spark, _GATED_REPORT_SCHEMA, report)


def check_stored_models(
    staged: Staged, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run every declared check on the sources and the existing warehouse without rebuilding it."""
    models = {
        name: warehouse.spark.table(name) for name in publish_models(staged, warehouse)
    }
    models.update({name: staged.raw[name] for name in SOURCE_CHECKS})
    suite = {
        name: checks for name, checks in _all_checks(settings).items() if name in models
    }
    return run_checks(suite, models.__getitem__)


def _all_checks(settings: Settings) -> Suite:
    resolution_checks = (
        *MART_CHECKS["ci_resolved"],
        ResolutionRateCheck(settings.min_resolution_rate),
    )
    return {
        **SOURCE_CHECKS,
        **STAGING_CHECKS,
        **MART_CHECKS,
        "ci_resolved": resolution_checks,
    }
