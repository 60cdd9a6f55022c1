"""Quarantine invalid rows from the nine sources and build the warehouse from the clean copies."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from netweft.operators.checks import Check, Relationship, RowCheck
from netweft.operators.joins import join_lookup, union_by_name
from netweft.plans.quality.suites import STAGING_CHECKS
from netweft.plans.staging.models import STAGING_MODELS, Staged
from netweft.plans.warehouse.builds import gated_build
from netweft.plans.warehouse.outcomes import create_report_df
from netweft.session import session_options, submit
from netweft.settings import DEFAULTS, Settings
from netweft.sources.raw import RawSources, source_table_spec
from netweft.sources.schemas import TELEMETRY_FEEDS
from netweft.sources.scratch import materialize, scratch_scope
from netweft.sources.tables import TableSpec, Warehouse

CLEAN_SOURCES = "clean_sources"
QUARANTINE = "quarantine"
# Order matters: each model is validated against the clean copy of the previous one.
_INVENTORY_MODELS = ("stage_site", "stage_device", "stage_interface")
_TELEMETRY_MODELS = tuple(
    model for model, (source, _) in STAGING_MODELS.items() if source in TELEMETRY_FEEDS
)
# With one open writer per rejection reason, tasks do not need to buffer and sort rows by reason.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# (key column, order column) per model: keep the valid row with the lowest order value per key.
_DEDUPLICATION_RULES = {
    "stage_syslog_event": ("event_id", "_row"),
    "stage_device": ("hostname", "device_id"),
}


def source_quarantine_build(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine source rows that fail a check, then run a gated build on the remaining rows.

    The warehouse's `clean_sources` folder can then be the source directory for any other job, and
    `quarantine` holds the full rejected rows with a `reason`. Devices with no region or a
    duplicate hostname are also quarantined, so only the resolution gate can still fail.
    """
    raw = RawSources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw.verify(*(source for source, _ in STAGING_MODELS.values()))

    def split_sequentially(*models: str) -> list[DataFrame]:
        return [
            split_source(raw, warehouse, model).select(lit(model).alias("model"))
            for model in models
        ]

    def split_concurrently(*chains: Sequence[str]) -> list[DataFrame]:
        with scratch_scope(spark), ThreadPoolExecutor(len(chains)) as pool:
            futures = [
                submit(pool, spark, split_sequentially, *chain) for chain in chains
            ]
        return [df for future in futures for df in future.result()]

    other_chains = (
        [model]
        for model in STAGING_MODELS
        if model not in _INVENTORY_MODELS + _TELEMETRY_MODELS
    )
    with session_options(spark, _CONCURRENT_WRITER_CONF):
        quarantined_dfs = split_concurrently(_INVENTORY_MODELS, *other_chains)
    # Skip concurrent writers for telemetry: it is sorted by time anyway, and they would keep
    # one file open per day.
    quarantined_dfs += split_concurrently(*([model] for model in _TELEMETRY_MODELS))
    counts_by_model = dict(
        union_by_name(quarantined_dfs).groupBy("model").count().collect()
    )
    counts = [(model, counts_by_model.get(model, 0)) for model in STAGING_MODELS]
    report = gated_build(
        spark,
        str(warehouse.folder / CLEAN_SOURCES),
        warehouse_dir=str(warehouse.folder),
        as_of=as_of,
        full_refresh=True,
        settings=settings,
    )
    quarantine_report = create_report_df(
        spark, {"model": "string", "quarantined_rows": "bigint"}, counts
    )
    return report.join(quarantine_report, "model", "left")


def split_source(raw: RawSources, warehouse: Warehouse, model: str) -> DataFrame:
    """Split a model's source into clean and quarantine tables and return the quarantined rows."""
    source, stage = STAGING_MODELS[model]
    clean, quarantine = (
        Warehouse(raw.spark, str(warehouse.folder / name))
        for name in (CLEAN_SOURCES, QUARANTINE)
    )
    parents = Staged.open(raw.spark, str(clean.folder))
    audit_columns = {
        "_raw": struct(*raw[source].columns),
        "reason": lit(None).cast("string"),
    }
    df = staged = stage(raw[source].withColumns(audit_columns))
    for check in STAGING_CHECKS[model]:
        if (
            check.name != "unique"
            or check.column not in _DEDUPLICATION_RULES.get(model, ())[:1]
        ):
            df = _apply_check(df, check, staged, parents)
    if model == "stage_device":
        df = df.join(parents.sites.select("site_code", "region"), "site_code", "left")
        df = _set_rejection_reason(df, col("region").isNull(), "not_null site_region")
    df = (
        _flag_duplicates(df, *_DEDUPLICATION_RULES[model])
        if model in _DEDUPLICATION_RULES
        else df
    )

    checked = df.select("_raw.*", "reason")
    quarantine_table = quarantine.table(TableSpec(source))
    clean.table(source_table_spec(source)).replace_setting_aside(
        checked, quarantine_table
    )
    return quarantine_table.read()


def _apply_check(
    df: DataFrame, check: Check, staged: DataFrame, parents: Staged
) -> DataFrame:
    reason = f"{check.name} {check.column}"
    if isinstance(check, RowCheck):
        return _set_rejection_reason(df, check.fails(), reason)
    values = staged.select(check.column)
    values = values.distinct() if isinstance(check, Relationship) else values
    invalid_values = check.violations(values, parents.model).select(check.column)
    violation_flags = invalid_values.withColumn("_offends", lit(True))
    flagged = join_lookup(df, violation_flags, [check.column], "left")
    return _set_rejection_reason(flagged, col("_offends"), reason).drop("_offends")


def _flag_duplicates(df: DataFrame, key_column: str, order_column: str) -> DataFrame:
    # Once materialized, the row ID distinguishes even exact duplicates.
    with_row_id = df.withColumn("_row", monotonically_increasing_id())
    df = materialize(with_row_id.select(key_column, order_column, "_raw", "reason"))
    valid = df.where(col("reason").isNull())
    key_stats = valid.groupBy(key_column).agg(
        F.min(order_column).alias("_kept"), count("*").alias("_rivals")
    )
    # Look up only duplicate keys. Materializing them lets Spark see that the lookup is small
    # before shuffling any rows.
    duplicate_keys = materialize(key_stats.where(col("_rivals") > 1).drop("_rivals"))
    joined = join_lookup(df, duplicate_keys, [key_column], "left")
    return _set_rejection_reason(
        joined, col(order_column) != col("_kept"), f"unique {key_column}"
    )


def _set_rejection_reason(df: DataFrame, is_invalid: Column, reason: str) -> DataFrame:
    """Set the rejection reason on invalid rows that do not already have one."""
    return df.withColumn("reason", coalesce("reason", when(is_invalid, reason)))
