"""Jobs that list the rows and values violating data quality checks, one per check type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from netweft.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    ModelResolver,
    NotNull,
    Relationship,
    Suite,
    Unique,
    UniqueCombination,
)
from netweft.operators.joins import union_by_name
from netweft.plans.quality.suites import GRAIN_CHECKS, STAGING_CHECKS
from netweft.plans.staging.models import Staged
from netweft.sources.raw import RawSources

_TIMESTAMP_COLUMNS = {
    "stage_interface_metric": "metric_ts",
    "stage_syslog_event": "event_ts",
}

# Foreign keys that the models join on, as (source, timestamp column, relationship).
_JOIN_RELATIONSHIPS = (
    ("interface_polls", "metric_ts", Relationship("interface_id", "interfaces")),
    ("device_health", "metric_ts", Relationship("device_id", "devices")),
    ("syslog_events", "event_ts", Relationship("device_id", "devices")),
    (
        "incidents",
        "opened_ts",
        Relationship("linked_change_number", "change_requests", "change_number"),
    ),
    (
        "issues",
        "created_ts",
        Relationship("linked_incident_number", "incidents", "incident_number"),
    ),
)


def list_violations(
    suite: Suite,
    models: ModelResolver,
    check_type: type[Check],
    get_columns: Callable[[str, Check], list[Column]],
) -> DataFrame:
    """Union the violations of a suite's `check_type` checks, with details from `get_columns`."""
    violations_per_check = (
        check.violations(models(model), models).select(
            lit(model).alias("model"),
            lit(check.column).alias("column_name"),
            *get_columns(model, check),
        )
        for model, checks in suite.items()
        for check in checks
        if isinstance(check, check_type)
    )
    return union_by_name(violations_per_check)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate values in staging primary keys and device hostnames."""
    staged = Staged.open(spark, source_dir)

    def resolve_model(name: str) -> DataFrame:
        # The dimension has the same hostnames as the staging model, so skip building it.
        return staged.devices if name == "dim_device" else staged.model(name)

    suite = {**STAGING_CHECKS, "dim_device": [Unique("hostname")]}
    return list_violations(suite, resolve_model, Unique, _value_and_count)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the staged rows with a null in a required column."""
    staged = Staged.open(spark, source_dir)
    return list_violations(
        STAGING_CHECKS,
        staged.model,
        NotNull,
        lambda model, check: [_row_key(staged, model)],
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the statuses, severities and outcomes that are not among the accepted values."""
    staged = Staged.open(spark, source_dir)
    return list_violations(
        STAGING_CHECKS, staged.model, AcceptedValues, _value_and_count
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the devices and interfaces that reference a missing site or device."""
    staged = Staged.open(spark, source_dir)

    def get_columns(model: str, check: Check) -> list[Column]:
        return [_row_key(staged, model), col(check.column).alias("bad_value")]

    return list_violations(STAGING_CHECKS, staged.model, Relationship, get_columns)


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the polls and syslog events whose utilization or severity is out of range."""
    staged = Staged.open(spark, source_dir)

    def get_columns(model: str, check: Check) -> list[Column]:
        return [
            _row_key(staged, model),
            col(_TIMESTAMP_COLUMNS[model]).alias("row_ts"),
            col(check.column).cast("double").alias("bad_value"),
        ]

    return list_violations(STAGING_CHECKS, staged.model, AcceptedRange, get_columns)


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the timestamps at which an interface or device has more than one reading."""

    def get_columns(model: str, check: UniqueCombination) -> list[Column]:
        entity_col, ts_col = check.columns
        return [col(entity_col).alias("entity_id"), col(ts_col), col("n")]

    models = Staged.open(spark, source_dir).model
    return list_violations(GRAIN_CHECKS, models, UniqueCombination, get_columns).drop(
        "column_name"
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphaned foreign keys whose rows joins would drop, with row counts and time ranges.

    Rows are aggregated by key first, so only distinct keys are looked up in the parent table.
    """
    raw = RawSources(spark, source_dir)
    orphans_per_source = []
    for source, ts_col, relationship in _JOIN_RELATIONSHIPS:
        aggs = (
            count("*").alias("n"),
            F.min(ts_col).alias("first_ts"),
            F.max(ts_col).alias("last_ts"),
        )
        orphans = relationship.violations(
            raw[source].groupBy(relationship.column).agg(*aggs), raw.table
        )
        orphans_per_source.append(
            orphans.select(
                lit(source).alias("source_name"),
                lit(relationship.column).alias("column_name"),
                col(relationship.column).alias("missing_value"),
                "n",
                "first_ts",
                "last_ts",
            )
        )
    return union_by_name(orphans_per_source)


def _row_key(staged: Staged, model: str) -> Column:
    return col(staged.model(model).columns[0]).cast("string").alias("row_key")


def _value_and_count(model: str, check: Check) -> list[Column]:
    return [col(check.column).cast("string").alias("bad_value"), col("n")]
