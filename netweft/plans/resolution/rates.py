"""Incident-to-device resolution rate metrics and the quality gate based on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)

from netweft.functions.numbers import percentage
from netweft.operators.checks import Check, ModelResolver
from netweft.plans.resolution.resolver import (
    MATCH_METHODS,
    best_candidate,
    find_candidate_matches,
    resolve_incidents,
    method_to_tier,
)
from netweft.plans.staging.models import Staged
from netweft.settings import DEFAULTS, Settings


def summarize_resolution(resolved: DataFrame) -> DataFrame:
    """Return a single-row summary of resolved and unresolved incident counts."""
    incident_count = count("*")
    resolved_count = count("device_id")
    return resolved.agg(
        incident_count.alias("incidents"),
        resolved_count.alias("resolved"),
        (incident_count - resolved_count).alias("unresolved"),
        percentage(resolved_count, incident_count, 2).alias("pct"),
    )


def evaluate_resolution_rate(resolved: DataFrame, minimum_rate: float) -> DataFrame:
    """Return the summary with the quality gate result. Empty input has a rate of 0."""
    return summarize_resolution(resolved).withColumns(
        {
            "actual_resolution_rate": _resolution_rate(),
            "minimum_resolution_rate": lit(float(minimum_rate)),
            "passed": _resolution_rate() >= minimum_rate,
        }
    )


@dataclass(frozen=True)
class ResolutionRateCheck(Check):
    """Check that the resolution rate meets `minimum`. On failure, returns the summary row."""

    name = "resolution_rate"
    column = "device_id"
    minimum: float

    def violations(self, df: DataFrame, models: ModelResolver) -> DataFrame:
        return evaluate_resolution_rate(df, self.minimum).where(~col("passed"))


def resolution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the incidents with and without a matching device."""
    staged = Staged.open(spark, source_dir)
    return summarize_resolution(resolve_incidents(staged.incidents, staged.devices))


def check_resolution_rate(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the resolution rate is high enough for downstream metrics to be reliable."""
    staged = Staged.open(spark, source_dir)
    resolved = resolve_incidents(staged.incidents, staged.devices)
    return evaluate_resolution_rate(resolved, settings.min_resolution_rate)


def match_method_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and percentage of incidents per match method, most frequent first."""
    staged = Staged.open(spark, source_dir)
    counts = (
        resolve_incidents(staged.incidents, staged.devices)
        .groupBy("match_method")
        .count()
    )
    # There is only one row per rule plus one for unresolved, so they fit in a single sorted array.
    entry = struct((-col("count")).alias("order"), "match_method", "count")
    ranked = counts.agg(
        array_sort(collect_list(entry)).alias("entries"),
        F.sum("count").alias("incidents"),
    ).select("incidents", posexplode("entries").alias("place", "entry"))
    return ranked.select(
        "entry.match_method",
        col("entry.count").alias("n"),
        percentage(col("entry.count"), col("incidents"), 2).alias("pct"),
        (col("place") + 1).alias("method_rank"),
    ).orderBy("method_rank")


def resolver_tier_ablation(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the resolution rate and quality gate result with each rule excluded in turn.

    The rules are evaluated once, and each variant selects its best match from the same candidates.
    """
    staged = Staged.open(spark, source_dir)
    best_by_variant = {"none": best_candidate()}
    best_by_variant.update(
        {
            method: best_candidate(col("tier") != method_to_tier(method))
            for method in MATCH_METHODS
        }
    )
    matches = (
        find_candidate_matches(staged.incidents, staged.devices)
        .groupBy("incident_number")
        .agg(
            *(
                best["device_id"].alias(excluded_method)
                for excluded_method, best in best_by_variant.items()
            )
        )
    )
    variant_aggs = [
        struct(
            lit(excluded_method).alias("left_out"),
            count("*").alias("incidents"),
            count(excluded_method).alias("resolved"),
            count_if(col(excluded_method) != col("none")).alias("reassigned"),
        )
        for excluded_method in best_by_variant
    ]
    return (
        staged.incidents.select("incident_number")
        .join(matches, "incident_number", "left")
        .agg(array(*variant_aggs).alias("variants"))
        .select(inline("variants"))
        .withColumn("resolution_rate", _resolution_rate())
        .withColumn("passes_gate", _resolution_rate() >= settings.min_resolution_rate)
    )


def _resolution_rate() -> Column:
    return coalesce(try_divide("resolved", "incidents"), lit(0.0))
