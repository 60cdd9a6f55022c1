"""Resolve a ticket's configuration item (CI) to a device using five rules in priority order.

1. `exact`: the CI is a hostname.
2. `fqdn`: the CI is a fully qualified domain name.
3. `asset_tag`: the first asset tag in the CI is a device id.
4. `embedded`: the CI contains a hostname.
5. `description`: there is no CI, and the description contains a hostname.

Names are normalized and compared as literal strings. The highest-priority match is selected, with
ties broken by the lowest device id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    inline,
    lit,
    lower,
    struct,
    when,
)

from netweft.functions.text import extract_first_asset_tag, has_text
from netweft.operators.joins import join_lookup
from netweft.operators.substrings import extract_candidate_names
from netweft.plans.staging.models import Staged
from netweft.sources.tables import publish_view

MATCH_METHODS = ("exact", "fqdn", "asset_tag", "embedded", "description")
UNRESOLVED = "unresolved"


def method_to_tier(method: str) -> int:
    """Return the tier of a match method, where 1 is the highest priority."""
    return MATCH_METHODS.index(method) + 1


def tier_to_method(tier: Column) -> Column:
    """Return the match method for a tier, or `UNRESOLVED` if the tier is null."""
    method = element_at(lit(list(MATCH_METHODS)), tier)
    return when(tier.isNotNull(), method).otherwise(UNRESOLVED)


def find_candidate_matches(
    tickets: DataFrame,
    devices: DataFrame,
    key: str = "incident_number",
    within: Sequence[str] = (),
    every_namesake: bool = False,
) -> DataFrame:
    """Return candidate (`key`, `tier`, `device_id`) matches, which may include duplicates.

    Each rule derives lookup keys for one device field, so all five share a single equi-join. The
    `within` columns are additional join keys. When devices share a name, only the lowest device id
    can be the best match, so the others are dropped unless `every_namesake` is set.
    """
    passthrough_cols = [key, *within]
    substring_keys = _extract_candidate_hostnames(
        _extract_search_texts(tickets, passthrough_cols), devices
    )
    lookup_keys = _build_exact_match_keys(tickets, passthrough_cols).unionByName(
        substring_keys
    )
    return _join_device_index(lookup_keys, devices, within, every_namesake).select(
        key, "tier", "device_id"
    )


def best_candidate(condition: Column | None = None) -> Column:
    """Return an aggregate of the best (`tier`, `device_id`), optionally filtered by `condition`."""
    candidate = struct("tier", "device_id")
    return F.min(candidate if condition is None else when(condition, candidate))


def match_devices(incidents: DataFrame, devices: DataFrame) -> DataFrame:
    """Return `incident_number`, `device_id` and `match_method` for each matched incident."""
    matched = with_resolved_device(incidents, devices).where(
        col("device_id").isNotNull()
    )
    return matched.select("incident_number", "device_id", "match_method")


def with_resolved_device(
    tickets: DataFrame, devices: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add `device_id` and `match_method` to every ticket, including unresolved ones.

    Each distinct match input is resolved once. Substring search is the most expensive step, so it
    runs only on inputs that the first three rules do not match.
    """
    description = when(~has_text("cmdb_ci_clean"), col("short_description"))
    match_input = struct(
        *within, "cmdb_ci_clean", description.alias("short_description")
    )
    keyed_tickets = tickets.withColumn("_wording", match_input)
    passthrough_cols = ["_wording", *within]

    def find_best_matches(lookup_keys: DataFrame, how: str) -> DataFrame:
        best = best_candidate(col("device_id").isNotNull()).alias("_best")
        return (
            _join_device_index(lookup_keys, devices, within, how=how)
            .groupBy("_wording")
            .agg(best)
        )

    distinct_inputs = (
        keyed_tickets.select("_wording").distinct().select("_wording", "_wording.*")
    )
    exact_matches = find_best_matches(
        _build_exact_match_keys(distinct_inputs, passthrough_cols), "left"
    )
    unmatched = exact_matches.where(col("_best").isNull()).select(
        "_wording", "_wording.*"
    )
    substring_matches = find_best_matches(
        _extract_candidate_hostnames(
            _extract_search_texts(unmatched, passthrough_cols), devices
        ),
        "inner",
    )
    # Both sides grow with ticket volume, so use a sort-merge join instead of a broadcast.
    resolved = exact_matches.dropna().union(substring_matches).hint("merge")
    return join_lookup(keyed_tickets, resolved, ["_wording"], "left").select(
        *tickets.drop("device_id", "match_method").columns,
        "_best.device_id",
        tier_to_method(col("_best.tier")).alias("match_method"),
    )


def resolve_incidents(incidents: DataFrame, devices: DataFrame) -> DataFrame:
    """Build the resolution model, with one row per staged incident."""
    return with_resolved_device(incidents, devices).select(
        "incident_number",
        "opened_ts",
        "cmdb_ci_raw",
        "device_id",
        "match_method",
        col("device_id").isNotNull().alias("is_resolved"),
    )


def publish_resolution(staged: Staged) -> DataFrame:
    """Publish the resolution model as the view `ci_resolved`."""
    return publish_view(
        resolve_incidents(staged.incidents, staged.devices), "ci_resolved"
    )


def ci_resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each incident to a device, record the match method, and publish a view."""
    return publish_resolution(Staged.open(spark, source_dir))


def _build_exact_match_keys(
    tickets: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    def build_lookup_key(method: str, field: str, value: Column) -> Column:
        tier = lit(method_to_tier(method))
        return struct(
            tier.alias("tier"), lit(field).alias("field"), value.alias("value")
        )

    ci = col("cmdb_ci_clean")
    lookup_keys = array(
        build_lookup_key("exact", "hostname", ci),
        build_lookup_key("fqdn", "fqdn", ci),
        build_lookup_key("asset_tag", "asset_tag", extract_first_asset_tag(ci)),
    )
    return tickets.select(*passthrough_cols, inline(lookup_keys))


def _extract_search_texts(tickets: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    has_ci = has_text("cmdb_ci_clean")
    text = when(has_ci, col("cmdb_ci_clean")).otherwise(lower("short_description"))
    tier = when(has_ci, method_to_tier("embedded")).otherwise(
        method_to_tier("description")
    )
    return tickets.select(*passthrough_cols, tier.alias("tier"), text.alias("text"))


def _extract_candidate_hostnames(
    search_texts: DataFrame, devices: DataFrame
) -> DataFrame:
    hostnames = devices.select(col("hostname").alias("value"))
    return extract_candidate_names(search_texts, "text", hostnames, "value").withColumn(
        "field", lit("hostname")
    )


def _join_device_index(
    lookup_keys: DataFrame,
    devices: DataFrame,
    within: Sequence[str],
    every_namesake: bool = False,
    how: str = "inner",
) -> DataFrame:
    join_cols = [*within, "field", "value"]
    index = devices.withColumn("asset_tag", col("device_id")).unpivot(
        [*within, "device_id"], ["hostname", "fqdn", "asset_tag"], "field", "value"
    )
    if not every_namesake:
        index = index.groupBy(*join_cols).agg(F.min("device_id").alias("device_id"))
    # A broadcast would collect the whole inventory again for every lookup of every refresh.
    return join_lookup(lookup_keys, index.hint("merge"), join_cols, how)
