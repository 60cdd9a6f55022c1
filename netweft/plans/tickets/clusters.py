"""Cluster linked incidents, changes and issues into problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
)

from netweft.operators.graphs import connected_components
from netweft.operators.joins import join_lookup, union_by_name
from netweft.plans.staging.models import Staged
from netweft.sources.scratch import materialize


def ticket_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group linked tickets into connected components, each identified by its minimum node ID."""
    staged = Staged.open(spark, source_dir)
    node_dfs = (
        _build_ticket_nodes(staged.changes, "change", "change_number"),
        _build_ticket_nodes(
            staged.incidents,
            "incident",
            "incident_number",
            change="linked_change_number",
        ),
        _build_ticket_nodes(
            staged.issues,
            "issue",
            "issue_key",
            incident="linked_incident_number",
            issue="epic_key",
        ),
    )
    tickets = union_by_name(node_dfs)
    # Drop dangling references so that tickets linked to the same missing ticket are not clustered.
    edges = tickets.select(col("node").alias("a"), explode("targets").alias("b")).join(
        tickets.select(col("node").alias("b")), "b", "left_semi"
    )
    members = materialize(
        tickets.drop("targets")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if(col("ticket_type") == "incident").alias("cluster_incidents"),
    )
    return join_lookup(members, clusters, ["component"]).drop("component", "node")


def _node_id(ticket_type: str, key_col: str) -> Column:
    return concat(lit(f"{ticket_type}:"), key_col)


def _build_ticket_nodes(
    df: DataFrame, ticket_type: str, key_col: str, **link_cols: str
) -> DataFrame:
    """Build graph nodes for one ticket type. `link_cols` maps target types to foreign key columns."""
    targets = array(
        *(_node_id(target_type, column) for target_type, column in link_cols.items())
    )
    return df.select(
        lit(ticket_type).alias("ticket_type"),
        col(key_col).alias("ticket_key"),
        _node_id(ticket_type, key_col).alias("node"),
        targets.cast("array<string>").alias("targets"),
    )
