"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, and no iteration limit is needed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from netweft.operators.joins import join_lookup
from netweft.sources.scratch import materialize, scratch_location

_PRUNE_INTERVAL_HOPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) labels for the undirected graph given by `edges` (`a`, `b`).

    Each component is labelled with one of its nodes. Nodes with only self-loops are excluded.

    In each iteration, every node picks the lowest-hash node among itself and its neighbours as its
    parent, then merges into its grandparent. The graph contracts by a constant factor on average,
    so even long chains take a logarithmic number of iterations (based on Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    merge_history = []
    edges = materialize(_deduplicate_edges(edges))
    for seed in count():
        if edges.isEmpty():
            break
        merge_targets = materialize(_choose_merge_targets(edges, seed))
        merge_history.append(merge_targets)
        for endpoint in ("a", "b"):
            joined = edges.join(
                merge_targets.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_deduplicate_edges(edges))

    labels = edges.toDF("node", "component").limit(0)
    for merge_targets in reversed(merge_history):
        final_labels = labels.toDF("component", "_final")
        labels = join_lookup(merge_targets, final_labels, ["component"], "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def find_nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search from `origins` (`node`), treating nodes in a group as neighbours.

    `memberships` has columns `node` and `group`. Each reachable node gets its minimum `hops` to an
    origin and the lowest `origin` at that distance. The search alternates between nodes and groups,
    so large groups are never expanded into pairwise edges. Visited nodes are pruned from the
    memberships every few hops, to avoid rescanning the whole graph when following a long chain.
    """
    spark = origins.sparkSession
    memberships = materialize(memberships)
    next_frontier = origins.select("node", col("node").alias("origin"))
    scratch_dir = scratch_location(spark)
    reader = spark.read.schema(next_frontier.schema)
    min_origin = F.min("origin").alias("origin")
    previous_frontier = next_frontier.limit(0)
    for hops in count():
        next_frontier.write.parquet(f"{scratch_dir}/hops={hops}")
        frontier = reader.parquet(f"{scratch_dir}/hops={hops}")
        if frontier.isEmpty():
            return reader.parquet(scratch_dir).withColumn(
                "hops", col("hops").cast("int")
            )
        if hops and hops % _PRUNE_INTERVAL_HOPS == 0:
            visited = reader.parquet(scratch_dir).where(col("hops") < hops)
            memberships = materialize(memberships.join(visited, "node", "left_anti"))
        groups = memberships.join(frontier, "node").groupBy("group").agg(min_origin)
        # Each neighbour of the frontier is unvisited or in the current or previous frontier.
        next_frontier = (
            join_lookup(memberships, groups, ["group"])
            .groupBy("node")
            .agg(min_origin)
            .join(frontier.union(previous_frontier), "node", "left_anti")
        )
        previous_frontier = frontier


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("_offer")
    )
    parents = candidates.groupBy("node").agg(F.min("_offer")["node"].alias("_next"))
    grandparents = parents.toDF("_next", "component")
    return join_lookup(parents, grandparents, ["_next"], "left").select(
        "node", "component"
    )
