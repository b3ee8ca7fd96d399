"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration writes its result to shared scratch space, which truncates lineage and limits
recomputation after an executor failure to part of one iteration. A node's neighbours are only
aggregated, never collected, so high-degree nodes need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.operators.columns import union_all
from newsgauge.operators.joins import skew_join, null_safe_anti_join, would_broadcast
from newsgauge.sources.scratch import (
    iterate_with_cleanup,
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# A node's outgoing edges are split into shards of about this size to distribute them across tasks.
LINKS_PER_SHARD = 50_000


def build_star_edges(df: DataFrame, group_cols: Sequence[str], node: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with equal, non-null ``group_cols``.

    Each node is linked only to the smallest in its group, so n nodes need O(n) edges, not O(n^2).
    """
    # Put a hash first so sorts compare numbers rather than long strings with a common prefix.
    keys = ["shared_hash", *group_cols]
    members = df.dropna(subset=list(group_cols)).selectExpr(
        f"xxhash64({', '.join(group_cols)}) AS shared_hash", *group_cols, f"{node} AS a"
    )
    hubs = (
        members.groupBy(*keys)
        .agg(F.min("a").alias("b"), F.max("a").alias("largest"))
        .filter("b < largest")
        .drop("largest")
    )
    return skew_join(members, hubs, keys).filter("a != b").select("a", "b")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select a ``leader`` for each node ``a``: the lowest-ranked of itself and its neighbours."""

    def build_sort_key(node: str) -> str:
        # Step 0 orders by node id, which contracts each ``build_star_edges`` star into its hub.
        rank = f"xxhash64({step}, {node})" if step else "0"
        return f"struct({rank} AS rank, {node} AS node)"

    min_sort_key = f"least({build_sort_key('a')}, min({build_sort_key('b')}))"
    return edges.groupBy("a").agg(F.expr(f"{min_sort_key}.node AS leader"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of undirected edges ``(a, b)`` with the smallest node in its component.

    Returns ``(node, component)``. Each step contracts the graph by merging nodes into their
    leaders, until no edges remain. The node order is randomized between steps, so even a long
    path takes a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database
    Connected Component Analysis", 2020).
    """
    edges, n_edges = materialize_counted(_symmetrize_edges(input_edges))
    contractions = []
    while n_edges or not contractions:
        leaders = materialize(_select_leaders(edges, step=len(contractions)))
        contractions.append(leaders)
        # Replace one endpoint with its leader and reverse the edge; two passes cover both ends.
        relabelled = edges
        for _ in range(2):
            with_leader = skew_join(relabelled, leaders, ["a"], skewed_like=edges)
            relabelled = with_leader.selectExpr("b AS a", "leader AS b")
        edges, n_edges = materialize_counted(relabelled.filter("a != b").distinct())

    roots = contractions.pop()
    for contraction in reversed(contractions):
        leader_roots = roots.selectExpr("a AS leader", "leader AS root")
        with_root = skew_join(contraction, leader_roots, ["leader"], "left")
        roots = with_root.selectExpr("a", "coalesce(root, leader) AS leader")
    roots = materialize(roots)
    component_ids = roots.groupBy("leader").agg(F.min("a").alias("component"))
    return skew_join(roots, component_ids, ["leader"]).selectExpr(
        "a AS node", "component"
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find each reachable node's nearest origin ``node`` by multi-source breadth-first search.

    Returns ``(node, hops, origin)``, breaking ties by the smallest origin. ``edges`` must be
    materialized and contain each edge ``(a, b)`` in both directions.
    """
    frontier, size = materialize_counted(
        origins.selectExpr("node", "node AS origin").distinct()
    )
    levels = [frontier]
    while size:
        neighbours = (
            skew_join(edges, frontier.withColumnRenamed("node", "a"), ["a"])
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("origin").alias("origin"))
        )
        # Edges are symmetric, so any visited neighbour must be in the last two levels.
        unvisited = null_safe_anti_join(neighbours, union_all(levels[-2:]), ["node"])
        frontier, size = materialize_counted(unvisited)
        levels.append(frontier)
    return union_all(
        level.selectExpr("node", f"{hops} AS hops", "origin")
        for hops, level in enumerate(levels)
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over distinct directed edges ``(a, b, weight)``. Scores sum to 1.

    Returns ``(node, score, weight_in, weight_out)``. Each node distributes its score across its
    outgoing edges in proportion to their weights. Dangling nodes distribute to all nodes equally.
    """
    edges = materialize(edges)
    unpivot_endpoints = (
        "stack(2, a, 0L, weight, b, weight, 0L) AS (node, incoming, outgoing)"
    )
    nodes, n_nodes = materialize_counted(
        edges.selectExpr(unpivot_endpoints)
        .groupBy("node")
        .agg(
            F.expr("sum(incoming) AS weight_in"),
            F.expr("sum(outgoing) AS weight_out"),
            F.expr(f"int(1 + count_if(outgoing > 0) div {LINKS_PER_SHARD}) AS shards"),
        )
    )
    scores = nodes.selectExpr("node", "shards", f"{1 / max(n_nodes, 1)}D AS score")
    if n_nodes:
        scores = _propagate_scores(edges, nodes, scores, n_nodes, iterations, damping)
    return scores.join(nodes, "node").select("node", "score", "weight_in", "weight_out")


def _propagate_scores(
    edges: DataFrame,
    nodes: DataFrame,
    scores: DataFrame,
    n_nodes: int,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Run the PageRank iterations. Edges are partitioned once; only scores are reshuffled."""
    transitions = skew_join(
        edges.withColumnRenamed("a", "node"), nodes, ["node"]
    ).selectExpr(
        "node", "pmod(hash(b), shards) AS shard", "b", "weight / weight_out AS share"
    )
    transitions = (
        transitions
        if would_broadcast(nodes)
        else transitions.repartition("node", "shard")
    ).persist()

    def update_scores(scores: DataFrame) -> DataFrame:
        replicated_scores = scores.selectExpr(
            "*", "explode(sequence(0, shards - 1)) AS shard"
        )
        contributions = transitions.join(replicated_scores, ["node", "shard"])
        incoming_scores, metrics = materialize_with_metrics(
            scores.selectExpr("node", "shards", "0D AS amount")
            .union(contributions.selectExpr("b", "0", "score * share"))
            .groupBy("node")
            .agg(F.expr("max(shards) AS shards"), F.expr("sum(amount) AS amount")),
            passed_on=F.sum("amount"),
        )
        # Redistribute the remaining mass (teleportation and dangling nodes) uniformly.
        base_score = (1 - damping * metrics["passed_on"]) / n_nodes
        score = f"{base_score}D + {damping}D * amount AS score"
        return incoming_scores.selectExpr("node", "shards", score)

    try:
        return iterate_with_cleanup(update_scores, scores, iterations)
    finally:
        transitions.unpersist()
