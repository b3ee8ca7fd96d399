"""Modularity-based community detection on weighted graphs, using joins and aggregations.

Communities that are each other's best match are merged, following the greedy method of Clauset,
Newman and Moore (2004) with many merges per step. Individual nodes then move to better communities.
Each step applies only changes that are guaranteed to increase modularity when combined, so the
algorithm terminates. Edges are never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.operators.joins import lookup_join
from newsgauge.sources.scratch import materialize, materialize_with_metrics

# A node moves only if the modularity gain exceeds this threshold.
MIN_MOVE_GAIN = 0.0002
# An additional community joins a merging pair only if it retains more than this fraction of its
# gain after accounting for higher-priority candidates.
MOVE_WEIGHT_FRACTION = 0.6

# Cumulative weight of the higher-priority candidates for the same target community.
_PRECEDING_WEIGHT = """coalesce(sum(weight) OVER (
    PARTITION BY target ORDER BY priority DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 0)"""


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``(node, weight, community)`` for each node of undirected edges ``(a, b, weight)``.

    A community is identified by its smallest node. At convergence, no merge increases modularity,
    and no node gains more than ``MIN_MOVE_GAIN`` by moving to another community or a new singleton.
    """
    symmetric_edges, metrics = materialize_with_metrics(
        edges.filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("tie")),
        weight=F.sum("tie"),
    )
    optimizer = _Search(symmetric_edges, metrics["weight"] or 1)
    while optimizer.merge_groups() or optimizer.move_nodes():
        pass
    ids = materialize(
        optimizer.nodes.groupBy("label").agg(F.min("node").alias("community"))
    )
    return lookup_join(optimizer.nodes, ids, "label").select(
        "node", "weight", "community"
    )


class _Search:
    """Improve modularity by merging communities and moving individual nodes.

    ``nodes`` holds each node's weighted degree and community ``label``. Gains are in units of edge
    weight: the observed weight between two sets of nodes minus that expected from their degrees.
    """

    def __init__(self, edges: DataFrame, total: int):
        self._edges = edges
        self._total = float(total)
        self._n_steps = 0
        degrees = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("tie").alias("weight")
        )
        self.nodes = materialize(degrees.withColumn("label", F.xxhash64("node")))

    def _labelled_edges(self) -> DataFrame:
        src_labelled = lookup_join(
            self._edges, self.nodes.selectExpr("node AS a", "label"), "a"
        )
        return lookup_join(
            src_labelled, self.nodes.selectExpr("node AS b", "label AS target"), "b"
        )

    def _with_group_weights(self, edges: DataFrame) -> DataFrame:
        weights = materialize(
            self.nodes.groupBy("label").agg(F.sum("weight").alias("weight"))
        )
        for key in ("label", "target"):
            edges = lookup_join(edges, weights.toDF(key, f"{key}_weight"), key, "left")
        return edges

    def _relabel(self, updates: DataFrame, key: str) -> None:
        joined = self.nodes.join(updates.select(key, "target"), key, "left")
        label = "coalesce(target, label) AS label"
        self.nodes = materialize(joined.selectExpr("node", "weight", label))
        self._n_steps += 1

    def merge_groups(self) -> bool:
        """Merge communities that are mutual best matches, and return whether any were found.

        Other communities may also join if their best match is the higher-weight one of the pair.
        """
        gain = f"tie - double(label_weight) * target_weight / {self._total}D"
        edges_by_pair = (
            self._labelled_edges().filter("label != target").groupBy("label", "target")
        )
        priority = "struct(gain, label ^ target AS lot, target, target_weight)"
        candidates, metrics = materialize_with_metrics(
            self._with_group_weights(edges_by_pair.agg(F.sum("tie").alias("tie")))
            .withColumn("gain", F.expr(gain))
            .filter("gain > 0")
            .groupBy("label", F.col("label_weight").alias("weight"))
            .agg(F.expr(f"max({priority}) AS priority"))
            .select("*", "priority.*"),
            n_wishes=F.count("*"),
        )
        if metrics["n_wishes"]:
            targets = candidates.filter(
                "array(weight, label) > array(target_weight, target)"
            )
            self._relabel(
                candidates.join(
                    targets.selectExpr("label AS target", "target AS favourite"),
                    "target",
                )
                .selectExpr(
                    "*",
                    "bool_or(label = favourite) OVER (PARTITION BY target) AS mutual",
                )
                .withColumn(
                    "crowding", F.expr(f"{_PRECEDING_WEIGHT} / {self._total}D * weight")
                )
                .filter(f"mutual AND crowding < {1 - MOVE_WEIGHT_FRACTION}D * gain"),
                "label",
            )
        return bool(metrics["n_wishes"])

    def move_nodes(self) -> bool:
        """Move nodes to their highest-gain communities, and return whether any moves were found.

        Within a step, a community can lose one node or receive nodes, but not both.
        """
        singleton_label = f"xxhash64(node, {self._n_steps})"
        edges = self._labelled_edges().select("a", "label", "target", "tie")
        edges = edges.union(
            self.nodes.selectExpr("node", "label", singleton_label, "0")
        )
        moves = edges.groupBy(F.col("a").alias("node"), "target").agg(
            F.sum("tie").alias("tie")
        )
        weighted_moves = self._with_group_weights(
            lookup_join(moves, self.nodes, "node")
        )
        score = f"tie - weight / {self._total}D * (nvl(target_weight, 0) - label_weight + weight)"
        candidates, metrics = materialize_with_metrics(
            weighted_moves.groupBy("node", "weight", "label")
            .agg(
                F.expr(
                    f"max(if(target != label, struct({score} AS pull, target), NULL)) AS best"
                ),
                F.expr("sum(if(target = label, tie, 0)) AS own_ties"),
            )
            .selectExpr(
                "node", "weight", "label", "best.target", "best.pull - own_ties AS gain"
            )
            .filter(f"2 * gain > {MIN_MOVE_GAIN * self._total}D")
            .withColumn("priority", F.struct("gain", "node")),
            n_wishes=F.count("*"),
        )
        if metrics["n_wishes"]:
            top_move = "max(struct(priority, leaves)) OVER (PARTITION BY touched)"
            self._relabel(
                candidates.withColumn(
                    "crowding", F.expr(f"{_PRECEDING_WEIGHT} / {self._total}D * weight")
                )
                .filter("2 * crowding < gain")
                .selectExpr(
                    "*", "stack(2, label, true, target, false) AS (touched, leaves)"
                )
                .withColumn("first", F.expr(top_move))
                .groupBy("node", "target")
                .agg(
                    F.expr(
                        "every(if(leaves, first.priority = priority, NOT first.leaves)) AS ok"
                    )
                )
                .filter("ok"),
                "node",
            )
        return bool(metrics["n_wishes"])
