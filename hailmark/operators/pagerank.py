"""Weighted PageRank (Page et al., 1999) over multiple graphs at once."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit

from hailmark.functions.columns import named_struct
from hailmark.runtime import truncate_lineage, materialize

# About 100 MB of arrays per task.
MAX_EDGES_PER_TASK = 2_000_000


def pagerank(
    edges: DataFrame,
    graph: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Compute `out_weight`, `in_weight` and the PageRank `score` per `graph` and `node`.

    `edges` has one row per graph, `source` and `target`, with a positive integer `weight` and no
    nulls. The random walk follows an edge with probability `damping`. Otherwise, or from a dangling
    node, it teleports to a random node. A graph has converged once the L1 change in its scores is
    below `tolerance`.

    If no graph exceeds `max_edges_per_task`, each is solved within a single task. Otherwise all
    are solved with iterative joins.
    """
    edges = truncate_lineage(edges.select(graph, "source", "target", "weight"))
    max_edge_count = edges.groupBy(graph).count().agg(F.max("count")).first()[0] or 0
    # The distance to the fixed point shrinks by at least the damping factor in every iteration.
    steps = math.ceil(math.log(tolerance / 2, damping))
    solve = _solve_in_tasks if max_edge_count <= max_edges_per_task else _solve_by_joins
    return _compute_degrees(edges, graph).join(
        solve(edges, graph, damping, tolerance, steps), [graph, "node"]
    )


def _compute_degrees(edges: DataFrame, graph: str) -> DataFrame:
    zero = lit(0).cast("long")
    endpoints = array(
        named_struct(node="source", out_weight="weight", in_weight=zero),
        named_struct(node="target", out_weight=zero, in_weight="weight"),
    )
    return (
        edges.select(graph, inline(endpoints))
        .groupBy(graph, "node")
        .agg(
            F.sum("out_weight").alias("out_weight"),
            F.sum("in_weight").alias("in_weight"),
        )
    )


def _solve_in_tasks(
    edges: DataFrame, graph: str, damping: float, tolerance: float, steps: int
) -> DataFrame:
    def solve(group: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(
            group[["source", "target"]].to_numpy().ravel(), return_inverse=True
        )
        source, target = endpoints.reshape(-1, 2).T
        weight = group["weight"].to_numpy(float)
        transition_prob = damping * weight / np.bincount(source, weight)[source]
        score = np.full(len(nodes), 1 / len(nodes))
        for _ in range(steps):
            inflow = np.bincount(target, score[source] * transition_prob, len(nodes))
            previous = score
            score = inflow + (1 - inflow.sum()) / len(nodes)
            if np.abs(score - previous).sum() < tolerance:
                break
        return pd.DataFrame(
            {graph: group[graph].iloc[0], "node": nodes, "score": score}
        )

    schema = edges.select(
        graph, col("source").alias("node"), lit(0.0).alias("score")
    ).schema
    return edges.groupBy(graph).applyInPandas(solve, schema)


def _solve_by_joins(
    edges: DataFrame, graph: str, damping: float, tolerance: float, steps: int
) -> DataFrame:
    out_weights = edges.groupBy(graph, "source").agg(
        F.sum("weight").alias("out_weight")
    )
    transitions = materialize(
        edges.join(out_weights, [graph, "source"]).select(
            graph,
            col("source").alias("node"),
            "target",
            (damping * col("weight") / col("out_weight")).alias("chance"),
        )
    )
    nodes = _compute_degrees(edges, graph).select(graph, "node")
    scores = _redistribute_teleport_mass(
        nodes.withColumns({"inflow": lit(0.0), "previous": lit(0.0)}), graph
    )
    for _ in range(steps):
        contributions = transitions.join(scores, [graph, "node"]).select(
            graph,
            col("target").alias("node"),
            (col("score") * col("chance")).alias("inflow"),
        )
        previous_scores = scores.select(
            graph, "node", lit(0.0).alias("inflow"), col("score").alias("previous")
        )
        inflows = (
            previous_scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy(graph, "node")
            .agg(F.sum("inflow").alias("inflow"), F.max("previous").alias("previous"))
        )
        scores = _redistribute_teleport_mass(inflows, graph)
        l1_delta = F.sum(F.abs(col("score") - col("previous"))).alias("moved")
        if (
            scores.groupBy(graph)
            .agg(l1_delta)
            .where(col("moved") >= tolerance)
            .isEmpty()
        ):
            break
    return scores.drop("previous")


def _redistribute_teleport_mass(inflows: DataFrame, graph: str) -> DataFrame:
    """Compute each score as the node's inflow plus an equal share of the teleport mass."""
    teleport = inflows.groupBy(graph).agg(
        ((1 - F.sum("inflow")) / count("*")).alias("jump")
    )
    score = (col("inflow") + col("jump")).alias("score")
    return materialize(
        inflows.join(teleport, graph).select(graph, "node", score, "previous")
    )
