"""All-pairs shortest paths in a directed graph using Bellman-Ford (Bellman, 1958)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hailmark.runtime import materialize

# About 24 MB per executor.
MAX_BROADCAST_EDGES = 1_000_000

_UNREACHED = np.iinfo(np.int64).max // 2


def shortest_paths(
    edges: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Return the minimum `cost` from each `source` to every other reachable `target`.

    `hops` is the fewest edges on any path with that cost.

    `edges` has one row per bigint `source` and `target`, with a positive bigint `cost`. It is read
    several times, so materialize it. A graph within `max_broadcast_edges` is broadcast and its
    sources are distributed across tasks. Larger graphs are searched with iterative joins.
    """
    edges = edges.where(col("source") != col("target")).select(
        "source", "target", "cost"
    )
    if 0 < edges.count() <= max_broadcast_edges:
        return _search_in_tasks(edges)
    return _search_by_joins(edges)


def _search_in_tasks(edges: DataFrame) -> DataFrame:
    sc = edges.sparkSession.sparkContext
    broadcast_edges = sc.broadcast(edges.toArrow().sort_by("target").to_pandas())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph = broadcast_edges.value
        nodes, endpoints = np.unique(
            graph[["source", "target"]].to_numpy().ravel(), return_inverse=True
        )
        tails, heads = endpoints.reshape(-1, 2).T
        unique_heads, edge_offsets = np.unique(heads, return_index=True)
        # Pack cost and hops into one integer that sorts by cost first; hops is always < len(nodes).
        lengths = graph["cost"].to_numpy() * len(nodes) + 1
        for source in (source for batch in batches for source in batch["source"]):
            distances = np.where(nodes == source, 0, _UNREACHED)
            while True:
                candidates = np.minimum.reduceat(
                    distances[tails] + lengths, edge_offsets
                )
                improved = candidates < distances[unique_heads]
                if not improved.any():
                    break
                distances[unique_heads[improved]] = candidates[improved]
            reachable = (distances > 0) & (distances < _UNREACHED)
            cost, hops = np.divmod(distances[reachable], len(nodes))
            yield pd.DataFrame(
                {
                    "source": source,
                    "target": nodes[reachable],
                    "cost": cost,
                    "hops": hops,
                }
            )

    sources = edges.select("source").distinct().repartition(sc.defaultParallelism)
    return sources.mapInPandas(search, "source long, target long, cost long, hops int")


def _search_by_joins(edges: DataFrame) -> DataFrame:
    next_edges = edges.toDF("target", "next_target", "next_cost")
    paths = edges.withColumn("hops", lit(1))
    frontier, hops = paths, 1
    # After n iterations, the best paths with n + 1 hops are those the last iteration improved.
    while not frontier.isEmpty():
        hops += 1
        extended_paths = (
            frontier.join(next_edges, "target")
            .where(col("next_target") != col("source"))
            .select("source", "next_target", col("cost") + col("next_cost"), lit(hops))
        )
        paths = materialize(
            paths.union(extended_paths)
            .groupBy("source", "target")
            .agg(F.min(struct("cost", "hops")).alias("best"))
            .select("source", "target", "best.*")
        )
        frontier = paths.where(col("hops") == hops)
    return paths
