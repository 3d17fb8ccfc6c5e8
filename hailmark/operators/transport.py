"""Exact solver for many independent transportation problems, using column generation.

Each task receives only the cheapest few lanes (edges) per node. It solves this restricted problem
by successive shortest paths and returns a dual price for every node. Spark then searches all lanes
for negative reduced costs and adds the best candidates. When none remain, the prices prove that the
solution is optimal over all lanes. The same algorithm is used for every problem size.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, least, lit, row_number

from hailmark.runtime import SizeLimitError, materialize

# Maximum number of lanes selected per node in each iteration.
EDGES_PER_NODE = 150

# About 500 MB per task.
MAX_LANES_PER_TASK = 5_000_000

# Cost per unit of unmet demand: larger than any path cost, but still exact as a double.
_UNMET_DEMAND_PENALTY = 2.0**50


def solve_min_cost_transport(
    lanes: DataFrame, problem_col: str, lanes_per_node: int = EDGES_PER_NODE
) -> DataFrame:
    """Return the lanes used by a minimum-cost maximum flow, with the `units` each one carries.

    `lanes` has one row per `problem_col`, `source` and `target`, with the integer `cost` per unit,
    the source's positive `supply` and the target's positive `demand`. Raises `SizeLimitError`
    if a problem would need more than `MAX_LANES_PER_TASK` lanes in one task.
    """
    lanes = materialize(lanes)
    active_lanes = _cheapest_edges_per_node(
        lanes, problem_col, col("cost"), lanes_per_node
    )
    reduced_cost = col("source_price") + col("cost") - col("target_price")
    while True:
        solution = _solve_in_tasks(active_lanes, problem_col)
        priced = lanes
        for endpoint in ("source", "target"):
            prices = solution.select(
                problem_col, endpoint, f"{endpoint}_price"
            ).distinct()
            priced = priced.join(prices, [problem_col, endpoint])
        new_lanes = _cheapest_edges_per_node(
            priced.where(reduced_cost < 0), problem_col, reduced_cost, lanes_per_node
        )
        if new_lanes.isEmpty():
            return solution.where(col("units") > 0).select(*lanes.columns, "units")
        active_lanes = active_lanes.union(new_lanes.select(lanes.columns))


def _cheapest_edges_per_node(
    lanes: DataFrame, problem_col: str, cost: Column, count: int
) -> DataFrame:
    """Return the lanes that are among the `count` cheapest for their source or their target."""
    endpoints = (("source", "target"), ("target", "source"))
    windows = (
        Window.partitionBy(problem_col, node).orderBy(cost, other)
        for node, other in endpoints
    )
    best_rank = least(*(row_number().over(window) for window in windows))
    return materialize(
        lanes.withColumn("place", best_rank).where(f"place <= {count}").drop("place")
    )


def _solve_in_tasks(lanes: DataFrame, problem_col: str) -> DataFrame:
    """Solve each problem in one task, adding `units`, `source_price` and `target_price`."""
    if (
        not lanes.groupBy(problem_col)
        .count()
        .where(col("count") > MAX_LANES_PER_TASK)
        .isEmpty()
    ):
        raise SizeLimitError(
            f"a problem needs more than {MAX_LANES_PER_TASK:,} lanes in one task"
        )
    price = lit(0.0)
    output_cols = {
        "units": lit(0).cast("long"),
        "source_price": price,
        "target_price": price,
    }
    # The data is small but the work is CPU-bound, so fix the partition count to stop AQE coalescing.
    num_partitions = 4 * lanes.sparkSession.sparkContext.defaultParallelism
    problems = lanes.repartition(num_partitions, problem_col).groupBy(problem_col)
    return materialize(
        problems.applyInPandas(_solve, lanes.withColumns(output_cols).schema)
    )


def _solve(lanes: pd.DataFrame) -> pd.DataFrame:
    """Solve one problem, charging `_UNMET_DEMAND_PENALTY` per unit of unmet demand.

    All demand is eventually supplied or penalized, so targets can be processed in any order and
    can share one shortest-path search.
    """
    # Sort so that ties between optimal solutions are broken the same way on task retries.
    lanes = lanes.sort_values(["source", "target"])
    sources = pd.factorize(lanes["source"])[0]
    targets = pd.factorize(lanes["target"])[0] + sources.max() + 1
    is_target = np.arange(targets.max() + 1) > sources.max()
    remaining = np.zeros(len(is_target), np.int64)
    remaining[sources], remaining[targets] = lanes["supply"], lanes["demand"]
    cost = lanes["cost"].to_numpy(float)
    flow = np.zeros(len(lanes), np.int64)
    while True:
        price = np.where(
            is_target, _UNMET_DEMAND_PENALTY, np.where(remaining > 0, 0.0, np.inf)
        )
        predecessor_lanes = _relax_edges(price, sources, targets, cost, flow)
        unmet_targets = np.flatnonzero(is_target & (remaining > 0))
        if not unmet_targets.size:
            break
        for end in unmet_targets[np.argsort(price[unmet_targets], kind="stable")]:
            start, forward_lanes, backward_lanes = end, [], []
            while (lane := predecessor_lanes[start]) >= 0:
                (forward_lanes if is_target[start] else backward_lanes).append(lane)
                start = sources[lane] if is_target[start] else targets[lane]
            endpoints = [end] if is_target[start] else [start, end]
            if units := min([*remaining[endpoints], *flow[backward_lanes]]):
                flow[forward_lanes] += units
                flow[backward_lanes] -= units
                remaining[endpoints] -= units
    return lanes.assign(
        units=flow, source_price=price[sources], target_price=price[targets]
    )


def _relax_edges(
    price: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    cost: np.ndarray,
    flow: np.ndarray,
) -> np.ndarray:
    """Update `price` in place to shortest-path costs and return each node's predecessor lane.

    The residual graph has a backward edge with negated cost for each lane that carries flow.
    """
    in_use = np.flatnonzero(flow)
    forward = (np.arange(len(cost)), sources, targets, cost)
    backward = (in_use, targets[in_use], sources[in_use], -cost[in_use])
    predecessor_lanes = np.full(len(price), -1)
    has_changed = True
    while has_changed:
        has_changed = False
        for lanes, tails, heads, edge_costs in (forward, backward):
            candidates = price[tails] + edge_costs
            improved = np.flatnonzero(candidates < price[heads])
            np.minimum.at(price, heads[improved], candidates[improved])
            best_edges = improved[candidates[improved] == price[heads[improved]]]
            predecessor_lanes[heads[best_edges]] = lanes[best_edges]
            has_changed |= improved.size > 0
    return predecessor_lanes
