"""Slow, simple reference implementations for problems that cannot be expressed in SQL."""

import itertools

import numpy as np

Edges = dict[tuple[int, int], int]


def _build_adjacency_matrix(
    edges: Edges, fill_value: float
) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for (source, target), value in edges.items():
        matrix[node_index[source], node_index[target]] = value
    return nodes, matrix


def stationary_distribution(edges: Edges, damping: float = 0.85) -> dict[int, float]:
    """Compute PageRank by solving its linear system directly."""
    nodes, weights = _build_adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = damping * weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - transitions.T, teleport))
    )


def all_shortest_paths(edges: Edges) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the minimum cost, then fewest hops, between distinct nodes using Floyd-Warshall."""
    nodes, cost = _build_adjacency_matrix(edges, np.inf)
    hops = np.ones_like(cost)
    for via in range(len(nodes)):
        new_cost = cost[:, [via]] + cost[via]
        new_hops = hops[:, [via]] + hops[via]
        improved = (new_cost < cost) | ((new_cost == cost) & (new_hops < hops))
        cost, hops = np.where(improved, new_cost, cost), np.where(
            improved, new_hops, hops
        )
    return {
        (nodes[row], nodes[column]): (int(cost[row, column]), int(hops[row, column]))
        for row, column in zip(*np.nonzero(np.isfinite(cost)))
        if row != column
    }


def optimal_transport(
    costs: Edges, supply: list[int], demand: list[int]
) -> tuple[int, int]:
    """Return the maximum flow and its minimum cost by enumerating all transport plans."""
    flow_ranges = (
        range(min(supply[source], demand[target]) + 1) for source, target in costs
    )
    plans = np.array(list(itertools.product(*flow_ranges)))
    for side, capacities in enumerate((supply, demand)):
        for node, capacity in enumerate(capacities):
            plans = plans[
                plans[:, [edge[side] == node for edge in costs]].sum(axis=1) <= capacity
            ]
    total_flows = plans.sum(axis=1)
    return (
        total_flows.max(),
        (plans[total_flows == total_flows.max()] @ list(costs.values())).min(),
    )


def effect_differences(levels: list[list], outcome: list[float], baseline) -> dict:
    """Return first-factor dummy regression effects relative to `baseline`; None if not estimable."""
    dummies = [np.equal.outer(values, sorted(set(values))) for values in levels]
    design = np.hstack(dummies).astype(float)
    gram = design.T @ design
    inverse = np.linalg.pinv(gram, rcond=1e-11, hermitian=True)
    effects = inverse @ design.T @ outcome
    names = sorted(set(levels[0]))
    differences = {}
    for index, name in enumerate(names):
        contrast = np.eye(len(gram))[index] - np.eye(len(gram))[names.index(baseline)]
        is_estimable = np.allclose(contrast @ inverse @ gram, contrast, atol=1e-6)
        differences[name] = contrast @ effects if is_estimable else None
    return differences
