"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al. 2014, "Connected Components in MapReduce and Beyond". The edge count never
increases, and even a long path converges to a star in a number of steps logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from hailmark.llm.frames import deterministic_salt, salted_aggregates, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no output row. Every iteration is materialized, so losing an executor requires
    recomputing at most one.
    """
    min_node = least(*edges.columns)
    max_node = greatest(*edges.columns)
    edges = store(
        edges.filter(min_node < max_node).select(
            max_node.alias("node"), min_node.alias("other")
        )
    )
    while not _has_converged(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.select("node", col("other").alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    salted = edges.withColumn("salt", deterministic_salt("other"))
    min_neighbours = salted_aggregates(
        salted, ["node"], least(F.min("other"), "node").alias("least")
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select("other", "least").toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.min("other").alias("least"), count("*").alias("links")
    )
    return (
        degrees.filter((col("least") < col("node")) & (col("links") > 1)).count() == 0
    )
