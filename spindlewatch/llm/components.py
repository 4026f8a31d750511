"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.frames import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (`id`, `component_id`) for each non-root node. A component's smallest ID is its root.

    The root's ID is the `component_id`. Each edge is a row (`high`, `low`) with `high > low`.
    Adjacency lists are never collected: each step is a min aggregation per node and a join, which
    Spark splits when high-degree nodes cause skew.
    """
    edges = materialize(input_edges.select("high", "low").distinct())
    while not _is_star_forest(edges.rows):
        for step in (_large_star, _small_star):
            lowest = materialize(
                edges.rows.groupBy("high").agg(F.min("low")).toDF("id", "lowest")
            )
            next_edges = materialize(
                step(edges.rows, lowest.rows).toDF("high", "low").distinct()
            )
            lowest.remove()
            edges.remove()
            edges = next_edges
    return edges.rows.toDF("id", "component_id")


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_on_low = edges.join(lowest, F.col("low") == F.col("id"), "left")
    return joined_on_low.select("high", F.coalesce("lowest", "low"))


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_on_high = edges.join(lowest, F.col("high") == F.col("id"))
    return joined_on_high.filter("low != lowest").select("low", "lowest").union(lowest)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()
