"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import store
from shelfcast.operators.keys import salted_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges must point from ``high`` to a smaller ``low``. Roots have no output row of their own. The number of
    iterations is logarithmic in the length of the longest path, and adjacency lists are never collected.
    """
    while True:
        edges = store(edges.select("high", "low").distinct())
        if _is_star_forest(edges):
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = edges.groupBy(F.col("high").alias("low")).agg(
        F.min(edges.low).alias("parent")
    )
    with_parent = salted_lookup(edges, parents, "low", ["high"])
    return with_parent.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        salted_lookup(edges, parents, "high", ["low"])
        .select(child, "parent")
        .toDF("high", "low")
    )
