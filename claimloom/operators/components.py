"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and paths shorten geometrically instead of by one edge per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize


def component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component."""
    current_edges = edges.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("other")
    )
    current_edges = materialize(current_edges.filter("node != other").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.select("node", F.col("other").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    joined = lookup_join(edges, min_neighbours, ["other"], spread_by=["node"])
    return joined.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges), ["node"], spread_by=["other"]
    )
    node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("other")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_upper", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.expr("max(is_upper) = 1 AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
