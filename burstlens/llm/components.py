"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join on narrow rows, which tolerates skew: a node with a third of
all edges is partially aggregated before the shuffle and split in the join. Long chains shrink
geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.operators.keyed import join_lookup
from burstlens.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no row of their own.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = edges.filter("node > root")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min(edges["root"]).alias("least")
    )
    joined_edges = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined_edges.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    edges = edges.distinct()
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_edges = join_lookup(edges, min_neighbours, ["node"])
    return joined_edges.select(
        larger_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, goes_down)")
    is_unconverged = F.expr("any(goes_down) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("id").agg(is_unconverged).filter("unsettled").isEmpty()
