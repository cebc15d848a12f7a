"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from footfall.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``left``, ``right``) edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each step is a min aggregation and a join, so adjacency lists are never collected.
    """
    endpoints = greatest("left", "right").alias("node"), least("left", "right").alias(
        "root"
    )
    edges = materialize(
        input_edges.select(*endpoints).filter("node != root").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges.join(_min_neighbours(edges), "node").select(
        node.alias("node"), col("lowest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    # Materialize first so that adaptive query execution can split the skewed join for a high-degree root.
    min_neighbours = materialize(_min_neighbours(edges)).withColumnRenamed(
        "node", "root"
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return node_stats.filter("points = 1 AND edges > 1").count() == 0
