"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node it reaches.

    Returns ``node`` and ``component``. Alternates the large-star and small-star steps: every
    node points its neighbours at the smallest node it knows, until all point at their
    component's smallest. Links and labels stay distributed. Each step's smallest neighbours
    are checkpointed before they are joined, so that the links of a node with very many of
    them can be split over tasks.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges).checkpoint()).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """A count and an order-free hash that only agree for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).checkpoint()
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    others = edges.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(smallest.select("a", F.col("low").alias("b"))).distinct()
