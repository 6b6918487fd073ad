"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.sources.files import store


def _min_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = _min_neighbour(both).withColumn("m", F.least("u", "m"))
    return (both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges have u > v."""
    smallest = _min_neighbour(edges)
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (moved.union(smallest.select("u", F.col("m").alias("v")))
            .where("u <> v").distinct())


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; component is its smallest node.

    Each round contracts the graph with two star operations, which need
    O(log^2 n) rounds for any shape and only move edges, never a whole
    component, through one task. Minima are combined before the shuffle and a
    node with very many links is split by adaptive skew joins. Rounds are
    written to the shared folder, so a lost executor re-reads files. Links with
    a null end and self-links are left out; an empty table gives no rows.
    """
    edges = store(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    before = None
    while True:
        edges = store(_small_star(_large_star(edges)), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                          F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
