"""Connected components of an undirected graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import settle


def _star(links: DataFrame) -> DataFrame:
    """Tie each ``u`` and its neighbours ``v`` to the smallest of them. The minima are
    aggregated before any shuffle and stored, so that the join back is one that Spark can
    split where a node has very many links."""
    least = settle(links.groupBy("u").agg(F.min("v").alias("low")), "star-minima")
    return links.join(least, "u").withColumn("low", F.least("low", "u"))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has a single smaller neighbour or only larger ones (u > v)."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.filter("smaller > 1 or (smaller = 1 and larger = 1)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of
    ``edges`` (columns ``u`` and ``v``, integers, in any order; loops and repeats allowed).

    Large-star ties a node's larger neighbours to its smallest one, small-star the node and
    its smaller neighbours. Both keep connectivity; the work is done when every component
    is a star around its smallest node."""
    def down(a, b):
        return F.greatest(a, b).alias("u"), F.least(a, b).alias("v")

    links = settle(edges.select(*down(F.col("u"), F.col("v"))).filter("u != v").distinct(), "links")
    while not _is_settled(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = settle(large, "large-star")
        small = _star(large)
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            small.select("u", F.col("low").alias("v"))).filter("u != v").distinct()
        links = settle(small, "small-star")
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
