"""Connected components of a graph of links, by alternating large-star and small-star steps.

A large-star step hangs each node's larger neighbours on its smallest one, a
small-star step does so with its smaller neighbours and itself. Taken in turn
they turn every component into a star around its smallest node within few
rounds. Each round is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.shared import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) of every linked ``node``, for links (a, b) of long ids.

    Links are undirected and may repeat; loops and links with a null end are
    ignored. Nodes without links have no row.
    """
    proper = links.filter(F.col("a") != F.col("b"))
    edges = settle(proper.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not _is_stars(edges):
        edges = settle(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Expects links from a larger node ``u`` to a smaller ``v``, and returns such links."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node, which itself hangs on none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    links = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return links.filter("up > 1 or up > 0 and down > 0").isEmpty()
