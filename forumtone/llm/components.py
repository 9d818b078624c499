"""Connected components of a graph held as a DataFrame of edges.

The alternating large-star and small-star rounds of Kiveris et al. rewire
every edge towards the smallest node seen so far, until each component is a
star around its smallest node.  The number of rounds grows with the logarithm
of the longest path.  A node's neighbours are never gathered: their minimum is
an aggregate (combined before the shuffle) and is joined back to the edges,
where adaptive execution splits the partition of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the edge set that doesn't depend on its order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    Edges with a null end and repeated edges add nothing.  A node whose only
    edge leads to itself is its own component.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = cut_lineage(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    links, before = ends.where("u != v"), None
    now = _state(links)
    while now != before and now[0]:
        links = cut_lineage(_small_star(_large_star(links).where("u != v").distinct()).distinct())
        before, now = now, _state(links)
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(links.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
