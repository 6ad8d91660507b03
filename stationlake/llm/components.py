"""Connected components of an undirected graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest id it can reach.

    Returns ``node, component``, one row per node that has an edge to
    another node.  Each pass hangs the neighbours of a node below its
    smallest neighbour, first the larger ones and then the smaller ones,
    until every component is a star around its smallest id.  The number of
    passes grows with the logarithm of the longest chain.  Only counts reach
    the driver.
    """
    child, parent = F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    links = stage(edges.where("a <> b").select(child, parent).distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        links = stage(_hang_smaller(_hang_larger(links)), "links")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    spread = F.xxhash64("child", "parent").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(spread)).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.select(F.col("parent").alias("node"), F.col("child").alias("other")).unionByName(
        links.select(F.col("child").alias("node"), F.col("parent").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("smallest"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("child"), F.least("node", "smallest").alias("parent")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each smaller neighbour of a node, and the node, to its smallest neighbour."""
    least = links.groupBy("child").agg(F.min("parent").alias("smallest"))
    moved = links.join(least, "child").select(F.col("parent").alias("child"), F.col("smallest").alias("parent"))
    return moved.unionByName(least.select("child", F.col("smallest").alias("parent"))).where("child <> parent").distinct()
