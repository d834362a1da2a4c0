"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfeed.storage import cut_lineage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and itself.

    With ``larger_only`` the neighbours above the node move, otherwise those
    below it (and the node).  Either keeps the components as they are.
    """
    if larger_only:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = near.filter("b > a").join(smallest, "a").select("root", "b")
    else:
        near = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        smallest = near.groupBy("a").agg(F.min("b").alias("root"))
        moved = near.join(smallest, "a").select("root", "b").union(
            smallest.select("root", F.col("a").alias("b")))
    return moved.filter("root <> b").select(F.col("root").alias("a"), "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (smallest node of its component) of all nodes in ``links`` (a < b).

    Alternates between moving each node's larger and its smaller neighbours to
    the smallest one, until every component is a star around its smallest node.
    The number of passes grows with the logarithm of the longest path.  Nodes
    with very many links are summed up before they are shuffled and joined, so
    that Spark can split them.
    """
    links, seen = cut_lineage(links.select("a", "b")), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            break
        seen = tuple(state)
        links = cut_lineage(_to_smallest(cut_lineage(_to_smallest(links, True)), False))
    return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
