"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``).

    Returns ``node`` and ``component``. Every node is tied to smaller ones of
    its neighbourhood in turns, first its larger neighbours and then all the
    rest, until nothing changes; the number of turns grows with the logarithm
    of the longest chain. Nodes and links stay in tables throughout.
    """
    def tied(edges: DataFrame) -> DataFrame:
        """Tie the ``b`` of every edge, and ``a`` itself, to the smallest node around ``a``."""
        least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("hub"))
        return moved.unionByName(least.select("a", F.col("least").alias("b"), F.col("a").alias("hub")))

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = tied(both).where("a > hub or a = hub").where("a > b").select("a", "b").distinct()
        edges = stored(tied(larger).where("a > b").select("a", "b").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
