"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.session import checkpoint_root


def _linked_to_least(edges: DataFrame, own: bool) -> DataFrame:
    """Hang each node's neighbours on the least node around it, and with ``own`` the node itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.join(least, "a").filter(F.lit(own) | (F.col("b") > F.col("a"))).select(F.col("b").alias("a"), "least")
    if own:
        moved = moved.union(least)
    return moved.select("a", F.col("least").alias("b")).filter(F.col("a") != F.col("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) of every node that has a link but isn't the root.

    ``links`` has two columns of comparable values. Rounds alternate between
    hanging larger and smaller neighbours on the least node near by, which
    turns every component into a star in few rounds; each round is a
    grouping and a join, and its result is kept in the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.toDF("a", "b").filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.toDF("node", "root")
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = _linked_to_least(_linked_to_least(both, own=False), own=True).checkpoint()
