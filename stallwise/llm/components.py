"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with ``low``, the smallest of itself and the nodes it is linked to."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around that node."""
    both = links.union(links.select("b", "a"))
    return both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _nearest(links)
    moved = links.join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(near.select("a", F.col("low").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (long ``a`` and ``b``): the smallest node it can reach.

    Links may repeat, point either way or at the node itself. Each pass shortens paths by a constant factor, so the
    number of passes follows the logarithm of the longest one. A table without links gives no rows.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, mark = links.checkpoint(), None
    while True:
        links = _link_smaller(_link_larger(links)).checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
