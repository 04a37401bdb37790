"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest node that each node is linked with, itself included."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id in reach) of every node of links (``a``, ``b``).

    Star contraction: in turn, each node hands its larger neighbours and then its smaller
    ones to the smallest of them all, until every component is a star. A node's neighbours
    are only aggregated and joined, so a node with very many is no trouble. The number of
    turns grows with the logarithm of the longest path; lineage is cut after each."""
    state = None
    links = links.select("a", "b").where("a <> b")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a <> b").distinct()
        smaller = down.join(_nearest(down), "a")
        links = (
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if now == state or not now["n"]:
            break
        state = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
