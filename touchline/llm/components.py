"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
    return both.groupBy(F.col("l.a").alias("node")).agg(F.min("l.b").alias("low")).select("node", F.least("node", "low").alias("low"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is
    named by its smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the smallest one, then every smaller neighbour is. The number
    of rounds grows with the logarithm of the longest path. Smallest neighbours
    are stored before they are joined, so that Spark can split the links of a
    node with very many neighbours over several tasks. Links with a null end and
    links of a node to itself are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, _state(links)
    while before != now:
        low = _lowest_neighbour(links).checkpoint()
        links = links.join(low, F.col("b") == F.col("node")).select("a", F.col("low").alias("b")).distinct().checkpoint()
        low = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).checkpoint()
        links = (
            links.join(low, F.col("a") == F.col("node"))
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .where("l.a <> l.b")
            .select("l.a", "l.b")
            .distinct()
            .checkpoint()
        )
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
