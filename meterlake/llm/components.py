"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node reachable) for links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller neighbours.  Each step is a
    grouping and a join on the links, whose number never grows, so a node with
    very many links is no more work than as many nodes.
    """
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi != lo").distinct()
    edges, seen = reliable_checkpoint(edges), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        seen = state
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        first = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(first, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).union(first)
        edges = reliable_checkpoint(small.distinct())
