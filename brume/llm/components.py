"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (long columns a and b).

    Alternates two steps until nothing changes: every node hands the smallest of its
    neighbours to the larger ones, then to the smaller ones. The edges shrink to one star
    around each component's smallest node in a number of rounds that grows with the
    logarithm of the longest path. No step gathers a node's neighbours in one place, so a
    node may have any number of them. Returns node and component_id.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = stored(links, "links"), None
    while (now := _summary(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours b of a are linked to the least node that a knows.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    )


def _summary(links: DataFrame) -> tuple:
    """Tells two edge tables apart without comparing them row by row."""
    mark = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mark), F.sum(mark % (1 << 31))).first())
