"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter, links with a null end are ignored.
    Returns ``node, component``; nodes without links do not appear.

    Each step first hangs every node's larger neighbours on its smallest one,
    then does the same for the smaller neighbours, until only stars are left.
    The steps grow with the logarithm of the longest path, and a node's
    neighbours are only ever reduced to a minimum, never gathered.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialize(links, "links")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.distinct()
        lower = hung.groupBy("a").agg(F.min("b").alias("low"))
        pairs = hung.join(lower, "a")
        pairs = pairs.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lower.select("a", F.col("low").alias("b")))
        after = materialize(pairs.distinct(), "links")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        discard(stars)
        stars = after
        if state == before:
            break
        before = state
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
