"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.stages import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (a, b) the smallest node it is connected to.

    Returns (node, root) for nodes with a link to another node. Alternating large and
    small stars: every step points nodes at the smallest neighbour known so far, so the
    number of steps grows with the logarithm of a component's size. Only sums and
    joins on nodes are used; no component is gathered anywhere.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = staged(pairs.where("a != b").distinct(), "links")
    seen = _fingerprint(pairs)
    while seen[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m"))
        near = near.select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = staged(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = _fingerprint(after)
        pairs = after
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
