"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm.work import staged


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``(hi, lo)`` with ``hi > lo``."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    root = large.groupBy("hi").agg(F.min("lo").alias("m"))
    small = large.join(root, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return small.union(root).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats, loops and
    rows with a null do not matter.  Returns ``node, component``; the smallest
    node of a component is not listed.  The number of steps grows with the
    logarithm of the longest path, and every step only joins and groups edges,
    so a hub with very many neighbours is counted in parts.
    """
    links = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen, links = state, staged(_stars(links), "links")
