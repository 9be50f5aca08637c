"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.storage import written


def _star(links: DataFrame, keep: str) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself, for links (u, v)."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return links.join(least, "u").where(keep)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (u, v: numbers); a component is named by its smallest node.

    Large-star and small-star steps in turn link nodes to ever smaller ones
    until all links of a component meet in one node.  Each step is two joins on
    slim rows, written to the shared folder; no component is ever gathered in one
    task.
    """
    both = links.where("u != v")
    now = written(both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        every = now.union(now.select("v", "u"))
        large = _star(every, "v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u != v").distinct()
        small = _star(large, "v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        roots = large.groupBy("u").agg(F.min("v").alias("v"))
        now = written(small.union(roots).where("u != v").distinct(), "links")
    named = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return named.union(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
