"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import settled


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Each node ties its larger neighbours (large), or its smaller ones and itself, to the
    smallest node it knows."""
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    ends = links.unionByName(back) if large else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = settled(ends.groupBy("a").agg(F.min("b").alias("least"))
                    .select("a", F.least("a", "least").alias("least")))
    tied = ends.join(least, "a").select(F.col("b").alias("node"), "least", "a")
    tied = tied.filter("node > a") if large else tied.select("node", "least").unionByName(
        least.select(F.col("a").alias("node"), "least"))
    return tied.filter("node <> least").select(
        F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node that isn't one.

    ``links`` has two long columns, ``a`` and ``b``. Large and small stars alternate until
    nothing changes, which takes about as many turns as the logarithm of the longest path.
    """
    links = settled(links.filter("a <> b").distinct())
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    before = None
    while (now := links.agg(mark).first()[0]) != before:
        before = now
        links = settled(_star(settled(_star(links, True)), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
