"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.session import Scratch


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node around: the larger ones, or the smaller ones and the node itself.

    ``links`` has ``a`` > ``b``.
    """
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    hung = both.join(least, "a")
    hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else (
        hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b")))
    )
    return hung.where("a <> b").distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Large-star and small-star steps (Kiveris et al., 2014) alternate until nothing changes,
    which takes about log(n) rounds. Every aggregate is a minimum, so a node with very many
    neighbours is combined before the shuffle. Each round is written to the shared folder.
    """
    now = scratch.settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = None
    while True:
        total = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == mark or not total[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = total
        now = scratch.settle(_star(_star(now, larger=True), larger=False))
