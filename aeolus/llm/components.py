"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.operators.frames import cut_lineage


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all larger ones, or all smaller ones and itself) to the smallest of them."""
    if larger_only:
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node reachable.

    Alternates two steps, each a grouping and a join on the link table, until every
    node points straight at its root: the number of steps grows with the logarithm of
    the longest chain, and no component is ever gathered in one place.
    """
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        links = cut_lineage(_toward_smallest(_toward_smallest(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.union(links.select("b", "b").distinct()).toDF("node", "root")
        state = now
