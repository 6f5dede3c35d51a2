"""Connected components of a graph given as links between node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlink.llm.files import saved


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself.

    With ``larger_only`` the neighbours above the node move, else those below it and
    the node itself. Alternating both keeps the components and flattens each to a star.
    """
    both = links if not larger_only else links.union(links.select("b", "a"))
    around = both.toDF("node", "near")
    least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    moved = around.join(least, "node")
    if larger_only:
        tied = moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        tied = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return tied.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node with a link.

    ``links`` has two columns of node ids in any order; links to oneself do not
    matter. Runs until nothing changes, in a number of rounds that grows with the
    logarithm of the component sizes, each saved to the shared folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links")
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
        now = saved(_stars(_stars(now, True), False), "links")
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(now.select("b", "b").distinct())
