"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.session import work_dir


def _checkpointed(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)  # local sessions get a checkpoint folder here
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every node of ``links``.

    ``links`` has two columns of one sortable type; direction, repeats and
    self-links don't matter.  Each round rewires every larger neighbour of a
    node to the node's smallest neighbour, then every node's smaller
    neighbours to the smallest of them, until each component is a star around
    its smallest node.  The number of links never grows, no task holds a
    component, and rounds are checkpointed so that lost executors cost little.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = _checkpointed(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                          .where("hi <> lo").distinct())
    seen = _digest(edges)
    while seen[0]:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        low = both.groupBy("node").agg(F.min("other").alias("m"))
        low = low.select(F.col("node").alias("lo"), F.least("node", "m").alias("m"))
        large = edges.join(low, "lo").select("hi", F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").where("lo <> m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        edges = _checkpointed(small.union(least).distinct())
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())
