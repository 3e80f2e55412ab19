"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import shared_table


def _star(links: DataFrame) -> DataFrame:
    """One large-star step and one small-star step: every node moves to the least node it knows of."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.distinct()
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return small.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` has the columns ``a`` and ``b``; returns ``node``, ``root`` for every linked node.

    ``root`` is the least node of the component.  The number of rounds grows with the
    logarithm of the longest chain; each round is written to the shared folder.  Links with a
    null end and links of a node to itself connect nothing and are left out.
    """
    now = shared_table(links.where("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        count, total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if (count, total) == state or not count:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        state = (count, total)
        now = shared_table(_star(now), "links")
