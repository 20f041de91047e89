"""Connected groups of a link table, found by Spark in a few passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripframe.llm.storage import saved


def _written(links: DataFrame) -> tuple[DataFrame, dict]:
    """The links as a table in the shared folder, with their count and hash sum."""
    digest = Observation()
    table = saved(links.observe(digest, F.count(F.lit(1)).alias("n"),
                                F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "links")
    return table, digest.get


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """Group the ends of links by union-find with all sets merged at once.

    ``links`` has long columns ``a`` and ``b``.  Returns (node, root), one row
    for each node of a link between two different nodes, where root is the
    smallest node that can be reached.  Each pass hooks the larger neighbours of
    every node to its smallest neighbour, then hooks that smallest neighbour's
    rivals to it, which also shortens paths; it ends when nothing changes.  No
    node's neighbours are gathered in one place: minima are pre-aggregated and
    joined back.  An empty link table gives an empty result; nulls are ignored.
    """
    links, before = _written(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                          F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        links = (both.where("b > a").join(_smallest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        low = _smallest(links)
        links, after = _written(links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                                .union(low.select("a", "low")).where("a <> b").distinct())
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
