"""Connected components of a graph whose links are rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicframe.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is tied to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, are tied to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    tied = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of `links` (two columns of ids, either way round).

    The component is its smallest id. Links stay distributed; each round's links are a table in
    the shared work folder, and the rounds grow with the logarithm of the number of nodes.
    Links of a node to itself and null ids are ignored. No links give no rows.
    """
    x, y = links.columns
    now = stored(
        links.where(f"`{x}` <> `{y}`").select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        mark = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = stored(_small_star(_large_star(now)), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
