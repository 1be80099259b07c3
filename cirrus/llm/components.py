"""Connected components of a graph given as links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.texts import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every node of ``links`` (``a``, ``b``: bigint) to the smallest node it can reach.

    Returns ``node`` and ``root`` for all nodes but the roots themselves. Every pass points
    each node's larger neighbours at its smallest one, then its smaller neighbours too, so
    paths shorten geometrically. Links are aggregated before they are joined, and each pass is
    stored, so neither a hub nor a lost executor repeats earlier work.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = staged(links, "links"), None
    while (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        links = staged(_towards_smaller(_towards_larger(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _towards_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _towards_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved).distinct()
