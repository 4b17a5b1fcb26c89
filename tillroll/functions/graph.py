"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def components(links: DataFrame, parts: int | None = None) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all but the roots.

    ``links`` has two columns of one type that can be ordered, node and other. Links are redirected to the
    smallest neighbour in turns, from larger nodes and to smaller ones, until
    every component is a star. Smallest neighbours are aggregated before they
    are joined back, so a node with very many links is never held by one task.
    The links of each turn are written in at most ``parts`` files.
    """
    apart = F.col("node") != F.col("other")
    links = cut_lineage(links.select("node", "other").where(apart).distinct(), parts)
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("other", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        lowest = lowest.withColumn("low", F.least("low", "node"))
        large = (
            both.join(lowest, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .where(apart)
            .distinct()
        )
        down = large.select(
            F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
        )
        lowest = down.groupBy("node").agg(F.min("other").alias("low"))
        small = (
            down.join(lowest, "node")
            .where("other <> low")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(lowest.select("node", "low"))
        )
        links = cut_lineage(small.distinct(), parts)
    return links.select("node", F.col("other").alias("root"))
