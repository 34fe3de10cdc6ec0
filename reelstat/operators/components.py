"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.sinks.scratch import Scratch


def components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that has a link.

    ``links`` holds two id columns ``a`` and ``b``. Each round attaches larger
    neighbours, then smaller ones, to a node's smallest neighbour; the links
    end as stars around the smallest ids. The number of rounds grows with the
    logarithm of the longest chain. Returns ``node`` and ``component``.
    """
    a, b = F.col("a"), F.col("b")
    stars = scratch.save(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        size = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if size == before or not size[0]:
            break
        before = size
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select("a", F.col("m").alias("b")).union(joined.where(b != F.col("m")).select("b", "m"))
        stars = scratch.save(small.distinct(), "links", stars)
    return stars.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
