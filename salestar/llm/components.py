"""Connected components of links between items, computed by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.llm.frames import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``item`` and ``component`` (its smallest item) for every item in the links ``a``, ``b``.

    Alternates two steps until nothing changes: every item links its larger neighbours, then its smaller ones, to the
    smallest of its neighbourhood. The number of rounds grows with the logarithm of the number of items, and links
    never multiply. Each round is stored; only a count and a checksum reach the driver.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := _state(links)):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored, so that Spark can split the links of a frequent item over several tasks of the join.
        lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")))
        large = stored(both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")))
        joined = large.join(lowest, "a").select("a", "b", "low")
        links = stored(joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionAll(lowest.select("a", F.col("low").alias("b"))).distinct())
    return links.select(F.col("a").alias("item"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct())
