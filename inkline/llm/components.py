"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkline.session import checkpoint_root


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, class_id)`` of every linked node; the class is named by its smallest node.

    Each round links the neighbours of every node to the smallest of them, first the larger
    neighbours and then the smaller ones, so the number of rounds grows with the logarithm of the
    longest chain.  A node with very many links is summed up before the shuffle and never gathered.
    """
    checkpoint_root(links.sparkSession)
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), "hi").alias("min"))
        large = both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("min").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("min"))
        small = large.join(least, "hi").where("lo > min").select(F.col("lo").alias("hi"), F.col("min").alias("lo"))
        after = small.unionByName(least.withColumnRenamed("min", "lo")).distinct().checkpoint()
        if _state(after) == _state(links):
            return after.select(F.col("hi").alias("id"), F.col("lo").alias("class_id")) \
                .unionByName(after.select(F.col("lo").alias("id"), F.col("lo").alias("class_id")).distinct())
        links = after


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
