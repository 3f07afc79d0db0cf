"""Papers that are often cited together.

Two papers are related by the number of papers that cite both, over the geometric mean of
their citations.  A survey's list of n references holds n * n pairs and a much-cited paper is
cited together with almost any other, but few of these pairs can be among a paper's best:

* A paper cited together with b by anyone is related to it by at least 1 / sqrt(citing * citing(b)), so
  the shortest list of rarely cited companions gives every paper a bound that its k best reach.
* Two papers can't be cited together more often than the less cited one is cited at all.

Pairs that cannot reach the bound of either paper are dropped as the lists are joined, before they are
counted or moved.  The rest is counted exactly, once for both papers, and only those that do reach a
paper's bound are moved to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkline.operators.relational import hot_keys, join_small, join_split

#: Similarities are compared after rounding to this many decimals.
DIGITS = 9


def related_papers(edges: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most related papers of every paper: ``(id, position, related_id, together, similarity)``.

    Repeated edges count once and loops don't count.  Equal similarities are ordered by id.
    """
    cites = edges.where("src <> dst").select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    citing = cites.groupBy("dst").agg(F.count("src").alias("citing")).persist(StorageLevel.MEMORY_AND_DISK)
    listed = join_small(cites, citing, "dst", spread="src").persist(StorageLevel.MEMORY_AND_DISK)

    # Among the k + 1 least cited papers of a list are k companions of each paper in it.
    least_first = Window.partitionBy("src").orderBy("citing")
    companions = (listed.withColumn("place", F.row_number().over(least_first)).where(F.col("place") <= k + 1)
                  .groupBy("src").agg(F.max(F.when(F.col("place") == k + 1, F.col("citing"))).alias("companion")).where("companion is not null")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    reached = join_small(cites, companions, "src", spread="dst").groupBy("dst").agg(F.min("companion").alias("companion"))
    bound = citing.join(reached, "dst", "left").select(
        "dst", F.coalesce(1 / F.sqrt(F.col("citing").cast("double") * F.col("companion")), F.lit(0.0)).alias("bound")) \
        .persist(StorageLevel.MEMORY_AND_DISK)

    rated = join_small(listed, bound, "dst", spread="src")
    left = rated.select("src", F.col("dst").alias("id"), F.col("citing").alias("of_id"), "bound")
    right = rated.select("src", F.col("dst").alias("related_id"), F.col("citing").alias("of_related"), F.col("bound").alias("related_bound"))
    hot = hot_keys(cites, ["src"])
    pairs = left.join(right, "src") if hot is None else join_split(left, right, ["src"], hot, "id")
    product = F.col("of_id") * F.col("of_related")
    # How often both must be cited together to reach each one's bound.
    needed = [F.greatest(F.lit(1), F.ceil((F.col(b) - 2 * 10 ** -DIGITS) * F.sqrt(product))).alias(n) for b, n in (("bound", "needed"), ("related_bound", "related_needed"))]
    able = pairs.where("id < related_id").select("id", "related_id", product.alias("product"), *needed, F.least("of_id", "of_related").alias("most")) \
        .where(F.col("most") >= F.least("needed", "related_needed"))
    counted = able.groupBy("id", "related_id", "product", "needed", "related_needed").agg(F.count(F.lit(1)).alias("together"))
    ways = F.array(F.struct("id", "related_id", "needed"),
                   F.struct(F.col("related_id").alias("id"), F.col("id").alias("related_id"), F.col("related_needed").alias("needed")))
    similar = counted.select("together", (F.col("together") / F.sqrt("product")).alias("similarity"), F.inline(ways)).where("together >= needed")
    best_first = Window.partitionBy("id").orderBy(F.round("similarity", DIGITS).desc(), "related_id")
    return similar.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k) \
        .select("id", "position", "related_id", "together", "similarity")
