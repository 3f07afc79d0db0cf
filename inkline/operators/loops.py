"""Groups of vertices that all reach one another (strongly connected components).

Every vertex gets a few random ranks and learns, for each, the highest rank among the vertices
that reach it and the highest among those that it reaches.  If both are the same, that vertex
reaches it and is reached by it, so they are in one group: it is settled.  Vertices of one group
always learn the same values, so an edge between vertices that differ belongs to no group and is
dropped.  What is left is ranked anew.  The edges that remain fall apart quickly, since every piece
settles at least the group of its highest vertex.

Ranks travel both ways along the edges at once, one join and one aggregate per round, over links that are
stored once by ``store_links`` and never move; a vertex with very many edges has them in several tasks.
"""

from __future__ import annotations

import random
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkline.operators.messages import combine_messages, with_end_columns
from inkline.operators.pagerank import RoundLimitError, drop_links, join_links, store_links, with_parts
from inkline.operators.relational import hot_keys, join_small
from inkline.session import checkpoint_root, scratch_path

RANKS = 3
ROUNDS_PER_PASS = 6
MAX_ROUNDS = 1000


def random_rank(column: str, seed: int) -> Column:
    """A one-to-one mixture of a 64-bit integer's bits, so that no two vertices share a rank."""
    mixed = F.col(column).bitwiseXOR(F.lit(seed))
    for shift in (lambda c: F.shiftleft(c, 13), lambda c: F.shiftrightunsigned(c, 7), lambda c: F.shiftleft(c, 17)):
        mixed = mixed.bitwiseXOR(shift(mixed))
    return mixed


def _one_round(state: DataFrame, links: DataFrame) -> DataFrame:
    """Pass the highest ranks on: ``from_i`` along edges, ``to_i`` against them; a vertex also keeps its own."""
    sent = [F.when(F.col("forward") | F.col("self"), F.col(f"from_{i}")).alias(f"from_{i}") for i in range(RANKS)]
    sent += [F.when(~F.col("forward") | F.col("self"), F.col(f"to_{i}")).alias(f"to_{i}") for i in range(RANKS)]
    sent += [F.col("dst_parts").alias("parts")] if "part" in links.columns else []
    names = [c for c in state.columns if c != "src"]
    told = combine_messages(join_links(state, links, []), F.struct(*sent), lambda m: F.struct(*[F.max(m[c]).alias(c) for c in names]))
    return told.select(F.col("id").alias("src"), *[f"value.{c}" for c in names])


def _spread_ranks(edges: DataFrame, seeds: list[int], rounds_left: int, split_rows: int | None) -> tuple[DataFrame, int]:
    """``(src, from_i..., to_i...)`` of every end of an edge once no value changes any more, and the rounds left."""
    spark = edges.sparkSession
    ends = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct().checkpoint()
    both_ways = edges.select("src", "dst", F.lit(True).alias("forward"), F.lit(False).alias("self")).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(False).alias("forward"), F.lit(False).alias("self")))
    hot = hot_keys(both_ways, ["src"], split_rows)
    selves = ends.select("src", F.col("src").alias("dst"), F.lit(False).alias("forward"), F.lit(True).alias("self"))
    name, path = f"loop_links_{uuid.uuid4().hex[:12]}", scratch_path(spark, "loop_links")
    state = ends.select("src", *[random_rank("src", s).alias(f"{way}_{i}") for way in ("from", "to") for i, s in enumerate(seeds)])
    values, before = state.columns, None
    try:
        links = store_links(both_ways.unionByName(selves), [], hot, name, path)
        state = with_parts(state, [], hot)
        while True:
            if rounds_left <= 0:
                raise RoundLimitError("papers were still learning what they reach at the round limit")
            for _ in range(ROUNDS_PER_PASS):
                state = _one_round(state, links)
            rounds_left -= ROUNDS_PER_PASS
            state = state.checkpoint()
            # Ranks only rise, so equal sums over all vertices mean that nothing changed.
            after = state.agg(*[F.sum(F.col(c).cast("decimal(38,0)")) for c in values[1:]]).first()
            if after == before:
                return state.select(values), rounds_left
            before = after
    finally:
        drop_links(spark, name, path)


def find_loops(edges: DataFrame, max_rounds: int = MAX_ROUNDS, split_rows: int | None = None, seed: int = 0) -> DataFrame:
    """``(id, loop_id, papers)`` of every vertex that shares a loop with another one.

    Two vertices share a loop if each is reached from the other along ``edges(src, dst)``.  ``loop_id`` is the
    smallest id of the loop and ``papers`` its size.  Repeated edges and edges from a vertex to itself make
    no difference.  Raises ``RoundLimitError`` after ``max_rounds`` rounds instead of returning some of the loops.
    """
    checkpoint_root(edges.sparkSession)
    rng = random.Random(seed)
    left = edges.where("src <> dst").select("src", "dst").distinct().checkpoint()
    settled = []
    while not left.isEmpty():
        state, max_rounds = _spread_ranks(left, [rng.getrandbits(63) for _ in range(RANKS)], max_rounds, split_rows)
        group = F.coalesce(*[F.when(F.col(f"from_{i}") == F.col(f"to_{i}"), F.struct(F.lit(len(settled)).alias("pass"), F.lit(i).alias("i"), F.col(f"from_{i}").alias("top")))
                             for i in range(RANKS)])
        state = state.withColumnRenamed("src", "id").withColumn("group", group).persist(StorageLevel.MEMORY_AND_DISK)
        settled.append(state.where("group is not null").select("id", "group").checkpoint())
        open_ends = with_end_columns(left, state.where("group is null").drop("group"))
        same = reduce(Column.__and__, [F.col(f"src_{way}_{i}") == F.col(f"dst_{way}_{i}") for way in ("from", "to") for i in range(RANKS)])
        left = open_ends.where(same).select("src", "dst").checkpoint()
        state.unpersist()
    if not settled:
        return edges.select(F.col("src").alias("id"), F.col("src").alias("loop_id"), F.lit(0).cast("long").alias("papers")).limit(0)
    members = reduce(DataFrame.unionByName, settled)
    loops = members.groupBy("group").agg(F.min("id").alias("loop_id"), F.count("id").alias("papers")).where("papers > 1") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    return join_small(members, loops, "group", spread="id").select("id", "loop_id", "papers")
