"""Tolerance-gated delta PageRank, for one graph or many keyed graphs at once.

The rule:

1. every edge weighs ``1 / out-degree(src)``, repeats and self-loops counted;
2. every vertex starts with ``rank = delta = reset``;
3. each round only vertices with ``delta > tol`` send ``delta * weight`` along
   their out-edges; every vertex's new delta is ``(1 - reset) * received``
   (0 if nothing came) and is added to its rank; a delta at or under ``tol``
   is never forwarded or saved up;
4. stop when no vertex sends; dangling vertices pass nothing on;
5. multiply every rank by ``N / sum(rank)`` (per graph).

With ``group_cols`` every group (for example a neighbourhood ``center``) is an
independent graph; state is keyed by ``(group, id)``.

Execution.  Repeated edges are merged into one weighted edge, and every
vertex gets a self row, so a round is one join of the state with the links
followed by one aggregate on the target: the state is read once per round
and rounds chain linearly in one plan.  The state holds only the vertices
touched in the current pass: at the end of a pass their received deltas are
set aside, only the senders go on, and a vertex's rank is the reset value
plus all deltas it received, so late rounds move only the active frontier.  Links are hash-partitioned by
``(group, src)`` once, into a table with ``spark.sql.shuffle.partitions``
buckets under the checkpoint folder, which is removed at the end: a
bucketed scan reports its hash partitioning (a checkpoint does not, and a
persisted plan is re-planned every round), and the message aggregate leaves
the state hash-partitioned the same way, so inside a pass each round
shuffles only the partially aggregated messages and the links never move.  After a few rounds the state is checkpointed to the
session's checkpoint folder, which cuts the plan and bounds what a lost
executor recomputes; then the senders are counted, the only value brought to
the driver.  Extra rounds after convergence are exact no-ops.

A survey paper may cite a large share of all papers.  The links of such a source are cut
into parts that lie in different buckets, and each round copies the source's state row, not
its links, to all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.operators.messages import combine_messages
from inkline.operators.relational import hot_keys, join_split
from inkline.session import checkpoint_root, scratch_path

TOLERANCE = 0.01
RESET = 0.15
MAX_ROUNDS = 500
# Rounds chained in one plan between checkpoints.
ROUNDS_PER_PASS = 8


class RoundLimitError(RuntimeError):
    """Raised instead of returning partial ranks when the round limit is reached."""


def merged_edges(edges: DataFrame, g: list[str]) -> DataFrame:
    """``(group..., src, dst, n)`` with parallel edges counted."""
    if "n" in edges.columns:
        return edges.select(*g, "src", "dst", F.col("n").cast("double").alias("n"))
    return edges.groupBy(*g, "src", "dst").agg(F.count(F.lit(1)).cast("double").alias("n"))


def weighted_edges(merged: DataFrame, g: list[str], hot: DataFrame | None) -> DataFrame:
    """``(group..., src, dst, w)`` with w = multiplicity / out-degree; ``hot`` sources are split."""
    deg = merged.groupBy(*g, "src").agg(F.sum("n").alias("deg"))
    joined = merged.join(deg, [*g, "src"]) if hot is None else join_split(merged, deg, [*g, "src"], hot, "dst")
    return joined.select(*g, "src", "dst", (F.col("n") / F.col("deg")).alias("w"))


def _one_round(state: DataFrame, links: DataFrame, g: list[str], tol: float, damp: float) -> DataFrame:
    """One round as a single join and aggregate over the vertices touched in this pass.

    ``state`` holds ``(group..., src, acc, delta)``: the deltas a vertex has
    received in this pass and its latest delta.  ``links`` holds every weighted
    edge plus one self row per vertex; the self row carries ``acc`` forward,
    edges carry messages from senders.  A vertex that receives its first
    message joins the state.  Adding zeros keeps the sums exact, so a round
    after convergence changes nothing.

    If links are split, the state also holds each vertex's number of ``parts``.
    """
    carried = F.when(F.col("self"), F.col("acc")).otherwise(F.lit(0.0)).alias("acc")
    message = F.when(F.col("self"), F.lit(0.0)).otherwise(F.col("delta") * F.col("w")).alias("got")
    parts = [F.col("dst_parts").alias("parts")] if "part" in links.columns else []

    def combine(m: Column) -> Column:
        return F.struct(F.sum(m["acc"]).alias("acc"), F.sum(m["got"]).alias("got"), *[F.max(m["parts"]).alias("parts") for _ in parts])

    told = combine_messages(join_links(state, links, g), F.struct(carried, message, *parts), combine,
                            F.col("self") | (F.col("delta") > tol), g)
    got = F.lit(damp) * F.col("value.got")
    return told.select(*g, F.col("id").alias("src"), (F.col("value.acc") + got).alias("acc"), got.alias("delta"),
                       *["value.parts" for _ in parts])


def write_links(edges: DataFrame, verts: DataFrame, g: list[str], name: str, path: str,
                split_rows: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Weighted edges plus one self row per vertex, stored by ``store_links``, and the sources that are split."""
    merged = merged_edges(edges, g).persist(StorageLevel.MEMORY_AND_DISK)
    hot = hot_keys(merged, [*g, "src"], split_rows)
    all_links = (weighted_edges(merged, g, hot).select(*g, "src", "dst", "w", F.lit(False).alias("self"))
                 .unionByName(verts.select(*g, F.col("id").alias("src"), F.col("id").alias("dst"),
                                           F.lit(0.0).alias("w"), F.lit(True).alias("self"))))
    links = store_links(all_links, g, hot, name, path)
    merged.unpersist()
    return links, hot


def store_links(links: DataFrame, g: list[str], hot: DataFrame | None, name: str, path: str) -> DataFrame:
    """Store ``(group..., src, dst, ..., self)`` as table ``name`` in ``path``, bucketed by ``(group, src)``.

    There are as many buckets as shuffle partitions; with any other number the rounds would deal the links out again.
    With ``hot`` sources, buckets also go by ``part``, so that the links of such a source lie in several, and
    ``dst_parts`` says how many parts the target has.
    """
    spark = links.sparkSession
    keys = [*g, "src"]
    if hot is not None:
        of_dst = F.broadcast(hot.select(*g, F.col("src").alias("dst"), F.col("parts").alias("dst_parts")))
        part = F.when(F.col("self"), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1)))).cast("int")
        links = (links.join(F.broadcast(hot), keys, "left").withColumn("part", part).drop("parts")
                 .join(of_dst, [*g, "dst"], "left").withColumn("dst_parts", F.coalesce("dst_parts", F.lit(1))))
        keys.append("part")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out by bucket first, each task writes one file.
    links.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    return spark.table(name)


def join_links(state: DataFrame, links: DataFrame, g: list[str]) -> DataFrame:
    """Join the state with stored links; if links are split, each state row goes to all ``parts`` of its vertex.

    Each task looks its links up in its own share of the state: nothing is broadcast by way of the driver, and
    the links are not sorted again in every round.
    """
    if "part" not in links.columns:
        return state.hint("shuffle_hash").join(links, [*g, "src"])
    copies = state.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return copies.hint("shuffle_hash").join(links, [*g, "src", "part"])


def with_parts(state: DataFrame, g: list[str], hot: DataFrame | None) -> DataFrame:
    """Add each vertex's number of ``parts`` if links are split."""
    if hot is None:
        return state
    return state.join(F.broadcast(hot), [*g, "src"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))


def drop_links(spark: SparkSession, name: str, path: str) -> None:
    """Remove the links table with its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def delta_pagerank(vertices: DataFrame, edges: DataFrame, group_cols: Sequence[str] = (),
                   tol: float = TOLERANCE, reset: float = RESET, max_rounds: int = MAX_ROUNDS,
                   rounds_per_pass: int = ROUNDS_PER_PASS, split_rows: int | None = None) -> DataFrame:
    """Ranks ``(group..., id, rank)`` of every vertex.

    ``vertices`` holds ``(group..., id)``; ``edges`` holds ``(group..., src,
    dst)`` and optionally a multiplicity ``n``.  Every edge endpoint must be a
    vertex of the same group.  Rounds run ``rounds_per_pass`` at a time in
    one plan; the state is then checkpointed and its senders counted.  A source with too many links
    for one task (more than ``split_rows``, if given) has them dealt out to several.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    g = list(group_cols)
    damp = 1.0 - reset

    verts = vertices.select(*g, "id").distinct().checkpoint(eager=True)
    n_verts = verts.count()
    state = verts.select(*g, F.col("id").alias("src"), F.lit(0.0).alias("acc"), F.lit(reset).alias("delta"))
    senders = n_verts if reset > tol else 0
    received: list[DataFrame] = []
    rounds = 0
    name, path = f"pagerank_links_{uuid.uuid4().hex[:12]}", scratch_path(spark, "pagerank_links")
    try:
        links, hot = write_links(edges, verts, g, name, path, split_rows)
        state = with_parts(state, g, hot)
        while senders > 0:
            if rounds >= max_rounds:
                raise RoundLimitError(f"PageRank still had {senders} senders after {rounds} rounds")
            step = state
            for _ in range(rounds_per_pass):
                step = _one_round(step, links, g, tol, damp)
            rounds += rounds_per_pass
            done = step.checkpoint(eager=True)
            received.append(done.where(F.col("acc") != 0).select(*g, "src", "acc"))
            state = done.where(F.col("delta") > tol).select(*g, "src", F.lit(0.0).alias("acc"), *state.columns[len(g) + 2:])
            senders = state.count()
    finally:
        drop_links(spark, name, path)
    gained = verts.select(*g, F.col("id").alias("src"), F.lit(0.0).alias("acc"))
    for part in received:
        gained = gained.unionByName(part)
    ranks = gained.groupBy(*g, F.col("src").alias("id")).agg(
        (F.lit(reset) + F.sum("acc")).alias("rank"))
    if g:
        totals = ranks.groupBy(*g).agg(F.count(F.lit(1)).alias("__n"), F.sum("rank").alias("__total"))
        out = ranks.join(totals, g).select(
            *g, "id", (F.col("rank") * F.col("__n") / F.col("__total")).alias("rank"))
    else:
        row = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("t")).first()
        scale = (row["n"] / row["t"]) if row["n"] else 1.0
        out = ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))
    return out
