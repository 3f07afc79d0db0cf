"""Pieces shared by the end-to-end jobs: inputs, neighbourhood ranking, titles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.operators.graph import EgoGraphs
from inkline.operators.pagerank import delta_pagerank
from inkline.operators.relational import join_small, rank_order, spread_group_positions
from inkline.sources.edges import edge_pairs
from inkline.sources.tables import read_table, request_centers


def edges_of(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ``(src, dst)`` edges of the edge-list table, persisted for repeated walks."""
    return edge_pairs(read_table(spark, root, "edge_lines")).persist(StorageLevel.MEMORY_AND_DISK)


def centers_of(spark: SparkSession, root: str) -> DataFrame:
    return request_centers(read_table(spark, root, "rank_requests"))


def one_center(spark: SparkSession, center: int) -> DataFrame:
    return spark.createDataFrame([(int(center),)], "center long")


def rank_neighbourhoods(edges: DataFrame, centers: DataFrame) -> tuple[DataFrame, EgoGraphs]:
    """``(center, id, rank, position)`` of each center's induced two-hop subgraph, ranked on its own."""
    ego = EgoGraphs(edges, centers)
    ranks = delta_pagerank(ego.vertices, ego.induced_edges.withColumnRenamed("edges", "n"), ["center"])
    ranked = spread_group_positions(ranks, ["center"], rank_order()).select(
        "center", "id", "rank", F.col("position").cast("int").alias("position"))
    return ranked, ego


def attach_titles(rows: DataFrame, titles: DataFrame, default: str | None = "") -> DataFrame:
    """Left join of ``titles(id, title)``; the title table is first cut to the ids present."""
    ids = rows.select("id").distinct()
    needed = join_small(titles, ids, "id", "left_semi")
    out = rows.join(needed, "id", "left")
    if default is not None:
        out = out.withColumn("title", F.coalesce("title", F.lit(default)))
    return out
