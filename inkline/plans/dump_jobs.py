"""Bibliography-dump jobs: line tags, citation edges, paper titles, ranks with titles, weights.

The dump is read in (file, line_no) order through a blocked forward fill, so
records that straddle task boundaries still see their current id and title.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from inkline.operators.graph import graph_vertices
from inkline.operators.pagerank import delta_pagerank
from inkline.operators.weights import (count_tokens, label_weights, segmented_tokens, term_frequencies)
from inkline.plans.common import attach_titles, centers_of, edges_of, one_center, rank_neighbourhoods
from inkline.plans.graph_jobs import DEFAULT_CENTER
from inkline.session import scratch_path
from inkline.sinks.files import (append_table, quarantine, write_edge_list, write_encoded_lines_per_key,
                                 write_titled_rank_files)
from inkline.sources import dump as D
from inkline.sources.edges import classify_edge_lines
from inkline.sources.tables import read_table
from inkline.sources.textfiles import read_encoded_lines


def _dump(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_lines")


def dump_line_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Every dump line with its tag and payload."""
    return D.dump_line_tags(_dump(spark, root))


def dump_current_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Every dump line with the latest paper id and title at or before it in its file."""
    return D.dump_current_ids(_dump(spark, root))


def citation_line_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Citation lines of the dump that cannot become an edge, with the reason."""
    return D.citation_line_rejects(_dump(spark, root))


def dump_edges(spark: SparkSession, root: str) -> DataFrame:
    """``(src, dst)`` of the dump's citation edges, persisted for repeated walks."""
    return D.citation_edges(_dump(spark, root)).select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)


def citation_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """Citation edges of the dump; rejects quarantined, edges appended to the edge store and written as text."""
    cites = D.citations_with_reasons(_dump(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    out = scratch_path(spark, "citation_edges")
    quarantine(cites.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "value"),
               f"{out}/rejects")
    edges = cites.where(F.col("reason").isNull()).select("file", "line_no", "src", "dst")
    append_table(edges.select("src", "dst"), f"{out}/edge_store")
    write_edge_list(edges, f"{out}/edge_list")
    return edges


def write_edge_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Dump edges written as ``src dst`` text, read back with the edge-list rules, counted per pair."""
    edges = D.citation_edges(_dump(spark, root))
    path = scratch_path(spark, "edge_list")
    write_edge_list(edges, path)
    back = classify_edge_lines(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.lit(0).cast("long").alias("line_no"), "value"))
    return back.where(F.col("kind") == "edge").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def paper_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """One title per paper id; ``#index`` lines with a non-numeric id are quarantined."""
    dump = _dump(spark, root)
    quarantine(D.index_line_rejects(dump), scratch_path(spark, "index_rejects"))
    return D.paper_titles(dump)


def _titled_requests(spark: SparkSession, root: str, centers: DataFrame) -> DataFrame:
    ranked, _ = rank_neighbourhoods(edges_of(spark, root), centers)
    titled = attach_titles(ranked, D.paper_titles(_dump(spark, root)))
    return titled.select("center", "id", "rank", "position", "title")


def titled_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every requested neighbourhood's ranks with titles from the dump; ``id rank title`` files per center."""
    titled = _titled_requests(spark, root, centers_of(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    write_titled_rank_files(titled, scratch_path(spark, "titled_ranks"))
    return titled


def dump_ego_pagerank(spark: SparkSession, root: str, center: int = DEFAULT_CENTER) -> DataFrame:
    """From the dump alone: one paper's ranked two-hop neighbourhood with titles, all vertices."""
    dump = _dump(spark, root)
    ranked, _ = rank_neighbourhoods(dump_edges(spark, root), one_center(spark, center))
    titled = attach_titles(ranked, D.paper_titles(dump)).select("center", "id", "rank", "position", "title")
    titled = titled.persist(StorageLevel.MEMORY_AND_DISK)
    write_titled_rank_files(titled, scratch_path(spark, "dump_ego_ranks"))
    return titled


def dump_graph_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of the whole dump citation graph, titled from the dump ('' without a record)."""
    dump = _dump(spark, root)
    edges = dump_edges(spark, root)
    ranks = delta_pagerank(graph_vertices(edges), edges)
    return ranks.join(D.paper_titles(dump), "id", "left").select(
        "id", "rank", F.coalesce("title", F.lit("")).alias("title"))


def label_weights_job(spark: SparkSession, root: str, center: int = DEFAULT_CENTER,
                      multiplier: float = 1.0) -> DataFrame:
    """Word-cloud labels, integer weights and sizes of one neighbourhood's titled ranks."""
    titled = _titled_requests(spark, root, one_center(spark, center))
    return label_weights(titled, multiplier).select("label", "weight", "size")


def label_weights_requests(spark: SparkSession, root: str) -> DataFrame:
    """Word-cloud labels, weights and sizes for every requested neighbourhood."""
    titled = _titled_requests(spark, root, centers_of(spark, root))
    return label_weights(titled).select("center", "label", "weight", "size")


@F.pandas_udf(BooleanType())
def gbk_encodable(s: pd.Series) -> pd.Series:
    """Whether each text can be written in GBK (a vectorised check over an Arrow batch)."""
    def ok(t):
        try:
            t.encode("gbk")
            return True
        except UnicodeEncodeError:
            return False
    return s.map(ok)


GBK = "GBK"


def read_titled_ranks_gbk(spark: SparkSession, root: str) -> DataFrame:
    """Titled ranks written as GBK ``id rank title`` lines per center and read back intact.

    Rows whose title GBK cannot encode are quarantined and get no line.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    titled = _titled_requests(spark, root, centers_of(spark, root)).withColumn(
        "__ok", gbk_encodable(F.col("title"))).persist(StorageLevel.MEMORY_AND_DISK)
    out = scratch_path(spark, "titled_gbk")
    quarantine(titled.where(~F.col("__ok")).select("center", "id", F.lit("not_gbk").alias("reason"), "title"),
               f"{out}/rejects")
    line = F.concat(F.col("id").cast("string"), F.lit(" "), F.col("rank").cast("string"), F.lit(" "),
                    F.col("title"))
    write_encoded_lines_per_key(titled.where("__ok"), "center", ["position"], line, f"{out}/lines", GBK)
    back = read_encoded_lines(spark, f"{out}/lines", GBK, partitions="center bigint")
    parts = F.split("value", " ", 3)
    return back.select("center", "line_no", F.get(parts, 0).cast("long").alias("id"),
                       F.get(parts, 1).cast("double").alias("rank"),
                       F.coalesce(F.get(parts, 2), F.lit("")).alias("title"))


def title_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The 600 most frequent title words over one title per paper of the dump."""
    return term_frequencies(D.paper_titles(_dump(spark, root)), "title")


def segmented_title_cloud(spark: SparkSession, root: str, top: int = 600,
                          dictionary: DataFrame | None = None) -> DataFrame:
    """Word-cloud term counts of paper titles with a dictionary-based Chinese segmenter.

    ``dictionary`` has a column ``word``, by default the table ``segmenter_words``; its
    longest word sets how far matches reach.  Tokens of two or more characters are
    counted, the ``top`` most frequent reported.
    """
    titles = D.paper_titles(_dump(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    words = read_table(spark, root, "segmenter_words") if dictionary is None else dictionary
    return count_tokens(segmented_tokens(titles, "id", "title", words), top)
