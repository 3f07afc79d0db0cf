"""Jobs over whole papers of the merged bibliography dump.

``paper_records_job`` stores the papers as a table; the other jobs read that table, at a path
that they are given or one that they fill first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.operators.loops import MAX_ROUNDS, find_loops
from inkline.operators.relational import join_small, last_per_key
from inkline.session import scratch_path
from inkline.sinks.files import quarantine
from inkline.sources.dump import paper_records
from inkline.sources.tables import read_table

PAPER_COLUMNS = ["title", "authors", "year", "venue", "abstract", "cites"]


def paper_records_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per paper with title, authors, year, venue, abstract and cited ids; a later record replaces an earlier one.

    Written to ``out/papers``, with records that have no usable id and the reason in ``out/rejects``; ``out`` is
    replaced by a new folder if not given.
    """
    out = out or scratch_path(spark, "papers")
    records = paper_records(read_table(spark, root, "archive_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine(records.where("reason is not null").drop("id"), f"{out}/rejects")
    last_per_key(records.where("reason is null"), ["id"], ["file", "line_no"], PAPER_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/papers")
    records.unpersist()
    return spark.read.parquet(f"{out}/papers")


def citations_between(papers: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` of different papers of the table, ``src`` citing ``dst``."""
    cites = papers.select(F.col("id").alias("src"), F.explode(F.array_distinct("cites")).alias("dst")).where("src <> dst")
    return join_small(cites, papers.select(F.col("id").alias("dst")), "dst", "left_semi", spread="src")


def citation_loops_job(spark: SparkSession, root: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Papers that cite each other in a circle, with the smallest id of the circle and its size."""
    return find_loops(citations_between(paper_records_job(spark, root)), max_rounds)


def author_h_index(spark: SparkSession, root: str) -> DataFrame:
    """Papers, citations and h-index of every author name: ``(author, papers, citations, h_index)``.

    An author's papers are first counted by their number of citations.  The h-index then comes from one row
    for each such number, so the papers of a very common name are never sorted in one task.
    """
    papers = paper_records_job(spark, root)
    cited = citations_between(papers).groupBy(F.col("dst").alias("id")).agg(F.count("src").alias("cited")).persist(StorageLevel.MEMORY_AND_DISK)
    counted = join_small(papers.select("id", F.array_distinct("authors").alias("authors")), cited, "id", "left")
    by_count = counted.select(F.explode("authors").alias("author"), F.coalesce("cited", F.lit(0)).alias("cited")) \
        .groupBy("author", "cited").agg(F.count(F.lit(1)).alias("n"))
    most_first = Window.partitionBy("author").orderBy(F.desc("cited"))
    at_least = by_count.withColumn("at_least", F.sum("n").over(most_first))
    return at_least.groupBy("author").agg(F.sum("n").alias("papers"), F.sum(F.col("n") * F.col("cited")).alias("citations"),
                                          F.max(F.least("cited", "at_least")).alias("h_index"))


def venue_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Impact factor of every venue and year: ``(venue, year, items, citations, impact)``.

    ``items`` are the venue's papers of the two years before, ``citations`` those that they got in the year.
    Venue names are compared in lower case with single spaces.
    """
    papers = paper_records_job(spark, root)
    dated = papers.where("year is not null").select("id", "year", F.regexp_replace(F.lower("venue"), r"(?U)\s+", " ").alias("venue"))
    cites = citations_between(papers).join(dated.select(F.col("id").alias("src"), F.col("year").alias("in_year")), "src")
    of_venues = dated.where("venue is not null").withColumn("in_year", F.explode(F.array(F.col("year") + 1, F.col("year") + 2)))
    items = of_venues.groupBy("venue", "in_year").agg(F.count("id").alias("items"))
    got = of_venues.select("venue", "in_year", F.col("id").alias("dst")).join(cites, ["dst", "in_year"]) \
        .groupBy("venue", "in_year").agg(F.count("src").alias("citations"))
    years = dated.select(F.col("year").alias("in_year")).distinct()
    return items.join(F.broadcast(years), "in_year", "left_semi").join(got, ["venue", "in_year"], "left").select(
        "venue", F.col("in_year").alias("year"), "items", F.coalesce("citations", F.lit(0)).alias("citations"),
        (F.coalesce("citations", F.lit(0)) / F.col("items")).alias("impact"))
