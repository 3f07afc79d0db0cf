"""Forum jobs: from stored listing and topic pages to the per-group topic report.

Only the pages a job needs reach the Python HTML parser: the stored fetch of
each planned listing page, and the latest fetch of each listed topic link.
Those selections are semi-joins that run before ``mapInArrow``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.functions.text import flatten_newlines
from inkline.operators import topics as T
from inkline.operators.relational import spread_group_positions
from inkline.plans.doc_jobs import DOC_COLUMNS
from inkline.session import scratch_path
from inkline.sinks.files import append_table, overwrite_partition, quarantine, write_lines_per_key
from inkline.sources import html as H
from inkline.sources.numbered import pair_numbered_docs
from inkline.sources.tables import read_table
from inkline.sources.textfiles import read_ordered_lines

TZ = "Asia/Shanghai"


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "crawl_groups"), read_table(spark, root, "listing_pages"),
            read_table(spark, root, "topic_pages"))


def link_details(links_all: DataFrame, topic_pages: DataFrame, tz: str = TZ) -> DataFrame:
    """Listing rows joined to their latest topic page; only those pages are parsed."""
    links = links_all.where(F.col("reason").isNull()).drop("reason")
    urls = links.select(F.col("link").alias("url")).distinct()
    candidates = topic_pages.join(urls, "url", "left_semi")
    chosen = T.latest_fetch(candidates).select("page_id")
    parsed = H.topic_details_all(candidates.join(chosen, "page_id", "left_semi"), tz)
    return T.join_topic_details(links, candidates, parsed)


class ForumRun:
    """The shared plan of the report jobs: page plan, parsed links and their details."""

    def __init__(self, spark: SparkSession, root: str, tz: str = TZ):
        self.groups, listing, topic_pages = _tables(spark, root)
        self.keywords = T.crawl_keywords(self.groups)
        self.plan = T.page_plan(self.groups, listing).persist(StorageLevel.MEMORY_AND_DISK)
        stored = self.plan.where(F.col("stored_page_id").isNotNull()).select(
            F.col("stored_page_id").alias("page_id")).distinct()
        self.links_all = H.listing_links_all(listing.join(stored, "page_id", "left_semi")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        self.joined = link_details(self.links_all, topic_pages, tz).persist(StorageLevel.MEMORY_AND_DISK)

    def topics(self) -> DataFrame:
        return T.planned_topics(self.plan, self.joined)

    def report(self, scope: str = "page") -> DataFrame:
        return T.topic_report(self.plan, self.joined, self.keywords, scope)

    def rejects(self) -> DataFrame:
        """Listing rows without an anchor and links without a usable topic page."""
        return (self.links_all.where(F.col("reason").isNotNull()).select("page_id", "pos", "reason")
                .unionByName(self.joined.where(F.col("reason").isNotNull()).select("page_id", "pos", "reason")))


def page_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages to read per group, with the stored fetch of each."""
    groups, listing, _ = _tables(spark, root)
    return T.page_plan(groups, listing)


def crawl_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    """Each group's filter and exclusion settings as keyword lists."""
    return T.crawl_keywords(read_table(spark, root, "crawl_groups"))


def extract_topic_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Topic rows of every stored listing page; anchor-less rows quarantined."""
    links = H.listing_links_all(read_table(spark, root, "listing_pages")).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine(links.where(F.col("reason").isNotNull()).select("page_id", "pos", "reason"),
               scratch_path(spark, "listing_rejects"))
    return links.where(F.col("reason").isNull()).drop("reason")


def extract_topic_details_job(spark: SparkSession, root: str, tz: str = TZ) -> DataFrame:
    """Post time and detail of every stored topic page; unusable pages quarantined."""
    details = H.topic_details_all(read_table(spark, root, "topic_pages"), tz).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine(details.where(F.col("reason").isNotNull()).select("page_id", "url", "reason", "post_time_str"),
               scratch_path(spark, "topic_rejects"))
    return details.where(F.col("reason").isNull()).drop("reason")


def topic_page_rejects_job(spark: SparkSession, root: str, tz: str = TZ) -> DataFrame:
    """Topic pages whose post time or detail cannot be extracted, with the reason."""
    return H.topic_page_rejects(read_table(spark, root, "topic_pages"), tz)


def join_topic_details_job(spark: SparkSession, root: str, tz: str = TZ) -> DataFrame:
    """Every listed topic with its stored topic page's details; links without one quarantined."""
    _, listing, topic_pages = _tables(spark, root)
    joined = link_details(H.listing_links_all(listing), topic_pages, tz).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine(joined.where(F.col("reason").isNotNull()).select("page_id", "pos", "link", "reason"),
               scratch_path(spark, "link_rejects"))
    return joined.where(F.col("reason").isNull()).drop("reason")


def keyword_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Planned topics holding any of their group's filter keywords (all if it has none)."""
    run = ForumRun(spark, root)
    kept = T.keyword_filter(run.topics(), run.keywords, "filter_list")
    return kept.select("group_name", "page_id", "pos", "title", "link", "detail")


def exclude_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Planned topics without any of their group's exclusion keywords."""
    run = ForumRun(spark, root)
    kept = T.keyword_filter(run.topics(), run.keywords, "exclude_list", keep_matches=False)
    return kept.select("group_name", "page_id", "pos", "title", "link", "detail")


def topic_report_job(spark: SparkSession, root: str, report_date: dt.date | None = None, out: str | None = None) -> DataFrame:
    """The topic report of every group, newest post first.

    Writes ``out/report``, of which only the partition of ``report_date`` (today) is replaced, the rejects and the
    per-page counts; ``out`` is by default a new folder.
    """
    run = ForumRun(spark, root)
    report = run.report().persist(StorageLevel.MEMORY_AND_DISK)
    out = out or scratch_path(spark, "topic_report")
    quarantine(run.rejects(), f"{out}/rejects")
    day = (report_date or dt.datetime.now(dt.timezone.utc).date()).isoformat()
    overwrite_partition(T.report_order(report.withColumn("report_date", F.lit(day))), f"{out}/report",
                        "report_date")
    T.topic_counts(run.groups, run.plan, report).write.mode("overwrite").parquet(f"{out}/counts")
    return T.report_order(report)


#: The last day of each month from January to July 2026.
BACKFILL_DATES = [dt.date(2026, month + 1, 1) - dt.timedelta(days=1) for month in range(1, 8)]
BACKFILL_COLUMNS = ["group_name", "position", "title", "link", "post_time", "detail"]


def dated_reports(groups: DataFrame, listing: DataFrame, topic_pages: DataFrame, dates: Sequence[dt.date], tz: str = TZ) -> DataFrame:
    """The report of each date from what had been fetched by its end: ``(report_date, group_name, position, ...)``.

    Every page is parsed once, however many dates it counts for.
    """
    plan = T.planned_pages(groups).join(T.fetches_on(listing, dates), "url").select("report_date", "group_name", "page_no", "page_id") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    links = H.extract_topic_links(listing.join(plan.select("page_id").distinct(), "page_id", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    listed = topic_pages.join(links.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    chosen = T.fetches_on(listed, dates).withColumnsRenamed({"url": "link", "page_id": "topic_page_id"}).persist(StorageLevel.MEMORY_AND_DISK)
    parsed = H.extract_topic_details(listed.join(chosen.select(F.col("topic_page_id").alias("page_id")).distinct(), "page_id", "left_semi"), tz)
    details = parsed.select(F.col("page_id").alias("topic_page_id"), "post_time", "detail")
    topics = plan.join(links, "page_id").join(chosen, ["report_date", "link"]).join(details, "topic_page_id")
    kept = T.keyword_filter(topics, T.crawl_keywords(groups))
    of_date = T.dedup_links(kept.withColumn("group_name", F.struct("report_date", "group_name"))).withColumn("group_name", F.col("group_name.group_name"))
    order = [F.desc("post_time"), F.asc("page_no"), F.asc("pos")]
    placed = spread_group_positions(of_date, ["report_date", "group_name"], order)
    return placed.withColumn("position", F.col("position").cast("int")).select("report_date", *BACKFILL_COLUMNS)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Stored reports in reading order."""
    stored = spark.read.parquet(path).where("position is not null")
    return stored.select("report_date", *BACKFILL_COLUMNS).orderBy("report_date", "group_name", "position")


def topic_report_backfill(spark: SparkSession, root: str, dates: Sequence[dt.date] = tuple(BACKFILL_DATES), out: str | None = None) -> DataFrame:
    """Past topic reports, each from the pages fetched by the end of its date; read back in reading order.

    The table at ``out`` (by default a new folder) is partitioned by ``report_date``.  Only the given dates are
    replaced; a date without topics is stored as one row without a position, so that it replaces an earlier report too.
    """
    out = out or scratch_path(spark, "topic_reports")
    reports = dated_reports(*_tables(spark, root), dates).persist(StorageLevel.MEMORY_AND_DISK)
    asked = spark.createDataFrame([(d,) for d in dates], "report_date date")
    empty = asked.join(reports, "report_date", "left_anti")
    stored = reports.unionByName(empty, allowMissingColumns=True)
    overwrite_partition(stored.repartitionByRange("report_date", "group_name", "position")
                        .sortWithinPartitions("report_date", "group_name", "position"), out, "report_date")
    return read_reports(spark, out).where(F.col("report_date").isin(*dates))


def topics_global_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The topic report with links de-duplicated across all pages of a group."""
    return ForumRun(spark, root).report(scope="global")


def topic_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Report topics per planned page and per group."""
    run = ForumRun(spark, root)
    return T.topic_counts(run.groups, run.plan, run.report())


def newest_topics_job(spark: SparkSession, root: str) -> DataFrame:
    """All groups' report topics numbered newest first, ties in crawl order."""
    return T.newest_topics(ForumRun(spark, root).report())


def numbered_lines_of(report: DataFrame) -> DataFrame:
    """``(group_name, index, title_line, detail_line)``: one line per topic in each file."""
    idx = F.col("index").cast("string")
    return report.select("group_name", "index",
                         F.concat(idx, F.lit(" "), flatten_newlines(F.coalesce("title", F.lit("")))).alias("title_line"),
                         F.concat(idx, F.lit(" "), flatten_newlines(F.coalesce("detail", F.lit("")))).alias("detail_line"))


def write_numbered_files(lines: DataFrame, path: str) -> None:
    """Per group a title file and a detail file, lines in index order: ``path/<kind>/group_name=<g>/``."""
    for kind in ("title", "detail"):
        write_lines_per_key(lines, "group_name", ["index"], F.col(f"{kind}_line"), f"{path}/{kind}")


def write_numbered_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The report written as paired numbered title and detail files per group."""
    lines = numbered_lines_of(ForumRun(spark, root).report()).persist(StorageLevel.MEMORY_AND_DISK)
    write_numbered_files(lines, scratch_path(spark, "numbered_text"))
    return lines


def read_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of ``write_numbered_files`` as ``(file, line_no, value)`` with ``<kind>-<group>.txt`` names."""
    parts = []
    for kind in ("title", "detail"):
        lines = read_ordered_lines(spark, f"{path}/{kind}", partitions="group_name string")
        parts.append(lines.select(F.concat(F.lit(f"{kind}-"), F.col("group_name"), F.lit(".txt")).alias("file"),
                                  "line_no", "value"))
    return parts[0].unionByName(parts[1])


def report_docs_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Report to numbered files to stored documents; each topic comes back as one document."""
    out = scratch_path(spark, "report_roundtrip")
    write_numbered_files(numbered_lines_of(ForumRun(spark, root).report()), f"{out}/files")
    docs = pair_numbered_docs(read_numbered_files(spark, f"{out}/files")).persist(StorageLevel.MEMORY_AND_DISK)
    append_table(docs.select(*DOC_COLUMNS), f"{out}/store")
    return docs.select(F.regexp_extract("file", r"^title-(.*)\.txt\z", 1).alias("group_name"), "id", "title",
                       "detail")
