"""Forum topic report: plan listing pages, pick stored fetches, filter, de-duplicate, number, order.

Every step is a DataFrame operation.  Listing pages hold at most 100 topics,
so the per-page window (de-duplication by link) is bounded; numbering across
a group's pages is done from per-page counts (one row per page) instead of a
window over the whole group, because one group may hold half of all pages.
The global newest-first order is a range-partitioned sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkline.functions.text import contains_any, keyword_list
from inkline.operators.relational import global_positions, last_per_key

LISTING_URL_PREFIX = "https://forum.example.org/group/"
PAGE_SIZE = 100


def crawl_keywords(groups: DataFrame) -> DataFrame:
    """``(group_name, filter_list, exclude_list)``: comma lists, stripped, empties dropped."""
    return groups.select("group_name", keyword_list("filter_words").alias("filter_list"),
                         keyword_list("exclude_words").alias("exclude_list"))


def listing_url(group: str = "group_name", start: str = "start", size: str = "size",
                prefix: str = LISTING_URL_PREFIX) -> F.Column:
    return F.concat(F.lit(prefix), F.col(group), F.lit("/discussion?start="), F.col(start).cast("string"),
                    F.lit("&limit="), F.col(size).cast("string"))


def latest_fetch(pages: DataFrame, key: str = "url") -> DataFrame:
    """Per ``key``: the page_id of the latest fetch, ties broken by the larger page_id."""
    return last_per_key(pages, [key], ["fetched_at", "page_id"], ["page_id"])


def planned_pages(groups: DataFrame, prefix: str = LISTING_URL_PREFIX) -> DataFrame:
    """Listing pages to read per group, numbered from 1.

    A limit of at most 100 is one page of that size; a larger limit is pages of
    100 at start, start+100, ... below the limit (none when start >= limit).
    """
    s, lim = F.col("start_offset"), F.col("topic_limit")
    starts = (F.when(lim <= PAGE_SIZE, F.array(s))
              .when(s >= lim, F.array().cast("array<int>"))
              .otherwise(F.sequence(s, lim - 1, F.lit(PAGE_SIZE))))
    size = F.when(lim <= PAGE_SIZE, lim).otherwise(F.lit(PAGE_SIZE))
    plan = groups.select("group_name", size.alias("size"), F.posexplode(starts).alias("i", "start"))
    plan = plan.select("group_name", (F.col("i") + 1).cast("int").alias("page_no"),
                       F.col("start").cast("int").alias("start"), F.col("size").cast("int").alias("size"))
    return plan.withColumn("url", listing_url(prefix=prefix))


def page_plan(groups: DataFrame, listing_pages: DataFrame, prefix: str = LISTING_URL_PREFIX) -> DataFrame:
    """The planned pages of every group with the stored fetch of each URL."""
    stored = latest_fetch(listing_pages).withColumnRenamed("page_id", "stored_page_id")
    return planned_pages(groups, prefix).join(stored, "url", "left").select(
        "group_name", "page_no", "start", "size", "url", "stored_page_id")


def fetches_on(pages: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """``(report_date, url, page_id)``: each URL's latest fetch before the end of each date in UTC.

    A fetch counts from its own day until the next fetch of the URL, so all dates are answered by one
    pass over the pages.
    """
    by_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    spans = pages.select("url", "page_id", "fetched_at", F.lead("fetched_at").over(by_time).alias("replaced_at"))
    ends = F.array(*[F.struct(F.lit(d).alias("report_date"), F.lit(day_end(d)).alias("end")) for d in dates])
    current = F.filter(ends, lambda e: (F.col("fetched_at") < e["end"])
                       & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= e["end"])))
    return spans.select("url", "page_id", F.inline(current)).select("report_date", "url", "page_id")


def day_end(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def join_topic_details(links: DataFrame, topic_pages: DataFrame, details_all: DataFrame) -> DataFrame:
    """Listing rows with their topic page's details; ``reason`` says why a row has none.

    ``details_all`` holds every topic page's extraction with its reject reason.
    The chosen page of a link is its latest fetch.
    """
    chosen = latest_fetch(topic_pages).select(F.col("url").alias("link"),
                                              F.col("page_id").alias("topic_page_id"))
    d = details_all.select(F.col("page_id").alias("topic_page_id"), "post_time_str", "post_time",
                           "detail", F.col("reason").alias("__page_reason"))
    j = links.join(chosen, "link", "left").join(d, "topic_page_id", "left")
    reason = (F.when(F.col("topic_page_id").isNull(), F.lit("no_topic_page"))
              .when(F.col("__page_reason").isNotNull(), F.concat(F.lit("topic_page_"), F.col("__page_reason"))))
    return j.select("page_id", "pos", "title", "link", "topic_page_id", "post_time_str", "post_time",
                    "detail", reason.alias("reason"))


def planned_topics(plan: DataFrame, joined: DataFrame) -> DataFrame:
    """Usable topic rows of every planned page's stored fetch, with the group and page number."""
    p = plan.where(F.col("stored_page_id").isNotNull()).select(
        "group_name", "page_no", F.col("stored_page_id").alias("page_id"))
    return p.join(joined.where(F.col("reason").isNull()).drop("reason"), "page_id")


def concat_topics(*parts: DataFrame) -> DataFrame:
    """Bag union of topic rows from several pages: a link listed on two pages appears twice."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyword_filter(topics: DataFrame, keywords: DataFrame, list_col: str = "filter_list",
                   keep_matches: bool = True) -> DataFrame:
    """Keep rows whose title or detail contains any keyword of their group (all rows if it has none).

    With ``keep_matches=False`` the matching rows are dropped instead.
    """
    k = keywords.select("group_name", F.col(list_col).alias("__kw"))
    j = topics.join(k, "group_name")
    hit = contains_any("__kw", "title", "detail")
    cond = (F.size("__kw") == 0) | hit if keep_matches else ~((F.size("__kw") > 0) & hit)
    return j.where(cond).drop("__kw")


def dedup_links(topics: DataFrame, scope: str = "page") -> DataFrame:
    """Keep the first row per link by position: within each page, or across a group's pages."""
    keys = ["group_name", "page_no", "link"] if scope == "page" else ["group_name", "link"]
    w = Window.partitionBy(*keys).orderBy("page_no", "pos")
    return topics.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def number_topics(topics: DataFrame) -> DataFrame:
    """``index`` from 1 per group in (page_no, pos) order, from per-page counts."""
    in_page = Window.partitionBy("group_name", "page_no").orderBy("pos")
    numbered = topics.withColumn("__k", F.row_number().over(in_page))
    pages = topics.groupBy("group_name", "page_no").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("group_name").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.select("group_name", "page_no",
                         F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    return numbered.join(pages, ["group_name", "page_no"]).withColumn(
        "index", (F.col("__before") + F.col("__k")).cast("int")).drop("__k", "__before")


REPORT_COLUMNS = ["group_name", "index", "page_no", "pos", "title", "link", "post_time_str", "post_time",
                  "detail"]


def topic_report(plan: DataFrame, joined: DataFrame, keywords: DataFrame, scope: str = "page") -> DataFrame:
    """Filtered, de-duplicated, numbered topics of every group (see module docs)."""
    kept = keyword_filter(planned_topics(plan, joined), keywords)
    return number_topics(dedup_links(kept, scope)).select(*REPORT_COLUMNS)


def report_order(report: DataFrame) -> DataFrame:
    """Rows sorted for reading: newest post first, then crawl order."""
    return report.orderBy(F.desc("post_time"), "page_no", "pos", "group_name")


def topic_counts(groups: DataFrame, plan: DataFrame, report: DataFrame) -> DataFrame:
    """Kept topics per planned page (0 when none) plus a per-group total with page_no NULL."""
    per_page = report.groupBy("group_name", "page_no").agg(F.count(F.lit(1)).alias("topics"))
    pages = plan.select("group_name", "page_no").join(per_page, ["group_name", "page_no"], "left")
    totals = groups.select("group_name").join(
        report.groupBy("group_name").agg(F.count(F.lit(1)).alias("topics")), "group_name", "left")
    return pages.select("group_name", "page_no", F.coalesce("topics", F.lit(0)).cast("long").alias("topics")) \
        .unionByName(totals.select("group_name", F.lit(None).cast("int").alias("page_no"),
                                   F.coalesce("topics", F.lit(0)).cast("long").alias("topics")))


def newest_topics(report: DataFrame) -> DataFrame:
    """All groups' topics with ``rank`` 1.. by post_time descending, ties in crawl order."""
    order = [F.desc("post_time"), F.asc("group_name"), F.asc("page_no"), F.asc("pos")]
    ranked = global_positions(report.select("group_name", "index", "page_no", "pos", "link", "post_time"),
                              order, name="rank")
    return ranked.select("rank", "group_name", "index", "link", "post_time")
