"""Forum pages: extraction, planning, keyword filters, de-duplication, numbering, order."""

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest

from inkline.operators import topics as T
from inkline.plans.forum_jobs import link_details
from inkline.sources import html as H

# Listing and topic pages made up for the test.
LISTING = """<table class="olt"><tr><td>Topic</td></tr>
<tr><td><a href=" /t/1 "> Room &amp; board </a></td></tr>
<tr><td><a href="/t/2">二手书</a></td></tr>
<tr><td>deleted</td></tr>
<tr><td><a href="/t/1">Room again</a></td></tr></table>"""
TOPIC_1 = """<div class="topic-doc"><h3><span>u1</span><span>2019-10-01 08:00:00</span></h3>
<div class="topic-content"><p>Near <b>campus</b><br></p></div></div>"""
TOPIC_2 = """<div class="topic-doc"><h3><span>u2</span><span>2019-10-02 09:30:00</span></h3>
<div class="link-rec"> Book list </div></div>"""
T0 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def forum(spark, filter_words=None, group="g"):
    groups = spark.createDataFrame([(group, 0, 100, filter_words, None)],
                                   "group_name string, start_offset int, topic_limit int, filter_words string, "
                                   "exclude_words string")
    url = f"https://forum.example.org/group/{group}/discussion?start=0&limit=100"
    listing = spark.createDataFrame([(10, url, T0, LISTING)], "page_id long, url string, fetched_at timestamp, html string")
    topics = spark.createDataFrame([(20, "/t/1", T0, TOPIC_1), (21, "/t/2", T0, TOPIC_2)],
                                   "page_id long, url string, fetched_at timestamp, html string")
    plan = T.page_plan(groups, listing)
    joined = link_details(H.listing_links_all(listing), topics)
    return groups, plan, joined


def report_rows(spark, words):
    groups, plan, joined = forum(spark, words)
    rep = T.topic_report(plan, joined, T.crawl_keywords(groups))
    return sorted((r["index"], r["link"], r["title"], r["detail"]) for r in rep.collect())


def test_listing_rows_and_rejects():
    rows = H.listing_rows(LISTING)
    assert rows == [(1, "Room & board", "/t/1", None), (2, "二手书", "/t/2", None), (3, None, None, "no_anchor"),
                    (4, "Room again", "/t/1", None)]
    assert H.listing_rows("<p>sign in</p>") == [] and H.listing_rows(None) == []


def test_topic_fields_and_reasons():
    assert H.topic_fields(TOPIC_1) == ("2019-10-01 08:00:00", "Near campus", None)
    assert H.topic_fields(TOPIC_2) == ("2019-10-02 09:30:00", "Book list", None)
    assert H.topic_fields('<div class="topic-doc"><h3><span>a</span></h3></div>')[2] == "no_time"
    near_miss = '<div class="topic-doc"><h3><span>a</span><span>2020-1-2 3:4:5</span></h3></div>' \
                '<div class="topic-content clearfix">x</div>'
    assert H.topic_fields(near_miss) == ("2020-1-2 3:4:5", None, "no_detail")
    assert H.topic_fields(None) == (None, None, "no_time")


def test_post_time_in_zone_and_bad_times(spark):
    pages = spark.createDataFrame(
        [(1, "/a", TOPIC_1), (2, "/b", TOPIC_1.replace("2019-10-01", "2019-02-30")),
         (3, "/c", TOPIC_1.replace("2019-10-01 08:00:00", "yesterday 10:00"))],
        "page_id long, url string, html string")
    got = {r["page_id"]: (r["reason"], r["post_time"]) for r in H.topic_details_all(pages).collect()}
    assert got[1][0] is None
    assert got[1][1].replace(tzinfo=dt.timezone.utc).timestamp() == 1569888000
    assert got[2][0] == "bad_time" and got[3][0] == "bad_time"


def test_report_without_keywords(spark):
    assert report_rows(spark, None) == [(1, "/t/1", "Room & board", "Near campus"), (2, "/t/2", "二手书", "Book list")]


def test_keywords_are_case_sensitive_and_filter_before_dedup(spark):
    assert [r[1] for r in report_rows(spark, "campus")] == ["/t/1"]
    assert report_rows(spark, "Campus") == []
    assert report_rows(spark, " again ,, ") == [(1, "/t/1", "Room again", "Near campus")]


def test_page_plan_cases(spark):
    groups = spark.createDataFrame([("a", 0, 30, None, None), ("b", 50, 250, None, None), ("c", 300, 250, None, None)],
                                   "group_name string, start_offset int, topic_limit int, filter_words string, "
                                   "exclude_words string")
    listing = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp, html string")
    plan = sorted((r["group_name"], r["page_no"], r["start"], r["size"]) for r in T.page_plan(groups, listing).collect())
    assert plan == [("a", 1, 0, 30), ("b", 1, 50, 100), ("b", 2, 150, 100)]


def test_numbering_counts_and_newest_order(spark):
    groups, plan, joined = forum(spark)
    rep = T.topic_report(plan, joined, T.crawl_keywords(groups))
    counts = sorted((r["page_no"] or 0, r["topics"]) for r in T.topic_counts(groups, plan, rep).collect())
    assert counts == [(0, 2), (1, 2)]
    newest = [(r["rank"], r["link"]) for r in T.newest_topics(rep).orderBy("rank").collect()]
    assert newest == [(1, "/t/2"), (2, "/t/1")]
    glob = T.topic_report(plan, joined, T.crawl_keywords(groups), scope="global")
    assert glob.count() == 2


def test_crawl_keywords_never_hold_empty_items(spark):
    groups = spark.createDataFrame([("a", " room, sublet ,单间,, near", None), ("b", "  ", "")],
                                   "group_name string, filter_words string, exclude_words string")
    got = {r["group_name"]: (r["filter_list"], r["exclude_list"]) for r in T.crawl_keywords(groups).collect()}
    assert got == {"a": (["room", "sublet", "单间", "near"], []), "b": ([], [])}


def test_text_with_bare_signs_comments_and_repeated_attributes():
    row = lambda title: f'<table class="olt" class="z"><tr><td>head</td></tr><tr><td><a href="u">{title}</a></td></tr></table>'
    titles = {"I <3 cats": "I <3 cats", "a < b": "a < b", "one<!-- x -->two": "one", "plain": "plain"}
    assert {t: H.listing_rows(row(t))[0][1] for t in titles} == titles


@pytest.mark.parametrize("parse", [H._links_batches, H._topic_batches])
def test_large_batches_of_pages_are_parsed_in_slices(parse):
    n = 2000
    page = LISTING + "x" * 40_000
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(["u"] * n), pa.array([page] * n)], ["page_id", "url", "html"])
    tracemalloc.start()
    found = [set(out.column("page_id").to_pylist()) for out in parse(iter([batch]))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set().union(*found) == set(range(n))
    assert peak < 16 << 20
