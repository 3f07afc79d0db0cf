"""The forum report jobs against a plain-Python version of the same rules over the stored tables.

Page parsing is checked separately against regular expressions; here both
sides share it, and everything after parsing (plan, fetch choice, filters,
de-duplication, numbering, counts, order) is computed again row by row.
"""

import datetime as dt
import os
import re
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from inkline.plans import forum_jobs as J
from inkline.sources.html import listing_rows, topic_fields

SCALES = ["sf0.001", "odd"]


def table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def keywords(s):
    return [k.strip() for k in (s or "").split(",") if k.strip()]


def latest(df, key):
    best = {}
    for r in df.itertuples(index=False):
        k = getattr(r, key)
        cand = (r.fetched_at, r.page_id)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, r)
    return {k: v[1] for k, v in best.items()}


def parse_time(s):
    m = re.fullmatch(r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)", s or "")
    if not m:
        return None
    try:
        local = dt.datetime(*map(int, m.groups()), tzinfo=ZoneInfo("Asia/Shanghai"))
    except ValueError:
        return None
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_report(root, scope="page", until=None):
    groups, listing, topics = table(root, "crawl_groups"), table(root, "listing_pages"), table(root, "topic_pages")
    if until is not None:
        listing, topics = (t[pd.to_datetime(t.fetched_at, utc=True) < until] for t in (listing, topics))
    stored = latest(listing, "url")
    chosen = latest(topics, "url")
    out = []
    for g in groups.itertuples(index=False):
        s, lim = int(g.start_offset), int(g.topic_limit)
        starts = [s] if lim <= 100 else list(range(s, lim, 100))
        size = lim if lim <= 100 else 100
        words = keywords(g.filter_words)
        kept = []
        for page_no, start in enumerate(starts, 1):
            url = f"https://forum.example.org/group/{g.group_name}/discussion?start={start}&limit={size}"
            if url not in stored:
                continue
            seen = set()
            for pos, title, link, reason in listing_rows(stored[url].html):
                if reason or link not in chosen:
                    continue
                page = chosen[link]
                time_str, detail, why = topic_fields(page.html)
                post_time = parse_time(time_str)
                if why or post_time is None:
                    continue
                if words and not any(w in title or w in detail for w in words):
                    continue
                key = link if scope == "global" else (page_no, link)
                if key in seen or (scope == "global" and link in {k[5] for k in kept}):
                    continue
                seen.add(key)
                kept.append((g.group_name, page_no, pos, title, link, link, time_str, post_time, detail))
        for i, k in enumerate(kept, 1):
            out.append((k[0], i, k[1], k[2], k[3], k[4], k[6], k[7], k[8]))
    return out


def spark_rows(df):
    rows = []
    for r in df.collect():
        t = tuple(r)
        rows.append(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in t))
    return sorted(rows, key=lambda x: (x[0], x[1]))


@pytest.mark.parametrize("scale", SCALES)
def test_report_and_global_dedup(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert spark_rows(J.topic_report_job(spark, root)) == sorted(brute_report(root), key=lambda x: (x[0], x[1]))
    assert spark_rows(J.topics_global_dedup(spark, root)) == sorted(brute_report(root, "global"),
                                                                     key=lambda x: (x[0], x[1]))


def reading_order(r):
    return (-r[7].timestamp(), r[2], r[3], r[0].encode())


@pytest.mark.parametrize("scale", SCALES)
def test_report_is_in_reading_order_and_replaces_its_date(spark, scale, tmp_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = [(r[0], r[1]) for r in sorted(brute_report(root), key=reading_order)]
    for day in (dt.date(2026, 8, 1), dt.date(2026, 8, 2), dt.date(2026, 8, 1)):
        assert [(r.group_name, r["index"]) for r in J.topic_report_job(spark, root, day, tmp_dir).collect()] == want
    stored = spark.read.parquet(f"{tmp_dir}/report").groupBy("report_date").count().collect()
    assert {r[0]: r[1] for r in stored} == {dt.date(2026, 8, 1): len(want), dt.date(2026, 8, 2): len(want)}


@pytest.mark.parametrize("scale", SCALES)
def test_backfilled_reports(spark, scale, tmp_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)

    def expected(dates):
        rows = []
        for day in dates:
            until = pd.Timestamp(day, tz="UTC") + pd.Timedelta(days=1)
            by_group = {}
            for r in sorted(brute_report(root, until=until), key=reading_order):
                by_group.setdefault(r[0], []).append(r)
            rows += [(day, g, i, r[4], r[5], r[7], r[8]) for g in sorted(by_group, key=str.encode) for i, r in enumerate(by_group[g], 1)]
        return rows

    def plain(df):
        return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()]

    assert plain(J.topic_report_backfill(spark, root, out=f"{tmp_dir}/reports")) == expected(J.BACKFILL_DATES)
    before = {f: os.stat(f).st_mtime_ns for d in os.scandir(f"{tmp_dir}/reports") if d.is_dir() for f in map(lambda e: e.path, os.scandir(d))}
    early, late = dt.date(2026, 1, 1), J.BACKFILL_DATES[3]
    assert plain(J.topic_report_backfill(spark, root, [early, late], f"{tmp_dir}/reports")) == expected([early, late])
    kept = [f for f in before if str(late) not in f]
    assert kept and all(os.stat(f).st_mtime_ns == before[f] for f in kept)
    assert plain(J.read_reports(spark, f"{tmp_dir}/reports")) == expected(sorted({early, *J.BACKFILL_DATES}))


def test_date_without_topics_replaces_an_earlier_report(spark, tmp_dir):
    root, path, day = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), f"{tmp_dir}/reports", dt.date(2025, 1, 1)
    stale = spark.createDataFrame([(day, "g", 1, "t", "l", dt.datetime(2025, 1, 1), "d")], "report_date date, group_name string, position int, "
                                  "title string, link string, post_time timestamp, detail string")
    stale.write.partitionBy("report_date").parquet(path)
    assert J.topic_report_backfill(spark, root, [day], path).count() == J.read_reports(spark, path).count() == 0


def test_link_inside_other_tags_of_its_cell():
    page = '<table class="olt"><tr></tr><tr><td><b><a href=" /t/1 ">One</a></b><a href="/t/2">Two</a></td></tr><tr><td></td><td><a href="/x">x</a></td></tr></table>'
    assert listing_rows(page) == [(1, "One", "/t/1", None), (2, None, None, "no_anchor")]


@pytest.mark.parametrize("scale", SCALES)
def test_counts_and_newest(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rep = brute_report(root)
    counts = {}
    for r in rep:
        counts[(r[0], r[2])] = counts.get((r[0], r[2]), 0) + 1
        counts[(r[0], None)] = counts.get((r[0], None), 0) + 1
    got = {(r["group_name"], r["page_no"]): r["topics"] for r in J.topic_counts_job(spark, root).collect()}
    assert all(got[k] == v for k, v in counts.items())
    assert all(v == 0 for k, v in got.items() if k not in counts)
    order = sorted(rep, key=lambda r: (-r[7].timestamp(), r[0].encode(), r[2], r[3]))
    want = [(i, r[0], r[1]) for i, r in enumerate(order, 1)]
    newest = sorted((r["rank"], r["group_name"], r["index"]) for r in J.newest_topics_job(spark, root).collect())
    assert newest == want


def regex_listing_rows(html):
    """Topic rows by regular expressions; enough for the well-formed stored listing pages."""
    rows = []
    for table_html in re.findall(r'<table class="olt">(.*?)</table>', html or "", re.S):
        rows += re.findall(r"<tr[^>]*>(.*?)</tr>", table_html, re.S)
    out = []
    import html as h
    for pos, tr in enumerate(rows[1:], 1):
        first_td = re.search(r"<td[^>]*>(.*?)</td>", tr, re.S)
        a = re.match(r'\s*<a href="([^"]*)"[^>]*>([^<]*)', first_td.group(1)) if first_td else None
        out.append((pos, h.unescape(a.group(2)).strip(), h.unescape(a.group(1)).strip()) if a else (pos, None, None))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_listing_parser_agrees_with_regex(scale):
    listing = table(os.path.join(os.environ["TEST_DATA_DIR"], scale), "listing_pages")
    for page in listing.itertuples(index=False):
        got = [(p, t, l) for p, t, l, _ in listing_rows(page.html)]
        assert got == regex_listing_rows(page.html)
