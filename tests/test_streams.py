"""Streams restart from their checkpoint without losing or repeating input, and equal the batch answer."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stored_lines import lines_df
from inkline.sources import dump as D
from inkline.streaming import jobs as S

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def docs(spark, rows):
    return spark.createDataFrame(rows, "oid string, id long, title string, detail string, created_at timestamp, "
                                       "inserted_at timestamp")


def test_dump_stream_equals_batch_across_restart(spark, tmp_dir):
    # Three dump files made up for the test; the second one arrives after a restart.
    files = {"a.txt": "#index1\n#%2\n#%3", "b.txt": "#%9\n#index4\n#%1\n#%x", "c.txt": "#index5\n#%5"}
    land, out, ckpt = (os.path.join(tmp_dir, p) for p in ("land", "out", "ckpt"))
    frames = {f: lines_df(spark, t, file=f) for f, t in files.items()}
    for phase in (["a.txt", "c.txt"], ["b.txt"]):
        for f in phase:
            frames[f].drop("file").coalesce(1).write.mode("append").parquet(os.path.join(land, f"file={f}"))
        S.citation_edges_stream(spark, land, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "edges"))
                 .select("file", "line_no", "src", "dst").collect())
    everything = frames["a.txt"].unionByName(frames["b.txt"]).unionByName(frames["c.txt"])
    want = sorted(tuple(r) for r in D.citation_edges(everything).collect())
    assert got == want
    rejects = {r["reason"] for r in spark.read.parquet(os.path.join(out, "rejects")).collect()}
    assert rejects == {"no_current_id", "bad_cited_id"}


def test_title_export_late_rows_and_restart(spark, tmp_dir):
    land, out, ckpt = (os.path.join(tmp_dir, p) for p in ("land", "out", "ckpt"))
    minute = dt.timedelta(minutes=1)
    first = docs(spark, [("o1", 1, "A", "d", T0 + 5 * minute, T0 + 6 * minute),
                         ("o2", 2, None, "d", T0 + 25 * minute, T0 + 26 * minute)])
    late = docs(spark, [("o3", 3, "B", "d", T0 + 7 * minute, T0 + 300 * minute),
                        ("o4", 1, "A", "d", T0 + 5 * minute, T0 + 400 * minute)])
    for phase in (first, late):
        phase.write.mode("append").parquet(land)
        for q in S.title_export_stream(spark, land, out, ckpt, trigger=None):
            q.awaitTermination()
    lines = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "lines"))
                   .select("oid", F.col("batch_no").cast("long"), "line").collect())
    assert lines == [("o1", 1, "A"), ("o2", 2, "null"), ("o3", 1, "B"), ("o4", 1, "A")]
    batch1 = os.path.join(out, "text", "batch_no=1")
    text = b"".join(open(os.path.join(batch1, f), "rb").read() for f in os.listdir(batch1) if f.startswith("part"))
    assert sorted(text.split(b"\r\n")[:-1]) == [b"A", b"A", b"B"] and text.endswith(b"\r\n")


def test_bucket_stream_routes_by_creation_time(spark, tmp_dir):
    land, out, ckpt = (os.path.join(tmp_dir, p) for p in ("land", "out", "ckpt"))
    minute = dt.timedelta(minutes=1)
    docs(spark, [("o1", 1, "A", "", T0 + 39 * minute, T0 + 3000 * minute)]).write.parquet(land)
    S.bucket_collections_stream(spark, land, out, ckpt).awaitTermination()
    S.bucket_collections_stream(spark, land, out, ckpt).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["batch_no"] == 2
    assert rows[0]["window_start"].replace(tzinfo=dt.timezone.utc) == T0 + 20 * minute


def test_topic_page_stream_restarts_without_repeats(spark, tmp_dir):
    # Two topic pages made up for the test; the second lands after a restart.
    page = ('<div class="topic-doc"><h3><span>u</span><span>{t}</span></h3>'
            '<div class="topic-content">body {n}</div></div>')
    land, out, ckpt = (os.path.join(tmp_dir, p) for p in ("land", "out", "ckpt"))
    rows = [(1, "/t/1", T0, page.format(t="2026-01-02 03:04:05", n=1)),
            (2, "/t/2", T0, page.format(t="2026-02-30 03:04:05", n=2)),
            (3, "/t/3", T0, page.format(t="2026-1-2 3:4:5", n=3))]
    schema = "page_id long, url string, fetched_at timestamp, html string"
    for phase in (rows[:2], rows[2:]):
        spark.createDataFrame(phase, schema).coalesce(1).write.mode("append").parquet(land)
        S.topic_details_stream(spark, land, out, ckpt).awaitTermination()
    details = sorted((r["page_id"], r["detail"]) for r in spark.read.parquet(os.path.join(out, "details")).collect())
    assert details == [(1, "body 1"), (3, "body 3")]
    rejects = [(r["page_id"], r["reason"]) for r in spark.read.parquet(os.path.join(out, "rejects")).collect()]
    assert rejects == [(2, "bad_time")]


def test_one_alert_for_each_topic_across_restarts(spark, tmp_dir):
    # Groups, listings and topic pages made up for the test.
    groups = spark.createDataFrame([("a", "red, blue", "spam"), ("b", None, " "), ("b/c", "blue", None)], "group_name string, filter_words string, exclude_words string")
    schema = "page_id long, url string, fetched_at timestamp, html string"
    day = dt.timedelta(days=1)

    def listing(n, when, group, *topics):
        rows = "".join(f'<tr><td><a href="/t/{t}">{title}</a></td></tr>' for t, title in topics)
        return n, f"https://forum.example.org/group/{group}/discussion?start=0&limit=100", T0 + when * day, f'<table class="olt"><tr></tr>{rows}</table>'

    def topic(n, when, detail):
        return n, f"/t/{n}", T0 + when * day, f'<div class="topic-doc"><h3><span>u</span><span>2026-01-02 03:04:05</span></h3><div class="topic-content">{detail}</div></div>'

    phases = [
        ([listing(1, 1, "a", (1, "red"), (2, "x"), (3, "red spam"), (4, "red")), listing(2, 2, "b", (1, "x")), listing(3, 3, "A", (1, "red"))],
         [topic(1, 4, "x"), topic(2, 2, "x"), topic(3, 2, "x")]),
        ([listing(4, 5, "a", (1, "red"), (2, "now blue")), listing(5, 6, "b/c", (5, "x"))], [topic(4, 6, "spam"), topic(5, 5, "blue"), topic(1, 6, "red")]),
    ]
    land, out, ckpt = (os.path.join(tmp_dir, p) for p in ("land", "out", "ckpt"))
    for listings, topics in phases:
        for name, rows in (("listings", listings), ("topics", topics)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(land, name))
        for _ in range(2):
            S.topic_alerts_stream(spark, groups, f"{land}/listings", f"{land}/topics", out, ckpt).awaitTermination()
    alerts = sorted((r.group_name, r.link, (r.alert_at.replace(tzinfo=dt.timezone.utc) - T0).days) for r in spark.read.parquet(out).collect())
    assert alerts == [("a", "/t/1", 4), ("a", "/t/2", 5), ("b", "/t/1", 4), ("b", "/t/5", 6), ("b/c", "/t/5", 6)]
