"""Sinks read back by their sources, word-cloud weights, term counts, document batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from inkline.operators.weights import han_bigram_tokens, label_weights, term_frequencies
from inkline.plans.doc_jobs import export_batch
from inkline.sinks.files import write_encoded_lines_per_key, write_id_sets, write_rank_files
from inkline.sources.textfiles import read_encoded_lines, read_id_sets, read_ordered_lines, read_rank_files


def test_line_numbers_survive_many_splits(spark, tmp_dir):
    path = os.path.join(tmp_dir, "lines")
    spark.range(20000).select(F.format_string("line %d", "id").alias("value")).coalesce(1).write.text(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_ordered_lines(spark, path).select("line_no", "value").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20000
    assert all(r["value"] == f"line {r['line_no'] - 1}" for r in got)


def test_rank_files_round_trip_exact_doubles(spark, tmp_dir):
    rows = [(1, 10, 1.0e-5, 2), (1, 11, 2.382055562263746, 1), (2, 12, 1.0, 1), (1, 13, 0.1 + 0.2, 3)]
    ranks = spark.createDataFrame(rows, "center long, id long, rank double, position int")
    write_rank_files(ranks, os.path.join(tmp_dir, "r"))
    back = sorted(tuple(r) for r in read_rank_files(spark, os.path.join(tmp_dir, "r")).collect())
    assert back == [(1, 1, 11, 2.382055562263746), (1, 2, 10, 1.0e-5), (1, 3, 13, 0.1 + 0.2), (2, 1, 12, 1.0)]


def test_id_sets_round_trip(spark, tmp_dir):
    ids = spark.createDataFrame([(1, 5), (1, 123456789012), (2, 7)], "center long, id long")
    write_id_sets(ids, os.path.join(tmp_dir, "ids"))
    text = open([os.path.join(r, f) for r, _, fs in os.walk(os.path.join(tmp_dir, "ids", "center=2"))
                 for f in fs if f.startswith("part")][0]).read()
    assert text == "7 "
    assert sorted(tuple(r) for r in read_id_sets(spark, os.path.join(tmp_dir, "ids")).collect()) == \
        [(1, 5), (1, 123456789012), (2, 7)]


def test_gbk_lines_keep_chinese_and_spaces(spark, tmp_dir):
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    rows = [(1, 1, "1 4.9 图算法  研究 "), (1, 2, "2 2.5 "), (2, 1, '3 0.1 a "quoted", title')]
    df = spark.createDataFrame(rows, "center long, position int, value string")
    path = os.path.join(tmp_dir, "gbk")
    write_encoded_lines_per_key(df, "center", ["position"], F.col("value"), path, "GBK")
    raw = open([os.path.join(r, f) for r, _, fs in os.walk(os.path.join(path, "center=1"))
                for f in fs if f.startswith("part")][0], "rb").read()
    assert raw.decode("gbk") == "1 4.9 图算法  研究 \n2 2.5 \n"
    back = sorted((r["center"], r["line_no"], r["value"]) for r in
                  read_encoded_lines(spark, path, "GBK", partitions="center bigint").collect())
    assert back == [(1, 1, rows[0][2]), (1, 2, rows[1][2]), (2, 1, rows[2][2])]


def test_label_weights_last_position_wins_and_sizes(spark):
    rows = [(7, 1, 4.9, 1, "Graph mining"), (7, 2, 2.5, 2, "Streams"), (7, 3, 1.2, 3, "Streams  "),
            (7, 4, 0.8, 4, "图算法")]
    titled = spark.createDataFrame(rows, "center long, id long, rank double, position int, title string")
    got = {r["label"]: (r["weight"], r["size"]) for r in label_weights(titled).collect()}
    assert got["Graph mining"][0] == 4 and got["Streams"][0] == 1 and got["图算法"][0] == 0
    assert got["Graph mining"][1] == pytest.approx(42) and got["Streams"][1] == pytest.approx(27)
    assert got["图算法"][1] == pytest.approx(12)


def test_tokens_and_top_terms(spark):
    df = spark.createDataFrame([("Graph-mining of 图算法研究, graph x 2024",), ("图",), (None,)], "t string")
    toks = [r[0] for r in df.select(han_bigram_tokens("t")).collect()]
    assert toks[0] == ["graph", "mining", "of", "图算", "算法", "法研", "研究", "graph", "x", "2024"]
    assert toks[1] == ["图"]
    top = [(r["position"], r["token"], r["n"]) for r in term_frequencies(df, "t", top=3).collect()]
    assert top == [(1, "graph", 2), (2, "2024", 1), (3, "mining", 1)]


def test_export_writes_crlf_and_null(spark, tmp_dir):
    docs = spark.createDataFrame([("a", "A"), ("b", None), ("c", "")], "oid string, title string")
    path = os.path.join(tmp_dir, "batch_no=1")
    export_batch(docs.coalesce(1), path)
    export_batch(docs.coalesce(1), path)
    files = [f for f in os.listdir(path) if f.startswith("part")]
    text = b"".join(open(os.path.join(path, f), "rb").read() for f in files)
    assert sorted(text.split(b"\r\n")) == sorted([b"A", b"null", b"", b""])


def test_bucket_numbers(spark):
    from inkline.functions.time import bucket_end, bucket_no
    ts = [dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 1, 0, 19, 59, 999999, tzinfo=dt.timezone.utc),
          dt.datetime(2026, 1, 1, 0, 20, tzinfo=dt.timezone.utc), dt.datetime(2025, 12, 31, 23, 59, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    got = [(r[0], r[1]) for r in df.select(bucket_no("t"), F.unix_seconds(bucket_end(bucket_no("t")))).collect()]
    assert [g[0] for g in got] == [1, 1, 2, 0]
    assert got[0][1] == int(dt.datetime(2026, 1, 1, 0, 20, tzinfo=dt.timezone.utc).timestamp())


def test_forward_maximum_matching(spark):
    from inkline.operators.weights import han_dictionary, segmented_tokens
    # Titles made up for the test: 图算法 and 研究 recur, so they become dictionary words.
    df = spark.createDataFrame([(1, "图算法研究 Graph"), (2, "图算法 研究"), (3, "新图算法 研究法")], "id long, t string")
    words = {r["word"] for r in han_dictionary(df, "id", "t").collect()}
    assert {"图算法", "研究", "图算", "算法"} <= words and "新图" not in words
    got = {}
    for r in segmented_tokens(df, "id", "t", han_dictionary(df, "id", "t")).collect():
        got.setdefault(r["id"], []).append(r["token"])
    assert sorted(got[1]) == sorted(["图算法", "研究", "graph"])
    assert sorted(got[3]) == sorted(["新", "图算法", "研究", "法"])


def test_gbk_check_rejects_unencodable_titles(spark):
    from inkline.plans.dump_jobs import gbk_encodable
    df = spark.createDataFrame([("图算法",), ("plain",), ("emoji \U0001F600",), ("",), ("鿿",)], "t string")
    assert [r[0] for r in df.select(gbk_encodable("t")).collect()] == [True, True, False, True, False]


def test_long_and_mixed_dictionary_words_are_found(spark):
    from inkline.operators.weights import segmented_tokens
    df = spark.createDataFrame([(1, "基于人工神经网络模型的X光图像 Deep12学习"), (2, None)], "id long, t string")
    words = spark.createDataFrame([("人工",), ("人工神经网络模型",), ("x光",), ("图像",), ("de",), ("12学习",)], "word string")
    got = sorted(r.token for r in segmented_tokens(df, "id", "t", words).collect())
    assert got == sorted(["基", "于", "人工神经网络模型", "的", "x光", "图像", "deep12", "学", "习"])
