"""Parsing of the stored text files: dump records, edge lists, title maps, numbered files."""

from pyspark.sql import functions as F

from stored_lines import lines_df
from inkline.functions.text import drop_cr, padded_long
from inkline.operators.relational import forward_fill
from inkline.sources import dump as D
from inkline.sources.edges import edge_line_rejects, read_edge_list
from inkline.sources.numbered import pair_numbered_docs, read_numbered_text
from inkline.sources.titles import read_title_map

# A small bibliography dump made up for the test.
DUMP = """#*Joins at scale
#@A. Author
#index1
#%2
#%3

#*When a=b
#index2
#%

#index3
#%9"""


def test_dump_edges_titles_and_rejects(spark):
    lines = lines_df(spark, DUMP)
    edges = {(r["src"], r["dst"]) for r in D.citation_edges(lines).collect()}
    assert edges == {(1, 2), (1, 3), (3, 9)}
    rejects = [(r["line_no"], r["reason"]) for r in D.citation_line_rejects(lines).collect()]
    assert rejects == [(9, "bad_cited_id")]
    titles = {r["id"]: r["title"] for r in D.paper_titles(lines).collect()}
    assert titles == {1: "Joins at scale", 2: "When a=b", 3: "When a=b"}


def test_dump_reset_per_file_crlf_and_untagged_lines(spark):
    a = lines_df(spark, "#index7\r\n#%8\r\n12% of papers\r\n#%x", file="a.txt")
    b = lines_df(spark, "#%5\n#indexq\n#%6\n#Index9\n#%10", file="b.txt")
    lines = a.unionByName(b)
    edges = sorted((r["file"], r["line_no"], r["src"], r["dst"]) for r in D.citation_edges(lines).collect())
    assert edges == [("a.txt", 2, 7, 8)]
    reasons = sorted((r["file"], r["line_no"], r["reason"]) for r in D.citation_line_rejects(lines).collect())
    assert reasons == [("a.txt", 4, "bad_cited_id"), ("b.txt", 1, "no_current_id"),
                       ("b.txt", 3, "bad_source_id"), ("b.txt", 5, "bad_source_id")]
    tags = {(r["file"], r["line_no"]): r["tag"] for r in D.dump_line_tags(lines).collect()}
    assert tags[("a.txt", 3)] is None and tags[("b.txt", 4)] is None and tags[("a.txt", 1)] == "index"


def test_forward_fill_crosses_blocks_but_not_files(spark):
    rows = [("a", i, f"v{i}" if i % 7 == 0 else None) for i in range(1, 60)]
    rows += [("b", i, None) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, x string")
    filled = forward_fill(df, ["file"], "line_no", {"y": F.col("x")}, block_rows=5)
    got = {(r["file"], r["line_no"]): r["y"] for r in filled.collect()}
    for i in range(1, 60):
        want = None if i < 7 else f"v{(i // 7) * 7}"
        assert got[("a", i)] == want
    assert all(got[("b", i)] is None for i in range(1, 10))


def test_current_ids_with_small_blocks_equal_large_blocks(spark):
    lines = lines_df(spark, DUMP + "\n" + DUMP.replace("#index", "#index1"))
    small = sorted(tuple(r) for r in D.dump_current_ids(lines, block_rows=3).collect())
    large = sorted(tuple(r) for r in D.dump_current_ids(lines).collect())
    assert small == large


def test_edge_list_rules(spark):
    text = "1 2\n  3\t4  \n\n# comment\n5  6 7\n8\nx1 2\n9 99999999999999999999\n1 1\n1 2"
    lines = lines_df(spark, text)
    edges = sorted((r["line_no"], r["src"], r["dst"]) for r in read_edge_list(lines).collect())
    assert edges == [(1, 1, 2), (2, 3, 4), (5, 5, 6), (9, 1, 1), (10, 1, 2)]
    rejects = sorted((r["line_no"], r["reason"], r["value"]) for r in edge_line_rejects(lines).collect())
    assert rejects == [(6, "too_few_fields", "8"), (7, "not_integer", "x1 2"),
                       (8, "not_integer", "9 99999999999999999999")]


def test_title_map_last_line_wins_and_keeps_text(spark):
    text = "1=first\n2= padded = with equals \n1=second\n3=\nno separator\nx=bad\n 4 =four\r"
    titles = {r["id"]: r["title"] for r in read_title_map(lines_df(spark, text)).collect()}
    assert titles == {1: "second", 2: " padded = with equals ", 3: "", 4: "four"}


def test_numbered_pairs_are_positional(spark):
    title = lines_df(spark, "1 A\n2 B b\nx3 C", file="title-1.txt")
    detail = lines_df(spark, "7 x", file="detail-1.txt")
    docs = sorted(tuple(r)[2:] for r in pair_numbered_docs(title.unionByName(detail)).collect())
    assert docs == [(1, "A", "x"), (2, "B b", "")]
    texts = sorted((r["id"], r["text"]) for r in read_numbered_text(title).collect())
    assert texts == [(1, "A"), (2, "B b")]


def test_dump_lines_are_picked_without_regular_expressions(spark):
    lines = spark.range(8).select(F.lit("a.txt").alias("file"), F.col("id").alias("line_no"), F.concat(F.lit("#%"), F.col("id").cast("string")).alias("value"))
    for picked in (D.citation_edges(lines), D.paper_titles(lines)):
        plan = picked._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter " in line]
        assert filters and not [line for line in filters if "regexp" in line or "RLIKE" in line]


def test_padded_numbers_and_carriage_returns(spark):
    # Texts made up for the test.
    texts = ["7", " 7\t", "　+7 ", "-7\r", "7 7", "n/a", "", " ", "9223372036854775808", "a\r\r", "\r", "a\rb", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string") \
        .select("i", padded_long("t"), drop_cr("t")).orderBy("i").collect()
    assert [r[1] for r in rows] == [7, 7, 7, -7] + [None] * 9
    assert [r[2] for r in rows] == [None if t is None else t.removesuffix("\r") for t in texts]


def test_an_index_line_without_a_number_ends_the_paper_before_it(spark):
    # Lines made up for the test.
    values = ["#%1", "#index5", "#%6\r", "#% 7 ", "#%n/a", "#indexn/a", "#%8", "#index 9 \r", "#%10"]
    lines = spark.createDataFrame([("a.txt", i, v) for i, v in enumerate(values, 1)], "file string, line_no long, value string")
    for block_rows in (2, 100):
        cites = D.citations_with_reasons(lines, block_rows).orderBy("line_no").drop("file").collect()
        assert [tuple(c) for c in cites] == [
            (1, None, 1, "no_current_id", "#%1"), (3, 5, 6, None, "#%6"), (4, 5, 7, None, "#% 7 "), (5, 5, None, "bad_cited_id", "#%n/a"),
            (7, None, 8, "bad_source_id", "#%8"), (9, 9, 10, None, "#%10")]
