"""Property tests: parsing random dumps and edge lists equals a line-by-line Python reader."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from inkline.sources import dump as D
from inkline.sources.edges import edge_line_rejects, read_edge_list

DUMP_LINES = st.sampled_from(["#index1", "#index2", "#index 3 ", "#indexq", "#%4", "#%", "#%x", "#% 5",
                              "#*T", "#*", "", "12% of it", "#@a", "#index99999999999999999999", "#%6\r"])
EDGE_LINES = st.sampled_from(["1 2", " 3\t4 ", "5  6 7", "8", "", "# c", "x1 2", "9 x", "1 1",
                              "99999999999999999999 1", "\t", "-3 +4"])


def as_int(s):
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) and -2 ** 63 <= int(s) < 2 ** 63 else None


def read_dump(files):
    """Reads the files the way the rules say, one line at a time."""
    edges, rejects = [], []
    for name, lines in files.items():
        current = None
        for n, raw in enumerate(lines, 1):
            v = raw[:-1] if raw.endswith("\r") else raw
            if v.startswith("#index"):
                current = v[6:].strip()
            elif v.startswith("#%"):
                dst = as_int(v[2:].strip())
                src = as_int(current) if current is not None else None
                if current is None:
                    rejects.append((name, n, "no_current_id"))
                elif src is None:
                    rejects.append((name, n, "bad_source_id"))
                elif dst is None:
                    rejects.append((name, n, "bad_cited_id"))
                else:
                    edges.append((name, n, src, dst))
    return sorted(edges), sorted(rejects)


def frame(spark, files):
    rows = [(f, i, v) for f, lines in files.items() for i, v in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["a.txt", "b.txt", "c.txt"]), st.lists(DUMP_LINES, min_size=1, max_size=25),
                       min_size=1), st.integers(min_value=2, max_value=9))
def test_dump_parsing_matches_line_reader(spark, files, block_rows):
    df = frame(spark, files)
    want_edges, want_rejects = read_dump(files)
    got = D.citations_with_reasons(df, block_rows=block_rows).collect()
    assert sorted((r["file"], r["line_no"], r["src"], r["dst"]) for r in got if r["reason"] is None) == want_edges
    assert sorted((r["file"], r["line_no"], r["reason"]) for r in got if r["reason"]) == want_rejects


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EDGE_LINES, min_size=1, max_size=30))
def test_edge_lines_are_edges_skips_or_rejects(spark, lines):
    df = frame(spark, {"e.txt": lines})
    edges = {r["line_no"]: (r["src"], r["dst"]) for r in read_edge_list(df).collect()}
    rejects = {r["line_no"]: r["reason"] for r in edge_line_rejects(df).collect()}
    for n, v in enumerate(lines, 1):
        t = v.strip()
        if not t or t.startswith("#"):
            assert n not in edges and n not in rejects
            continue
        f = t.split()
        if len(f) < 2:
            assert rejects[n] == "too_few_fields"
        elif as_int(f[0]) is None or as_int(f[1]) is None:
            assert rejects[n] == "not_integer"
        else:
            assert edges[n] == (as_int(f[0]), as_int(f[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50), st.sampled_from([0.5, 1.25, 1.25000000001, 2.0])),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
       st.integers(min_value=1, max_value=7))
def test_positions_equal_a_plain_sort(spark, rows, parts):
    from pyspark.sql import functions as F

    from inkline.operators.relational import global_positions, rank_order, spread_group_positions

    df = spark.createDataFrame(rows, "center long, id long, rank double").repartition(parts)
    got = {(r["center"], r["id"]): r["position"] for r in spread_group_positions(df, ["center"], rank_order()).collect()}
    for c in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == c), key=lambda r: (-round(r[2], 9), r[1]))
        assert [got[(c, r[1])] for r in ordered] == list(range(1, len(ordered) + 1))
    everything = global_positions(df, [F.col("center").asc(), *rank_order()]).orderBy("position").collect()
    assert [r["position"] for r in everything] == list(range(1, len(rows) + 1))
    assert [(r["center"], r["id"]) for r in everything] == \
        [(r[0], r[1]) for r in sorted(rows, key=lambda r: (r[0], -round(r[2], 9), r[1]))]
