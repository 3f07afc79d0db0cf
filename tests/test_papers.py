"""Whole papers, loops, related papers and author and venue figures against plain versions."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from compare import data_dir
from inkline.operators.loops import find_loops
from inkline.operators.pagerank import RoundLimitError
from inkline.operators.related import related_papers
from inkline.plans import paper_jobs
from inkline.plans.graph_jobs import related_papers_job
from inkline.sources.dump import paper_records
from inkline.sources.edges import edge_pairs
from inkline.sources.tables import read_table
from stored_lines import lines_df

SCALES = ["sf0.001", "odd"]


def whole_number(text):
    text = text.strip()
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63 else None


def plain_records(lines):
    """Records (first line number, reason, id, title, authors, year, venue, abstract, cites) of one file's lines in order."""
    records, title, record = [], "", []
    for number, value in [*lines, (None, "")]:
        value = value.removesuffix("\r")
        if value.strip():
            tag = "index" if value.startswith("#index") else value[1] if re.match(r"#[*@tc%!]", value) else None
            payload = value[1 + len(tag):] if tag else value
            title = payload if tag == "*" else title
            record.append((number, tag, payload, title))
        elif record:
            first = {tag: payload for _, tag, payload, _ in reversed(record) if tag}
            paper_id = whole_number(first["index"]) if "index" in first else None
            start = next((n for n, tag, _, _ in record if tag == "!"), None)
            year = first.get("t", "").strip()
            records.append((
                record[0][0], None if paper_id is not None else "bad_id" if "index" in first else "no_id", paper_id,
                next((t for _, tag, _, t in record if tag == "index"), ""), [a.strip() for a in first.get("@", "").split(",") if a.strip()],
                int(year) if re.fullmatch("[0-9]{4}", year) else None, first.get("c", "").strip() or None,
                None if start is None else " ".join(p for n, tag, p, _ in record if n == start or tag is None and n > start),
                [c for _, tag, p, _ in record if tag == "%" and (c := whole_number(p)) is not None]))
            record = []
    return records


def stored_papers(spark, scale):
    """Plain papers by id, each (title, authors, year, venue, abstract, cites)."""
    files = defaultdict(list)
    for r in read_table(spark, data_dir(scale), "archive_lines").orderBy("file", "line_no").collect():
        files[r.file].append((r.line_no, r.value))
    return {r[2]: r[3:] for _, lines in sorted(files.items()) for r in plain_records(lines) if r[1] is None}


def cited_papers(papers):
    return {(a, b) for a, p in papers.items() for b in p[5] if a != b and b in papers}


RECORDS = """#%5
#*Early title

#@ A. Uthor ,, B. Uthor,A. Uthor
#t1999\r
#c
#index 7\r
#%1
#%n/a
#!First part
goes on
12% of it
#%1
ends

 \t
#index8
#*Later title
#t99
#*Third
#index9
#!Only

#indexx
#*Bad

#index7
#cNew  Venue
loose
#!
tail"""


@pytest.mark.parametrize("block_rows", [1, 3, 1 << 16])
def test_records_across_blocks(spark, block_rows):
    got = paper_records(lines_df(spark, RECORDS), block_rows).drop("file").orderBy("line_no").collect()
    want = plain_records(list(enumerate(RECORDS.split("\n"), 1)))
    assert [tuple(r) for r in got] == want
    assert [r.reason for r in got] == ["no_id", None, None, "bad_id", None]
    assert got[1].title == "Early title" and got[1].abstract == "First part goes on 12% of it ends"


@pytest.mark.parametrize("scale", SCALES)
def test_stored_papers_and_their_figures(spark, scale, tmp_dir):
    root, papers = data_dir(scale), stored_papers(spark, scale)
    got = paper_jobs.paper_records_job(spark, root, out=f"{tmp_dir}/papers")
    assert {r.id: tuple(r)[1:] for r in got.collect()} == papers and got.count() == len(papers)
    assert spark.read.parquet(f"{tmp_dir}/papers/rejects").where("reason is null").count() == 0

    pairs = cited_papers(papers)
    cited = Counter(b for _, b in pairs)
    by_author = defaultdict(list)
    for i, p in papers.items():
        for name in set(p[1]):
            by_author[name].append(cited[i])
    want = {a: (len(c), sum(c), max(h for h in range(len(c) + 1) if sum(x >= h for x in c) >= h)) for a, c in by_author.items()}
    assert {r.author: tuple(r)[1:] for r in paper_jobs.author_h_index(spark, root).collect()} == want

    venue = {i: " ".join(p[3].lower().split()) if p[3] else None for i, p in papers.items()}
    want = {}
    for y in {p[2] for p in papers.values()} - {None}:
        items = defaultdict(set)
        for i, p in papers.items():
            if venue[i] and p[2] in (y - 1, y - 2):
                items[venue[i]].add(i)
        for v, ids in items.items():
            n = sum(papers[a][2] == y and b in ids for a, b in pairs)
            want[v, y] = (len(ids), n, n / len(ids))
    assert {(r.venue, r.year): tuple(r)[2:] for r in paper_jobs.venue_impact_job(spark, root).collect()} == want


def plain_loops(pairs):
    """Members of loops by reachability from every vertex."""
    out = defaultdict(set)
    for a, b in pairs:
        out[a].add(b)
    reach = {}
    for start in {v for pair in pairs for v in pair}:
        seen, todo = set(), [start]
        while todo:
            new = out[todo.pop()] - seen
            seen |= new
            todo += new
        reach[start] = seen
    loops = {v: {w for w in seen if v in reach[w]} | {v} for v, seen in reach.items()}
    return {(v, min(loop), len(loop)) for v, loop in loops.items() if len(loop) > 1}


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed, split_rows", [(1, None), (2, 5)])
def test_loops_of_random_graphs(spark, seed, split_rows):
    rng = random.Random(seed)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(90)] + [(100, i) for i in range(20)] + [(i, 100) for i in range(0, 20, 7)]
    pairs += [(-i, -i - 1) for i in range(1, 12)] + [(-12, -1), (200, 201), (201, 200), (202, 202), (200, 201)]
    assert found(find_loops(spark.createDataFrame(pairs, "src long, dst long"), split_rows=split_rows)) == plain_loops([p for p in pairs if p[0] != p[1]])


def test_loop_limits(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)], "src long, dst long")
    with pytest.raises(RoundLimitError):
        find_loops(chain, max_rounds=6)
    assert find_loops(chain.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_loops_of_stored_papers(spark, scale):
    assert found(paper_jobs.citation_loops_job(spark, data_dir(scale))) == plain_loops(cited_papers(stored_papers(spark, scale)))


def plain_related(pairs, k):
    lists, citing = defaultdict(set), defaultdict(set)
    for s, d in pairs:
        if s != d:
            lists[s].add(d)
            citing[d].add(s)
    out = {}
    for a, sources in citing.items():
        together = Counter(b for s in sources for b in lists[s] if b != a)
        similar = [(n / math.sqrt(len(sources) * len(citing[b])), b, n) for b, n in together.items()]
        for position, (similarity, b, n) in enumerate(sorted(similar, key=lambda x: (-round(x[0], 9), x[1]))[:k], 1):
            out[a, position] = (b, n, pytest.approx(similarity, rel=1e-12))
    return out


def check_related(df, pairs, k):
    got = {(r.id, r.position): (r.related_id, r.together, r.similarity) for r in df.collect()}
    assert got == plain_related(pairs, k)


@pytest.mark.parametrize("scale", SCALES)
def test_related_papers_of_stored_edges(spark, scale):
    edges = edge_pairs(read_table(spark, data_dir(scale), "edge_lines")).collect()
    check_related(related_papers_job(spark, data_dir(scale)), edges, 5)


@pytest.mark.parametrize("k", [1, 3])
def test_related_papers_with_a_hub_a_survey_and_ties(spark, k):
    rng = random.Random(k)
    pairs = [(s, 0) for s in range(1000, 1150)] + [(s, rng.randrange(1, 60)) for s in range(1000, 1150) for _ in range(rng.randrange(4))]
    pairs += [(999, d) for d in range(60)] + [(998, 70), (998, 998), (997, 71), (997, 72), (997, 71)]
    check_related(related_papers(spark.createDataFrame(pairs, "src long, dst long"), k), pairs, k)
