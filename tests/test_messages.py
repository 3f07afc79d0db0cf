"""Messages with the caller's own columns, frequent keys that are split, and neighbourhoods with a survey paper."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from inkline.operators.graph import EgoGraphs, build_graph, edge_multiplicity, graph_vertices
from inkline.operators.messages import aggregate_messages
from inkline.operators.pagerank import delta_pagerank, drop_links, write_links
from inkline.operators.relational import hot_keys, join_small, join_split
from inkline.plans.graph_jobs import ego_pagerank_hubs
from inkline.session import scratch_path

PAIRS = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 1), (3, 3), (4, 5), (4, 2), (6, 1), (7, 8)]


@pytest.fixture()
def graph(spark):
    edges = spark.createDataFrame(PAIRS, "src long, dst long")
    return edges, build_graph(edges)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_condition_message_and_aggregate_of_the_caller(spark, graph):
    edges, vertices = graph
    out_degree = {1: 3, 2: 2, 3: 2, 4: 2, 5: 0, 6: 1, 7: 1, 8: 0}
    got = aggregate_messages(edges, vertices, F.col("src") * 10 + F.col("dst_out_degree"), F.max, F.col("src_out_degree") > F.col("dst_out_degree"))
    want = {}
    for s, d in PAIRS:
        if out_degree[s] > out_degree[d]:
            want[d] = max(want.get(d, 0), s * 10 + out_degree[d])
    assert rows(got) == sorted(want.items())
    lists = aggregate_messages(edges, vertices, F.col("src"), lambda m: F.array_sort(F.collect_list(m)), ends=[])
    assert rows(lists) == sorted((d, sorted(s for s, x in PAIRS if x == d)) for d in {d for _, d in PAIRS})


def test_ones_from_one_paper_count_its_edges(spark, graph):
    edges, vertices = graph
    sent = aggregate_messages(edges, vertices, F.lit(1), condition=F.col("src") == 1, ends=[])
    centers = spark.createDataFrame([(1,)], "center long")
    assert rows(sent) == rows(edge_multiplicity(edges, centers).select("id", "n")) == [(2, 2), (3, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_a_plain_join(spark, how):
    big = spark.createDataFrame([(k, i) for i in range(60) for k in ([1, 1, 1, 2, i + 10] if i < 30 else [1, None])], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (11, "d"), (99, "e")], "k long, w string")
    hot = hot_keys(big, ["k"], split_rows=20)
    assert {r.k: r.parts for r in hot.collect()} == {1: 6, 2: 2, None: 2}
    want = sorted(map(repr, big.join(small, "k", how).collect()))
    assert sorted(map(repr, join_split(big, small, ["k"], hot, "v", how).collect())) == want
    assert sorted(map(repr, join_small(big, small, "k", how, max_rows=0, spread="v").collect())) == want


def survey_edges(spark):
    """A survey paper that cites 400 others, which cite one another and sometimes the survey."""
    pairs = [(0, 1)] + [(1, d) for d in range(2, 402)] + [(s, s * 7 % 400 + 2) for s in range(2, 402)] + [(s, 1) for s in range(5, 400, 40)]
    return spark.createDataFrame(pairs, "src long, dst long")


def test_links_of_a_survey_paper_lie_in_many_tasks(spark):
    edges = survey_edges(spark)
    name, path = "links_of_a_survey", scratch_path(spark, "links")
    try:
        links, hot = write_links(edges, graph_vertices(edges), [], name, path, split_rows=50)
        assert [tuple(r) for r in hot.collect()] == [(1, 8)]
        of_survey = links.where("src = 1 and not self")
        assert of_survey.count() == 400
        most = of_survey.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert most < 300 and of_survey.groupBy("part").count().agg(F.max("count")).first()[0] < 100
        assert of_survey.agg(F.sum("w")).first()[0] == pytest.approx(1)
    finally:
        drop_links(spark, name, path)


def test_split_links_give_the_same_ranks(spark):
    edges = survey_edges(spark)
    ego = EgoGraphs(edges, spark.createDataFrame([(0,), (50,)], "center long"))
    induced = ego.induced_edges.withColumnRenamed("edges", "n")
    whole, split = (delta_pagerank(ego.vertices, induced, ["center"], split_rows=n).collect() for n in (None, 50))
    want = {(r.center, r.id): r["rank"] for r in whole}
    assert len(want) == len(split) > 402
    for r in split:
        assert want[r.center, r.id] == pytest.approx(r["rank"], rel=1e-12)


def test_first_hop_needs_no_second_hop(spark, graph):
    ego = EgoGraphs(graph[0], spark.createDataFrame([(1,)], "center long"))
    assert rows(ego.hop1) == [(1, 2), (1, 3)]
    assert "hop2" not in vars(ego) and "induced_edges" not in vars(ego)


def test_one_rank_file_for_each_survey_reader(spark, tmp_dir):
    got = ego_pagerank_hubs(spark, data_dir("sf0.001"), out=f"{tmp_dir}/ranks")
    files = spark.read.text(f"{tmp_dir}/ranks")
    assert files.count() == got.count()
    assert files.select(F.input_file_name()).distinct().count() == got.select("center").distinct().count()
