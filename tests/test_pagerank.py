"""PageRank on hand-made graphs with known ranks, and properties of the many-graph form."""

import pytest
from pyspark.sql import functions as F

from inkline.operators.graph import EgoGraphs, build_graph, graph_vertices
from inkline.operators.pagerank import RoundLimitError, delta_pagerank
from inkline.plans.common import rank_neighbourhoods

# A 47-edge graph of 38 papers around paper 56, given as "src: targets".
FITTED = """56: 589662 524926 226571 362949 157761 298457 357613 207703 164845
589662: 358826 455254 214951 124843 376381 167063 362019 357613 207703
524926: 146856 162828 318506 509991 176629 517247 173123 537573
226571: 212300 212634 366585 360553 522919 357613 167001
362949: 375432 96304 170137 91449 75216
207703: 251372 170603 167063 362019
375432: 207703 75216
157761: 167001
212300: 167001
167063: 164845"""

FITTED_RANKS = {
    2.382055562264: [167001], 1.835125096494: [164845], 1.338595259170: [207703],
    1.329313795171: [75216], 1.155783048532: [167063, 362019], 1.074155887467: [170603, 251372],
    1.050863955893: [357613], 0.936633284810: [91449, 96304, 170137, 375432],
    0.894653601977: [212300, 212634, 360553, 366585, 522919],
    0.881534951091: [146856, 162828, 173123, 176629, 318506, 509991, 517247, 537573],
    0.871331555958: [124843, 214951, 358826, 376381, 455254],
    0.864287587745: [157761, 226571, 298457, 362949, 524926, 589662], 0.789704394894: [56],
}

SMALL = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 1), (3, 3), (4, 5), (4, 2), (6, 1), (7, 8)]


def fitted_edges(spark):
    pairs = []
    for line in FITTED.splitlines():
        s, targets = line.split(":")
        pairs += [(int(s), int(t)) for t in targets.split()]
    return spark.createDataFrame(pairs, "src long, dst long")


def centers(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "center long")


def test_fitted_graph_matches_committed_ranks(spark):
    ranked, _ = rank_neighbourhoods(fitted_edges(spark), centers(spark, [56]))
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    assert len(got) == 38
    for rank, ids in FITTED_RANKS.items():
        for i in ids:
            assert got[i] == pytest.approx(rank, abs=1e-9)
    assert sum(got.values()) == pytest.approx(38.0, rel=1e-12)


def test_cycles_loop_and_duplicate_edge(spark):
    edges = spark.createDataFrame(SMALL, "src long, dst long")
    ranked, ego = rank_neighbourhoods(edges, centers(spark, [1, 5, 99]))
    got = {(r["center"], r["id"]): r["rank"] for r in ranked.collect()}
    assert got[(1, 3)] == pytest.approx(1.468688664296, abs=1e-9)
    assert got[(1, 2)] == pytest.approx(1.120107507008, abs=1e-9)
    assert got[(1, 1)] == pytest.approx(0.782491684434, abs=1e-9)
    assert got[(1, 4)] == pytest.approx(0.628712144263, abs=1e-9)
    assert got[(5, 5)] == 1.0
    assert not [k for k in got if k[0] == 99]
    positions = {r["id"]: r["position"] for r in ranked.where("center = 1").collect()}
    assert positions == {3: 1, 2: 2, 1: 3, 4: 4}


def test_many_centers_equal_each_center_alone(spark):
    edges = fitted_edges(spark).unionByName(spark.createDataFrame(SMALL, "src long, dst long"))
    together, _ = rank_neighbourhoods(edges, centers(spark, [56, 1, 207703]))
    joint = {(r["center"], r["id"]): r["rank"] for r in together.collect()}
    for c in (56, 1, 207703):
        alone, _ = rank_neighbourhoods(edges, centers(spark, [c]))
        for r in alone.collect():
            assert joint[(c, r["id"])] == pytest.approx(r["rank"], rel=1e-12)


def test_whole_graph_sums_to_vertex_count_and_ignores_partitioning(spark):
    edges = fitted_edges(spark)
    base = {r["id"]: r["rank"] for r in delta_pagerank(graph_vertices(edges), edges).collect()}
    assert sum(base.values()) == pytest.approx(len(base), rel=1e-12)
    other = delta_pagerank(graph_vertices(edges.repartition(3)), edges.repartition(5),
                           rounds_per_pass=2)
    for r in other.collect():
        assert base[r["id"]] == pytest.approx(r["rank"], rel=1e-12)


def test_round_limit_raises_instead_of_partial_ranks(spark):
    edges = fitted_edges(spark)
    with pytest.raises(RoundLimitError):
        delta_pagerank(graph_vertices(edges), edges, max_rounds=1, rounds_per_pass=1).collect()


def test_ego_sets_of_small_graph(spark):
    edges = spark.createDataFrame(SMALL, "src long, dst long")
    ego = EgoGraphs(edges, centers(spark, [1, 99]))
    as_set = lambda df: {tuple(r) for r in df.collect()}
    assert as_set(ego.multiplicity) == {(1, 2, 2), (1, 3, 1)}
    assert as_set(ego.hop2) == {(1, 1), (1, 3), (1, 4)}
    assert as_set(ego.ids) == {(1, 1), (1, 2), (1, 3), (1, 4), (99, 99)}
    assert as_set(ego.vertices) == {(1, 1), (1, 2), (1, 3), (1, 4)}
    assert ego.induced_edges.agg(F.sum("edges")).first()[0] == 8
    sizes = {r["center"]: tuple(r)[1:] for r in ego.sizes().collect()}
    assert sizes[99] == (0, 0, 1, 0, 0)


def test_build_graph_counts_loops_on_both_sides(spark):
    edges = spark.createDataFrame(SMALL, "src long, dst long")
    g = {r["id"]: (r["out_degree"], r["in_degree"]) for r in build_graph(edges).collect()}
    assert g[3] == (2, 3)
    assert g[2] == (2, 3)


def test_rounds_never_shuffle_the_links(spark):
    import contextlib
    import io

    from inkline.operators.pagerank import _one_round, drop_links, write_links
    from inkline.session import scratch_path

    edges = fitted_edges(spark).withColumn("center", F.lit(56).cast("long"))
    verts = graph_vertices(edges).withColumn("center", F.lit(56).cast("long"))
    name, path = "pagerank_links_of_test", scratch_path(spark, "links")
    links, _ = write_links(edges, verts, ["center"], name, path)
    state = verts.select("center", F.col("id").alias("src"), F.lit(0.0).alias("acc"), F.lit(0.15).alias("delta"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _one_round(_one_round(state, links, ["center"], 0.01, 0.85), links, ["center"], 0.01, 0.85)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            plan.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        drop_links(spark, name, path)
    lines = buf.getvalue().splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and name in line]
    assert len(scans) == 2
    for i in scans:
        above = lines[i - 1]
        assert "Exchange" not in above
    assert "SinglePartition" not in buf.getvalue()


def test_no_links_stay_behind_when_the_round_limit_is_reached(spark):
    edges = fitted_edges(spark)
    with pytest.raises(RoundLimitError):
        delta_pagerank(graph_vertices(edges), edges, max_rounds=1, rounds_per_pass=1)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("pagerank_links")]


def test_flagship_for_a_paper_outside_the_graph_is_empty(spark):
    import os

    from inkline.plans.graph_jobs import ego_pagerank_top5, graph_view_nodes
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert ego_pagerank_top5(spark, root, center=999999999999).count() == 0
    assert graph_view_nodes(spark, root, center=999999999999).count() == 0
