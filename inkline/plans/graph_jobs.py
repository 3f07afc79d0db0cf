"""Citation-graph jobs over the edge list, the title map and the ranking requests.

Each job takes ``(spark, root)``, ``root`` being the folder of stored tables,
and returns a DataFrame.  Jobs that also write files (rank files, id sets,
quarantine tables) write them under a new folder beneath the session's
checkpoint folder and return the rows the job is documented to produce.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.operators import graph as G
from inkline.operators.messages import aggregate_messages
from inkline.operators.pagerank import delta_pagerank
from inkline.operators.related import related_papers
from inkline.operators.relational import join_small, rank_order
from inkline.plans.common import attach_titles, centers_of, edges_of, one_center, rank_neighbourhoods
from inkline.session import scratch_path
from inkline.sinks.files import quarantine, write_id_sets, write_rank_files
from inkline.sources.edges import classify_edge_lines, edge_line_rejects, edge_pairs
from inkline.sources.tables import read_table, request_centers
from inkline.sources.textfiles import read_id_sets, read_rank_files
from inkline.sources.titles import read_title_map, title_map_rejects

DEFAULT_CENTER = 42


def read_edge_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Edges ``(file, line_no, src, dst)`` of the edge-list text; malformed lines quarantined."""
    lines = classify_edge_lines(read_table(spark, root, "edge_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine(lines.where(~F.col("kind").isin("edge", "skip"))
               .select("file", "line_no", F.col("kind").alias("reason"), "value"),
               scratch_path(spark, "edge_line_rejects"))
    return lines.where(F.col("kind") == "edge").select("file", "line_no", "src", "dst")


def edge_line_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Edge-list lines that are neither edges nor comments or blanks, with the reason."""
    return edge_line_rejects(read_table(spark, root, "edge_lines"))


def read_title_map_job(spark: SparkSession, root: str) -> DataFrame:
    """One title per id from ``id=title`` lines; malformed lines quarantined."""
    lines = read_table(spark, root, "title_lines")
    quarantine(title_map_rejects(lines), scratch_path(spark, "title_map_rejects"))
    return read_title_map(lines)


def build_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """Vertex table of the citation graph with out- and in-degrees, repeats and loops counted."""
    return G.build_graph(edges_of(spark, root))


def citation_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cited paper: citing edges and distinct citing papers."""
    return G.citation_counts(edges_of(spark, root))


def _ego(spark: SparkSession, root: str) -> G.EgoGraphs:
    return G.EgoGraphs(edges_of(spark, root), centers_of(spark, root))


def out_neighbors_job(spark: SparkSession, root: str) -> DataFrame:
    """Papers cited by each requested paper."""
    return _ego(spark, root).hop1


def edge_multiplicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Per requested paper and cited paper: the number of edge lines between them."""
    return _ego(spark, root).multiplicity


def second_neighbors_job(spark: SparkSession, root: str) -> DataFrame:
    """Papers cited by any paper a requested paper cites."""
    return _ego(spark, root).hop2


def second_hop_only_job(spark: SparkSession, root: str) -> DataFrame:
    """Second-hop ids that are not first-hop ids of the same requested paper."""
    ego = _ego(spark, root)
    return G.except_ids(ego.hop2, ego.hop1)


def ego_vertices_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids within two outgoing citations of each requested paper, the paper included."""
    return _ego(spark, root).ids


def induced_vertices_job(spark: SparkSession, root: str) -> DataFrame:
    """Graph vertices inside each requested paper's two-hop set."""
    return _ego(spark, root).vertices


def induced_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """Edges with both ends in each requested paper's two-hop set, with multiplicity."""
    return _ego(spark, root).induced_edges


def ego_neighbourhood_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Per requested paper: hop-1, hop-2, id set, subgraph vertex and edge counts."""
    return _ego(spark, root).sizes()


def restrict_to_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Titles of the ids in each center's two-hop set; ids without a title are left out."""
    ego = _ego(spark, root)
    titles = read_title_map(read_table(spark, root, "title_lines"))
    return join_small(titles, ego.ids, "id").select("center", "id", "title")


def ego_pagerank_top5(spark: SparkSession, root: str, center: int = DEFAULT_CENTER, k: int = 5) -> DataFrame:
    """Flagship: PageRank of one paper's induced two-hop subgraph; writes all ranks, returns the best k."""
    ranked, _ = rank_neighbourhoods(edges_of(spark, root), one_center(spark, center))
    write_rank_files(ranked, scratch_path(spark, "ego_ranks"))
    return ranked.where(F.col("position") <= k).select("center", "id", "rank", "position")


def ego_pagerank_requests(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every requested paper's neighbourhood ranked on its own, in one job; one rank file per center."""
    ranked, _ = rank_neighbourhoods(edges_of(spark, root), centers_of(spark, root))
    out = scratch_path(spark, "request_ranks")
    write_rank_files(ranked, f"{out}/ranks")
    ranked.where(F.col("position") <= k).write.parquet(f"{out}/top{k}")
    return ranked


def ego_pagerank_hubs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ranks of neighbourhoods around survey papers, which may hold a large share of all edges: ``(center, id, rank)``.

    The edges are those of the edge list and of the survey papers' own list.  Every neighbourhood is ranked whole; a paper
    with very many citations has them dealt out to several tasks in every round.  One ``id rank`` file per center, best
    first, is written below ``out``, by default a new folder.
    """
    lines = read_table(spark, root, "edge_lines").unionByName(read_table(spark, root, "survey_lines"))
    edges = edge_pairs(lines).persist(StorageLevel.MEMORY_AND_DISK)
    ranked, _ = rank_neighbourhoods(edges, request_centers(read_table(spark, root, "survey_requests")))
    write_rank_files(ranked, out or scratch_path(spark, "survey_ranks"))
    edges.unpersist()
    return ranked.select("center", "id", "rank")


def related_papers_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every cited paper the ``k`` papers most often cited together with it."""
    return related_papers(edge_pairs(read_table(spark, root, "edge_lines")), k)


def default_messages(spark: SparkSession, root: str) -> DataFrame:
    """What each paper receives if every paper shares 1 equally among its citations: ``(id, value)``."""
    edges = edges_of(spark, root)
    vertices = G.build_graph(edges).persist(StorageLevel.MEMORY_AND_DISK)
    return aggregate_messages(edges, vertices, 1 / F.col("src_out_degree"), ends=["src"])


def ego_top5_requests(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five best-ranked papers of every requested neighbourhood."""
    ranked, _ = rank_neighbourhoods(edges_of(spark, root), centers_of(spark, root))
    return ranked.where(F.col("position") <= k).select("center", "position", "id", "rank")


def write_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank files per center, written in parallel, read back as ``(center, line_no, id, rank)``."""
    ranked, _ = rank_neighbourhoods(edges_of(spark, root), centers_of(spark, root))
    path = scratch_path(spark, "rank_files")
    write_rank_files(ranked, path)
    return read_rank_files(spark, path)


read_ranks_job = write_ranks_job


def read_id_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Each center's two-hop id set written as ``id `` tokens and read back."""
    ego = _ego(spark, root)
    path = scratch_path(spark, "id_sets")
    write_id_sets(ego.ids, path)
    return read_id_sets(spark, path)


def graph_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    """Tolerance-gated PageRank of the whole citation graph ``(id, rank)``."""
    edges = edges_of(spark, root)
    return delta_pagerank(G.graph_vertices(edges), edges)


def top_papers_titled(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k best papers of the whole graph with titles from the title map ('' when none)."""
    ranks = graph_pagerank_job(spark, root)
    best = ranks.orderBy(*rank_order()).limit(k)
    best = best.withColumn("position", F.row_number().over(Window.orderBy(*rank_order())))
    titled = attach_titles(best, read_title_map(read_table(spark, root, "title_lines")))
    return titled.select(F.col("position").cast("int").alias("position"), "id", "rank", "title")


def graph_view_nodes(spark: SparkSession, root: str, center: int = DEFAULT_CENTER,
                     use_titles: bool = False) -> DataFrame:
    """Viewer nodes of one neighbourhood's ranked graph, labelled by id or by title."""
    ego = G.EgoGraphs(edges_of(spark, root), one_center(spark, center))
    nodes = ego.vertices.select("id")
    if not use_titles:
        return nodes.select("id", F.col("id").cast("string").alias("label"))
    titled = attach_titles(nodes, read_title_map(read_table(spark, root, "title_lines")), default=None)
    return titled.select("id", F.coalesce("title", F.col("id").cast("string")).alias("label"))


def graph_view_links(spark: SparkSession, root: str, center: int = DEFAULT_CENTER) -> DataFrame:
    """Viewer links of one neighbourhood's ranked graph, one per distinct pair, keyed ``src->dst``."""
    ego = G.EgoGraphs(edges_of(spark, root), one_center(spark, center))
    pairs = ego.induced_edges.select("src", "dst").distinct()
    return pairs.select(F.concat_ws("->", F.col("src").cast("string"), F.col("dst").cast("string"))
                        .alias("link_key"), "src", "dst")
