"""Citation-graph operators over an edge table ``(src, dst)`` (src cites dst).

A graph is a pair of DataFrames: edges, with repeats and self-loops kept, and
vertices, every endpoint of an edge.  Neighbourhoods are keyed by ``center``
so one job answers many requested papers; nothing is collected to the driver.

Scale notes.  Citation skew is on ``dst`` (a hub paper is cited by a tenth of
all edges), while out-degrees stay small, so the joins that walk outgoing
edges key on ``src``.  Each walk joins the whole edge table with a frontier
table; the frontier is broadcast only after a row count proves it small, and
the join is shuffled otherwise.  Aggregations on ``dst`` use partial
(map-side) aggregation, so the hub costs one row per task before the shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkline.operators.messages import combine_messages
from inkline.operators.relational import join_small
from inkline.session import checkpoint_root


def build_graph(edges: DataFrame) -> DataFrame:
    """Vertex table ``(id, out_degree, in_degree)``; repeats count each time, a loop adds one to both."""
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("id").agg(F.sum("o").cast("long").alias("out_degree"),
                                  F.sum("i").cast("long").alias("in_degree"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints ``(id)`` of the edges."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def citation_counts(edges: DataFrame) -> DataFrame:
    """Per cited paper: edges pointing at it and distinct papers citing it."""
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("citations"), F.countDistinct("src").alias("citing"))


def edges_from(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Edges leaving the papers ``(center, id)``, with their center."""
    return join_small(edges, frontier.withColumnRenamed("id", "src"), "src", spread="dst")


def out_neighbors(edges: DataFrame, centers: DataFrame) -> DataFrame:
    """Distinct papers each center cites ``(center, id)``."""
    return edge_multiplicity(edges, centers).select("center", "id")


def edge_multiplicity(edges: DataFrame, centers: DataFrame) -> DataFrame:
    """How many edges link each center to each paper it cites ``(center, id, n)``."""
    frontier = centers.select("center", F.col("center").alias("id"))
    return combine_messages(edges_from(edges, frontier), F.lit(1), group_cols=["center"]).withColumnRenamed("value", "n")


def second_neighbors(edges: DataFrame, first: DataFrame) -> DataFrame:
    """Distinct papers cited by any first-hop paper ``(center, id)``; may hold the center and hop-1 ids."""
    return edges_from(edges, first).select("center", F.col("dst").alias("id")).distinct()


def except_ids(second: DataFrame, first: DataFrame) -> DataFrame:
    """Second-hop ids that are not first-hop ids of the same center."""
    return second.join(first, ["center", "id"], "left_anti")


def present_centers(edges: DataFrame, centers: DataFrame) -> DataFrame:
    """Centers that are an endpoint of at least one edge."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("center"))
    return join_small(ends, centers, "center", "left_semi").distinct()


class EgoGraphs:
    """Two-hop neighbourhoods of many centers and their induced subgraphs.

    Each table is worked out when it is first asked for, checkpointed, and shared by the later ones, whose
    plans thus stay short.
    The edge table is scanned three times at most: for edges leaving the centers,
    the first hop, and the whole id set.
    """

    def __init__(self, edges: DataFrame, centers: DataFrame):
        checkpoint_root(edges.sparkSession)
        self.edges = edges
        self.centers = centers.select("center").distinct().checkpoint()

    @cached_property
    def multiplicity(self) -> DataFrame:
        return edge_multiplicity(self.edges, self.centers).checkpoint()

    @cached_property
    def hop1(self) -> DataFrame:
        return self.multiplicity.select("center", "id")

    @cached_property
    def hop2(self) -> DataFrame:
        return second_neighbors(self.edges, self.hop1).checkpoint()

    @cached_property
    def ids(self) -> DataFrame:
        return self._with_hops(self.centers).checkpoint()

    @cached_property
    def vertices(self) -> DataFrame:
        return self._with_hops(present_centers(self.edges, self.centers)).checkpoint()

    def _with_hops(self, centers: DataFrame) -> DataFrame:
        return (centers.select("center", F.col("center").alias("id"))
                .unionByName(self.hop1).unionByName(self.hop2).distinct())

    @cached_property
    def induced_edges(self) -> DataFrame:
        leaving = edges_from(self.edges, self.ids)
        # Keyed on dst, where citation skew lives: broadcast when the id sets are proven small,
        # otherwise a shuffled semi-join that AQE can split on a hot key.
        inside = join_small(leaving, self.ids.withColumnRenamed("id", "dst"), ["center", "dst"], "left_semi")
        return inside.groupBy("center", "src", "dst").agg(F.count(F.lit(1)).alias("edges")).checkpoint()

    def sizes(self) -> DataFrame:
        """Per center: hop-1, hop-2, id set, subgraph vertex and subgraph edge counts."""
        def count_of(df: DataFrame, name: str, col=None) -> DataFrame:
            agg = F.sum(col) if col is not None else F.count(F.lit(1))
            return df.groupBy("center").agg(agg.cast("long").alias(name))

        out = self.centers
        for df, name, col in ((self.hop1, "hop1", None), (self.hop2, "hop2", None),
                              (self.ids, "ego_ids", None), (self.vertices, "vertices", None),
                              (self.induced_edges, "edges", "edges")):
            out = out.join(count_of(df, name, col), "center", "left")
        return out.select("center", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                      for c in ("hop1", "hop2", "ego_ids", "vertices", "edges")])
