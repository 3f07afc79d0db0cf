"""Messages along the edges of a graph, combined at the vertex where they arrive.

The caller says which edges send, what each one sends and how messages are combined,
all as columns, so a step of any graph computation is one plan that Catalyst sees whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkline.operators.relational import join_small


def combine_messages(sending: DataFrame, message: Column, aggregate: Callable[[Column], Column] = F.sum,
                     condition: Column | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., id, value)`` of every ``dst`` that receives a message.

    Messages are combined within each task before they move, so a vertex that most edges
    point at costs one row per task.
    """
    picked = sending if condition is None else sending.where(condition)
    sent = picked.select(*group_cols, F.col("dst").alias("id"), message.alias("message"))
    return sent.groupBy(*group_cols, "id").agg(aggregate(F.col("message")).alias("value"))


def with_end_columns(edges: DataFrame, vertices: DataFrame, ends: Sequence[str] = ("src", "dst")) -> DataFrame:
    """Edges with the columns of their end vertices, named ``src_<column>`` and ``dst_<column>``.

    Vertices have unique ids.  Edges with an end that is no vertex are left out.
    """
    for end, other in (("src", "dst"), ("dst", "src")):
        if end in ends:
            of_end = vertices.select(*[F.col(c).alias(end if c == "id" else f"{end}_{c}") for c in vertices.columns])
            edges = join_small(edges, of_end, end, spread=other)
    return edges


def aggregate_messages(edges: DataFrame, vertices: DataFrame, message: Column, aggregate: Callable[[Column], Column] = F.sum,
                       condition: Column | None = None, ends: Sequence[str] = ("src", "dst")) -> DataFrame:
    """Send ``message`` along each edge that fits ``condition`` and combine what arrives: ``(id, value)``.

    Both columns may use the columns of the edge and of its ends (``src_<column>``, ``dst_<column>``); name
    in ``ends`` the ends whose columns they use.  ``aggregate`` is any function from a column to an
    aggregate, such as ``F.sum`` or ``F.collect_set``.  Repeated edges send repeatedly; vertices that
    receive nothing give no row.
    """
    return combine_messages(with_end_columns(edges, vertices, ends), message, aggregate, condition)
