"""Edge-list text: ``src dst`` per line.

Lines are trimmed; empty lines and lines starting with ``#`` are skipped; the
rest are split on runs of white space and the first two fields must be base-10
64-bit integers.  Further fields are ignored.  Anything else is a reject with
a reason, so every line is either an edge, skipped, or quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkline.functions.text import strip_ws, to_long

EDGE_SCHEMA = "file string, line_no bigint, src bigint, dst bigint"
REJECT_SCHEMA = "file string, line_no bigint, reason string, value string"


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``src``, ``dst`` (for edges) and ``kind``: edge, skip or a reject reason."""
    trimmed = strip_ws("value")
    fields = F.split(trimmed, r"\s+")
    src = to_long(F.get(fields, 0))
    dst = to_long(F.get(fields, 1))
    kind = (F.when((trimmed == "") | trimmed.startswith("#"), F.lit("skip"))
            .when(F.size(fields) < 2, F.lit("too_few_fields"))
            .when(src.isNull() | dst.isNull(), F.lit("not_integer"))
            .otherwise(F.lit("edge")))
    return lines.select("file", "line_no", "value", src.alias("src"), dst.alias("dst"), kind.alias("kind"))


def read_edge_list(lines: DataFrame) -> DataFrame:
    """Edges ``(file, line_no, src, dst)``; repeated pairs and self-loops stay separate rows."""
    c = classify_edge_lines(lines)
    return c.where(F.col("kind") == "edge").select("file", "line_no", "src", "dst")


def edge_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither edges nor skippable, with the reason and the line unchanged."""
    c = classify_edge_lines(lines)
    return c.where(~F.col("kind").isin("edge", "skip")).select(
        "file", "line_no", F.col("kind").alias("reason"), "value")


def edge_pairs(lines: DataFrame) -> DataFrame:
    """Just ``(src, dst)`` of every edge line, for graph jobs."""
    return read_edge_list(lines).select("src", "dst")
