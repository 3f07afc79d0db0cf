"""Numbered text files: ``id text`` lines, titles and details in parallel files.

``title-X.txt`` pairs with ``detail-X.txt`` of the same suffix, line n with
line n.  The pairing is positional: it is an equi-join on (suffix, line_no),
so it never depends on task boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkline.functions.text import drop_cr, split_first, to_long

_PAIR_RE = r"^(title|detail)-(.*)\.txt\z"


def _split(lines: DataFrame) -> DataFrame:
    v = drop_cr("value")
    key, rest = split_first(v, " ")
    return lines.select("file", "line_no", v.alias("value"), to_long(key).alias("id"),
                        rest.alias("rest"))


def read_numbered_text(lines: DataFrame) -> DataFrame:
    """``(file, line_no, id, text)`` for lines whose part before the first space is an integer."""
    s = _split(lines).where(F.col("id").isNotNull())
    return s.select("file", "line_no", "id", F.coalesce("rest", F.lit("")).alias("text"))


def numbered_text_rejects(lines: DataFrame) -> DataFrame:
    s = _split(lines).where(F.col("id").isNull())
    return s.select("file", "line_no", F.lit("bad_id").alias("reason"), "value")


def _with_pair(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*",
        F.regexp_extract("file", _PAIR_RE, 1).alias("__kind"),
        F.regexp_extract("file", _PAIR_RE, 2).alias("__suffix"))


def pair_numbered_docs(lines: DataFrame) -> DataFrame:
    """Documents ``(file, line_no, id, title, detail)``, one per title line with a numeric id.

    The detail is the text after the first space of detail line n (the whole
    line if it has none), or '' when the detail file has no line n.  Surplus
    detail lines are dropped.
    """
    tagged = _with_pair(lines)
    titles = tagged.where(F.col("__kind") == "title")
    tv = drop_cr("value")
    t_key, t_rest = split_first(tv, " ")
    titles = titles.select("file", "line_no", "__suffix", to_long(t_key).alias("id"),
                           F.coalesce(t_rest, F.lit("")).alias("title"))
    details = tagged.where(F.col("__kind") == "detail")
    dv = drop_cr("value")
    _, d_rest = split_first(dv, " ")
    details = details.select("__suffix", F.col("line_no").alias("__dline"),
                             F.coalesce(d_rest, dv).alias("detail"))
    joined = titles.where(F.col("id").isNotNull()).join(
        details, (titles["__suffix"] == details["__suffix"]) & (titles["line_no"] == details["__dline"]),
        "left")
    return joined.select("file", "line_no", "id", "title", F.coalesce("detail", F.lit("")).alias("detail"))


def title_line_rejects(lines: DataFrame) -> DataFrame:
    """Title lines whose part before the first space is not an integer."""
    titles = _with_pair(lines).where(F.col("__kind") == "title")
    s = _split(titles.select("file", "line_no", "value")).where(F.col("id").isNull())
    return s.select("file", "line_no", F.lit("bad_id").alias("reason"), "value")
