"""Title maps: ``id=title`` lines, the last line for an id winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkline.functions.text import drop_cr, split_first, strip_ws, to_long
from inkline.operators.relational import last_per_key


def _parsed(lines: DataFrame) -> DataFrame:
    v = drop_cr("value")
    key, title = split_first(v, "=")
    ident = to_long(strip_ws(key))
    reason = (F.when(title.isNull(), F.lit("no_separator"))
              .when(ident.isNull(), F.lit("bad_id")))
    return lines.select("file", "line_no", v.alias("value"), ident.alias("id"), title.alias("title"),
                        reason.alias("reason"))


def read_title_map(lines: DataFrame) -> DataFrame:
    """One row per id: the title after the first '=' of its last line by (file, line_no)."""
    p = _parsed(lines).where(F.col("reason").isNull())
    return last_per_key(p, ["id"], ["file", "line_no"], ["title"])


def title_map_rejects(lines: DataFrame) -> DataFrame:
    """Lines without '=' or without a numeric id."""
    return _parsed(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "value")
