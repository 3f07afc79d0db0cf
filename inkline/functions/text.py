"""Column expressions for text fields: line endings, white space, integers, keywords.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() understands it, written as a Java regex class.
_WS = r"[\s\x1c-\x1f\x85\p{Z}]"
# A base-10 integer with an optional sign; range is checked by the cast.
_INT_RE = r"^[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as a text reader on CRLF files leaves it."""
    c = col_of(c)
    return F.when(c.endswith("\r"), F.regexp_replace(c, r"\r\z", "")).otherwise(c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(col_of(c), rf"(?U)^{_WS}+|{_WS}+\z", "")


def trim_spaces_right(c: Column | str) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.regexp_replace(col_of(c), r" +\z", "")


def to_long(c: Column | str) -> Column:
    """Parse a base-10 integer that fits a signed 64-bit long; NULL otherwise."""
    c = col_of(c)
    return F.when(c.rlike(_INT_RE), c.try_cast("long"))


def padded_long(c: Column | str) -> Column:
    """Like ``to_long``, but white space around the number is allowed; only values that have some are searched for it."""
    return F.coalesce(to_long(c), to_long(strip_ws(c)))


def is_long(c: Column | str) -> Column:
    return to_long(c).isNotNull()


def split_first(c: Column | str, sep: str) -> tuple[Column, Column]:
    """Split at the first occurrence of a one-character separator: (before, after or NULL)."""
    parts = F.split(col_of(c), _quote_regex(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)


def keyword_list(c: Column | str) -> Column:
    """Comma-separated keywords as an array: items stripped, empty items dropped, order kept."""
    items = F.split(F.coalesce(col_of(c), F.lit("")), ",")
    return F.filter(F.transform(items, strip_ws), lambda k: k != F.lit(""))


def contains_any(keywords: Column | str, *texts: Column | str) -> Column:
    """True when any text holds any keyword as a literal, case-sensitive substring."""
    texts_c = [F.coalesce(col_of(t), F.lit("")) for t in texts]

    def hit(k: Column) -> Column:
        out = None
        for t in texts_c:
            cond = F.instr(t, k) > 0
            out = cond if out is None else (out | cond)
        return out

    return F.exists(col_of(keywords), hit)


def flatten_newlines(c: Column | str) -> Column:
    """Replace each CR, LF or CR LF with one space so a value is one text line."""
    return F.regexp_replace(col_of(c), r"\r\n|\r|\n", " ")


def _quote_regex(sep: str) -> str:
    return "\\" + sep if sep in r".^$*+?()[]{}|\\" else sep
