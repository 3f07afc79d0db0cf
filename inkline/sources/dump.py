"""Tagged bibliography dumps.

A dump is a set of text files stored one line per row ``(file, line_no,
value)``.  A line carries a tag when its first character is ``#``:
``#index<id>`` starts a paper record, ``#*`` is the title, ``#%`` a cited id,
``#@`` authors, ``#t`` year, ``#c`` venue, ``#!`` abstract.  Records are read
in line order within each file; the current id and title reset at every file
start.  The latest id or title is carried down with a blocked forward fill, so
a large file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkline.functions.text import drop_cr, keyword_list, padded_long, strip_ws, to_long
from inkline.operators.relational import FILL_BLOCK_ROWS, forward_fill, last_per_key

# One-character tags that follow '#'; '#index' is matched before them.
SHORT_TAGS = ("*", "@", "t", "c", "%", "!")


def tag_of(v: Column) -> Column:
    return (F.when(v.startswith("#index"), F.lit("index"))
            .when(v.startswith("#") & F.substring(v, 2, 1).isin(*SHORT_TAGS), F.substring(v, 2, 1)))


def payload_of(v: Column, tag: Column) -> Column:
    return (F.when(tag == "index", F.substring(v, 7, 1 << 30))
            .when(tag.isNotNull(), F.substring(v, 3, 1 << 30))
            .otherwise(v))


def dump_line_tags(lines: DataFrame) -> DataFrame:
    """Every line with its tag (``index`` or one character, NULL if untagged) and payload.

    No tag holds a carriage return, so tags are read from the lines as stored: filters by tag then run right
    after the scan and need no regular expression.
    """
    tagged = lines.select("file", "line_no", tag_of(F.col("value")).alias("tag"), drop_cr("value").alias("value"))
    return tagged.select("file", "line_no", "tag", payload_of(F.col("value"), F.col("tag")).alias("payload"))


def _tagged(lines: DataFrame, keep_tags: tuple[str, ...] | None) -> DataFrame:
    t = dump_line_tags(lines)
    if keep_tags is not None:
        t = t.where(F.col("tag").isin(*keep_tags))
    return t


def dump_current_ids(lines: DataFrame, block_rows: int = FILL_BLOCK_ROWS) -> DataFrame:
    """Every line with the id and title of the latest ``#index`` / ``#*`` line at or before it."""
    t = _tagged(lines, None)
    filled = forward_fill(
        t, ["file"], "line_no",
        {"__id_text": F.when(F.col("tag") == "index", strip_ws("payload")),
         "current_title": F.when(F.col("tag") == "*", F.col("payload"))},
        block_rows=block_rows)
    return filled.select("file", "line_no", to_long("__id_text").alias("current_id"), "current_title")


def _citations(lines: DataFrame, block_rows: int) -> DataFrame:
    """'#%' lines with the file's current id and the cited one, or the reason why they give no edge."""
    # Ids are parsed before the lines are shuffled, so that edges don't carry texts along.
    t = _tagged(lines, ("index", "%")).withColumn("__id", padded_long("payload"))
    # In a struct, an id that is no number still replaces the one before it.
    filled = forward_fill(
        t, ["file"], "line_no",
        {"__source": F.when(F.col("tag") == "index", F.struct(F.col("__id").alias("id")))},
        block_rows=block_rows)
    cites = filled.where(F.col("tag") == "%")
    src, dst = F.col("__source.id"), F.col("__id")
    reason = (F.when(F.col("__source").isNull(), F.lit("no_current_id"))
              .when(src.isNull(), F.lit("bad_source_id"))
              .when(dst.isNull(), F.lit("bad_cited_id")))
    return cites.select("file", "line_no", src.alias("src"), dst.alias("dst"), reason.alias("reason"),
                        F.concat(F.lit("#%"), F.col("payload")).alias("value"))


def citation_edges(lines: DataFrame, block_rows: int = FILL_BLOCK_ROWS) -> DataFrame:
    """One edge ``(file, line_no, src, dst)`` per accepted ``#%`` line, from the current id to the cited id."""
    c = _citations(lines, block_rows)
    return c.where(F.col("reason").isNull()).select("file", "line_no", "src", "dst")


def citation_line_rejects(lines: DataFrame, block_rows: int = FILL_BLOCK_ROWS) -> DataFrame:
    """``#%`` lines that cannot become an edge, with the reason and the line without its CR."""
    c = _citations(lines, block_rows)
    return c.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "value")


def citations_with_reasons(lines: DataFrame, block_rows: int = FILL_BLOCK_ROWS) -> DataFrame:
    """Both edges and rejects in one pass (``reason`` NULL for edges), for jobs that keep both."""
    return _citations(lines, block_rows)


def _index_lines(lines: DataFrame, block_rows: int) -> DataFrame:
    t = _tagged(lines, ("index", "*")).withColumn("__id", F.when(F.col("tag") == "index", padded_long("payload")))
    filled = forward_fill(
        t, ["file"], "line_no",
        {"__title": F.when(F.col("tag") == "*", F.col("payload"))},
        block_rows=block_rows)
    idx = filled.where(F.col("tag") == "index")
    return idx.select("file", "line_no", F.col("__id").alias("id"),
                      F.coalesce("__title", F.lit("")).alias("title"),
                      F.concat(F.lit("#index"), F.col("payload")).alias("value"))


def paper_titles(lines: DataFrame, block_rows: int = FILL_BLOCK_ROWS) -> DataFrame:
    """One title per paper id: the latest ``#*`` before its ``#index`` line; the last occurrence wins."""
    idx = _index_lines(lines, block_rows).where(F.col("id").isNotNull())
    return last_per_key(idx, ["id"], ["file", "line_no"], ["title"])


def index_line_rejects(lines: DataFrame, block_rows: int = FILL_BLOCK_ROWS) -> DataFrame:
    """``#index`` lines whose id is not a base-10 64-bit integer."""
    idx = _index_lines(lines, block_rows).where(F.col("id").isNull())
    return idx.select("file", "line_no", F.lit("bad_id").alias("reason"), "value")


def paper_records(lines: DataFrame, block_rows: int = FILL_BLOCK_ROWS) -> DataFrame:
    """Whole records of the dump, one row each, also of records that cannot become a paper.

    A record is a run of lines between blank ones, wherever reading splits cut the file: each line learns
    the latest blank line before it, and the lines of a record are brought together by it.  ``reason`` is NULL
    for papers; ``line_no`` is the record's first line.  The title is the latest one at or before the
    record's ``#index`` line, even if it stands in an earlier record.  An abstract goes on in later untagged lines.
    """
    tagged = dump_line_tags(lines)
    blank = F.col("tag").isNull() & (strip_ws("payload") == "")
    filled = forward_fill(
        tagged, ["file"], "line_no",
        {"__record": F.when(blank, F.col("line_no")), "__title": F.when(F.col("tag") == "*", F.col("payload"))},
        block_rows=block_rows).where(~blank)
    line = F.struct("line_no", "tag", "payload", F.when(F.col("tag") == "index", F.col("__title")).alias("title"))
    records = filled.groupBy("file", "__record").agg(F.array_sort(F.collect_list(line)).alias("lines"))

    def tagged_lines(tag: str) -> Column:
        return F.filter("lines", lambda x: x["tag"] == tag)

    def first(tag: str) -> Column:
        return F.get(tagged_lines(tag), 0)

    def abstract_part(x: Column) -> Column:
        start = F.col("abstract_from")
        return (x["line_no"] == start) | (x["tag"].isNull() & (x["line_no"] > start))

    records = records.withColumns({"index_line": first("index"), "abstract_from": first("!")["line_no"]})
    year, venue = strip_ws(first("t")["payload"]), strip_ws(first("c")["payload"])
    paper_id = to_long(strip_ws(F.col("index_line.payload")))
    reason = F.when(F.col("index_line").isNull(), F.lit("no_id")).when(paper_id.isNull(), F.lit("bad_id"))
    return records.select(
        "file", F.col("lines")[0]["line_no"].alias("line_no"), reason.alias("reason"), paper_id.alias("id"),
        F.coalesce("index_line.title", F.lit("")).alias("title"),
        keyword_list(first("@")["payload"]).alias("authors"),
        F.when(year.rlike(r"^[0-9]{4}\z"), year).cast("int").alias("year"),
        F.when(venue != "", venue).alias("venue"),
        F.when(F.col("abstract_from").isNotNull(),
               F.array_join(F.transform(F.filter("lines", abstract_part), lambda x: x["payload"]), " ")).alias("abstract"),
        F.filter(F.transform(tagged_lines("%"), lambda x: to_long(strip_ws(x["payload"]))), lambda x: x.isNotNull()).alias("cites"))
