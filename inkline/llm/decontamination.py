"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is searched for in windows of ten words.  To occur in a document, a window needs all
of its shingles of five words there, so its rarest one is enough to find candidates.  Rarity is counted
over all documents, the rarest shingle of each window is joined with the places where it occurs, places
too near a text's start for the window drop out, and of the rest both ends must hold the window's first and
last shingle, which together cover all of its words.  So texts are read but never moved.

Everything is built-in expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.spans import gather, keyed
from inkline.operators.relational import join_small
from inkline.sources.tables import read_table

WINDOW = 10
SHINGLE = 5
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What lies between words once A-Z are lower case; all characters beyond ASCII belong to words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text in order; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.filter(F.split(lower, BREAKS), lambda w: w != "")


def shingles(of: str, size: int) -> Column:
    """``(at, key)`` of each run of ``size`` words of an array column; ``at`` counts from 1."""
    last = F.size(of) - size + 1
    key = lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get(of, i + (k - 1)) for k in range(size)], F.lit(size)).alias("key"))
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), key))


def _windows(benchmark: DataFrame) -> DataFrame:
    """``words, items``: every window once with the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    each = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("words"))
    return each.groupBy("words").agg(F.collect_set(F.coalesce("item", F.lit(""))).alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, items`` of every document.

    ``benchmark`` has ``item_id`` and ``text``.  A word is hit if it lies in an occurrence of ten
    successive words of an item, or of the whole item if it is shorter.  ``items`` are the sorted ids, as
    strings, of all items with such an occurrence; an item without an id is listed as an empty string.  A
    null or empty text has no words, and an item without words is never found.  Repeated rows get equal results.
    """
    docs = keyed(docs, id_col, text_col)
    windows = _windows(benchmark).checkpoint()
    size = F.least(F.size("words"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect())  # at most SHINGLE numbers
    none = F.array().cast("array<struct<at:int,key:bigint>>")
    parts = windows.withColumn("parts", F.coalesce(*[F.when(size == n, shingles("words", n)) for n in sizes], none)).select(
        "words", "items", F.get("parts", F.lit(0))["key"].alias("first"), F.try_element_at("parts", F.lit(-1)).alias("last"), F.explode("parts").alias("part")) \
        .select("words", "items", "first", "last", F.col("part.at").alias("offset"), F.col("part.key").alias("key"))
    spread = docs.select("row_key", words(F.col("text")).alias("words")).select(
        "row_key", F.explode(F.concat(none, *[F.coalesce(shingles("words", n), none) for n in sizes])).alias("part")) \
        .select("row_key", F.col("part.at").alias("at"), F.col("part.key").alias("key"))
    places = join_small(spread, parts.select("key").distinct(), "key").checkpoint()

    counts = places.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    # A window with a shingle that no document has is counted as -1 there and left out.
    rarest = parts.join(counts, "key", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(-1)).alias("n"), "key", "offset", "first", "last", "items")).alias("rarest")) \
        .where("rarest.n > 0").select(F.size("words").alias("size"), "rarest.*").drop("n").checkpoint()
    near = join_small(places, rarest, "key").withColumn("start", F.col("at") - F.col("offset") + 1).where("start > 0")
    end = lambda at, key: places.select("row_key", F.col("at").alias(at), F.col("key").alias(key))
    found = near.select("row_key", "start", "size", "items", "first", F.col("last.key").alias("last_key"), (F.col("start") + F.col("last.at") - 1).alias("last_at")) \
        .join(end("start", "first"), ["row_key", "start", "first"], "left_semi") \
        .join(end("last_at", "last_key"), ["row_key", "last_at", "last_key"], "left_semi")

    spans = F.array_sort(F.transform("places", lambda c: F.struct(c["start"].alias("a"), (c["start"] + c["size"]).alias("b"))))
    union = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, s: F.struct(
        F.greatest(done["end"], s["b"]).alias("end"), (done["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(done["end"], s["a"]))).alias("n")))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("places", lambda c: c["items"]))))
    hits = gather(found, "row_key", "start", "size", "items").select("row_key", union["n"].alias("n_hit"), items.alias("items"))
    return docs.select("doc_id", "row_key", F.size(words(F.col("text"))).cast("long").alias("n_words")).join(hits, "row_key", "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    key = "__hit_key"  # named apart from whatever columns the documents bring
    hits = benchmark_hits(docs.select(F.xxhash64(id_col, text_col).alias(key), text_col), benchmark, key, text_col)
    hit = hits.where("n_hit > 0").select(F.col("doc_id").alias(key)).distinct().checkpoint()
    return join_small(docs.withColumn(key, F.xxhash64(id_col, text_col)), hit, key, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document come from benchmark items, and from which."""
    hits = benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
