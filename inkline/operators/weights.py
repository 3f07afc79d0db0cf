"""Word-cloud data: label weights from titled ranks, display sizes, term counts.

Tokenising is a built-in regular expression: maximal runs of Han characters
(which become overlapping character pairs, a dictionary-free stand-in for a
Chinese segmenter) and maximal runs of other letters or digits (lower-cased).
The counting is a partially aggregated ``groupBy``; only the top-k report is
limited, through ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkline.functions.text import col_of, trim_spaces_right

SIZE_MIN = 12.0
SIZE_MAX = 42.0
TOP_TERMS = 600
# Runs of Han characters, or runs of letters and digits that are not Han.
TOKEN_RUNS = r"(\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+)"


def han_bigram_tokens(text: Column | str) -> Column:
    """Array of tokens: Han runs as overlapping pairs (a single Han character stays whole), other runs lower-cased."""
    runs = F.regexp_extract_all(F.coalesce(col_of(text), F.lit("")), F.lit(TOKEN_RUNS), 1)

    def expand(r: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(r) - 1, F.lit(1))),
                            lambda i: F.substr(r, i, F.lit(2)))
        return F.when(r.rlike(r"^\p{IsHan}"),
                      F.when(F.length(r) >= 2, pairs).otherwise(F.array(r))).otherwise(F.array(F.lower(r)))

    return F.flatten(F.transform(runs, expand))


def term_frequencies(df: DataFrame, text_col: str, top: int = TOP_TERMS, min_len: int = 2,
                     tokenizer: Callable[[Column], Column] = han_bigram_tokens) -> DataFrame:
    """``(position, token, n)``: the ``top`` most frequent tokens of at least ``min_len`` characters."""
    tokens = df.select(F.explode(tokenizer(F.col(text_col))).alias("token"))
    return count_tokens(tokens, top, min_len)


HAN_RUN = r"(\p{IsHan}+)"
WORD_RUN = r"([\p{IsHan}\p{L}\p{Nd}]+)"


def han_dictionary(df: DataFrame, key_col: str, text_col: str, min_texts: int = 2,
                   max_word: int = 4) -> DataFrame:
    """Words ``(word)``: Han strings of 2 to ``max_word`` characters found in at least ``min_texts`` texts."""
    runs = df.select(key_col, F.explode(F.regexp_extract_all(F.coalesce(col_of(text_col), F.lit("")),
                                                             F.lit(HAN_RUN), 1)).alias("run"))
    grams = runs.select(key_col, F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.lit(max_word)),
        lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length("run") - n + 1, F.lit(0))),
                              lambda i: F.substr(F.col("run"), i, n))))).alias("word"))
    grams = grams.where(F.length("word") >= 2)
    return grams.groupBy("word").agg(F.countDistinct(key_col).alias("texts")) \
        .where(F.col("texts") >= min_texts).select("word")


def segmented_tokens(df: DataFrame, key_col: str, text_col: str, dictionary: DataFrame) -> DataFrame:
    """``(key, token)``: runs of letters and digits cut by forward maximum matching against ``dictionary``.

    At each position the longest ``word`` of the dictionary starting there is taken, else
    one Han character or all letters and digits up to the next one.  Words of other scripts
    are never cut; case does not matter and tokens are lower-cased.  The matches of a run
    are looked up with a join, and the left-to-right walk is a built-in ``aggregate`` over
    the run's positions.
    """
    dictionary = dictionary.select(F.lower("word").alias("word"))
    max_word = max(2, dictionary.agg(F.max(F.length("word"))).first()[0] or 0)
    runs = df.select(key_col, F.posexplode(F.regexp_extract_all(F.coalesce(col_of(text_col), F.lit("")),
                                                                F.lit(WORD_RUN), 1)).alias("run_no", "run")) \
        .withColumn("run", F.lower("run"))
    cands = runs.where(F.col("run").rlike(HAN_RUN)).select(key_col, "run_no", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), F.length("run") - 1),
        lambda i: F.transform(F.sequence(F.lit(2), F.lit(max_word)),
                              lambda n: F.struct(i.alias("start"), n.alias("len"),
                                                 F.substr(F.col("run"), i + 1, n).alias("word"),
                                                 F.substr(F.col("run"), i + n, F.lit(2)).alias("edge")))))).alias("c")) \
        .where(~F.col("c.edge").rlike(r"^[^\p{IsHan}]{2}"))
    cands = cands.select(key_col, "run_no", "c.start", "c.len", "c.word") \
        .where(F.length("word") == F.col("len"))
    hits = cands.join(dictionary, "word", "left_semi") \
        .groupBy(key_col, "run_no", "start").agg(F.max("len").alias("len"))
    longest = hits.groupBy(key_col, "run_no").agg(
        F.map_from_entries(F.collect_list(F.struct("start", "len"))).alias("m"))
    walk = runs.join(longest, [key_col, "run_no"], "left")

    def step(acc, i):
        other = F.length(F.regexp_extract(F.substr(F.col("run"), i + 1), r"^[^\p{IsHan}]+", 0))
        n = F.coalesce(F.try_element_at(F.col("m"), i), F.greatest(other, F.lit(1)))
        moved = F.struct((i + n).alias("next"),
                         F.array_append(acc["words"], F.substr(F.col("run"), i + 1, n)).alias("words"))
        return F.when(i == acc["next"], moved).otherwise(acc)

    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("words"))
    words = F.aggregate(F.sequence(F.lit(0), F.length("run") - 1), start, step, lambda acc: acc["words"])
    return walk.select(key_col, F.explode(words).alias("token"))


def count_tokens(tokens: DataFrame, top: int = TOP_TERMS, min_len: int = 2) -> DataFrame:
    """``(position, token, n)`` of the ``top`` most frequent tokens of at least ``min_len`` characters."""
    counts = tokens.where(F.length("token") >= min_len).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.desc("n"), F.asc("token")).limit(top)
    w = Window.orderBy(F.desc("n"), F.asc("token"))
    return best.select(F.row_number().over(w).cast("int").alias("position"), "token", "n")


def label_weights(titled: DataFrame, multiplier: float = 1.0, group_cols=("center",)) -> DataFrame:
    """Per group and label: weight of the row with the largest position, and its display size.

    Label = title without trailing spaces; weight = rank x multiplier truncated
    toward zero; equal labels are overwritten in position order, not summed.
    """
    g = list(group_cols)
    rows = titled.select(*g, trim_spaces_right("title").alias("label"),
                         (F.col("rank") * F.lit(multiplier)).cast("int").alias("weight"), "position")
    last = rows.groupBy(*g, "label").agg(F.max_by("weight", "position").alias("weight"))
    return scale_sizes(last, g)


def scale_sizes(weights: DataFrame, group_cols=("center",), lo: float = SIZE_MIN,
                hi: float = SIZE_MAX) -> DataFrame:
    """Square-root scaling of weights to ``[lo, hi]`` per group; ``lo`` when all weights are equal."""
    g = list(group_cols)
    bounds = weights.groupBy(*g).agg(F.sqrt(F.min("weight")).alias("__lo"),
                                     F.sqrt(F.max("weight")).alias("__hi"))
    joined = weights.join(bounds, g)
    size = F.when(F.col("__hi") == F.col("__lo"), F.lit(lo)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * (F.sqrt("weight") - F.col("__lo")) / (F.col("__hi") - F.col("__lo")))
    return joined.select(*g, "label", "weight", size.alias("size"))
