"""Ranked search of documents by the words of many short items.

A first pass stores, for each document, how often it holds each word of the items, and
gathers word counts over all documents.  A second pass searches the stored counts in
parallel, a block of documents at a time:

* Short posting lists are added up word by word into one array of sums.
* These sums then act as a single list beside the long ones.  Documents are visited in
  order of their ids; runs whose largest possible score is under the item's twentieth
  best so far are skipped, and a long list is only looked up for documents that can
  still reach it.

Every block yields its best documents for each item, and Spark keeps the best of all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.session import checkpoint_root
from inkline.sources.tables import read_table

BEST = 20
#: Items are searched together as long as their texts stay under this size.
ITEM_BYTES = 16 << 20
#: A list is long if it holds more than one in LONG_SHARE documents of a block.
LONG_SHARE = 16
#: Documents that are visited or skipped together.
RUN = 256
TEXTS_AT_ONCE = 500

#: ASCII letters in lower case and digits stay, other ASCII characters part words, all other bytes stay.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def count_words(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, all words of the text as ``n``, and the lists ``term`` and ``tf`` of its words in ``vocabulary``."""
    n_terms = max(len(vocabulary), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [words(t) for t in batch.column(1).to_pylist()]
            n = np.array([len(t) for t in texts], np.int64)
            found = np.concatenate([np.fromiter(map(vocabulary.get, t, repeat(-1)), np.int64, len(t)) for t in texts])
            doc = np.repeat(np.arange(len(texts)), n)[found >= 0]
            pairs, tf = np.unique(doc * n_terms + found[found >= 0], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * n_terms).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % n_terms, tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *lists], ["doc_id", "n", "term", "tf"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, n long, term array<int>, tf array<int>")


@dataclass
class Lists:
    """Posting lists of one block of documents, which are numbered in the order of their ids."""

    n_docs: int
    start: np.ndarray  # of each term's list
    doc: np.ndarray
    score: np.ndarray  # of each posting, for one occurrence of its term in an item
    highest: dict[int, np.ndarray]  # of each long list, by run of documents

    @classmethod
    def of(cls, n_docs: int, n_terms: int, doc: np.ndarray, term: np.ndarray, score: np.ndarray) -> Lists:
        order = np.lexsort((doc, term))
        doc, term, score = doc[order], term[order], score[order]
        start = np.searchsorted(term, np.arange(n_terms + 1))
        highest = {}
        for t in np.flatnonzero(np.diff(start) * LONG_SHARE > n_docs):
            highest[int(t)] = np.zeros(-(-n_docs // RUN), np.int64)
            np.maximum.at(highest[int(t)], doc[start[t]: start[t + 1]] // RUN, score[start[t]: start[t + 1]])
        return cls(n_docs, start, doc, score, highest)

    def best(self, item: dict[int, int], least: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The ``k`` best documents for an item, highest score first, then lowest number.

        ``item`` counts its terms.  Documents under the score ``least`` may be left out; the last value
        returned is the same bound for the next block.
        """
        sums = np.zeros(self.n_docs, np.int64)
        for t, times in item.items():
            if t not in self.highest:
                part = slice(self.start[t], self.start[t + 1])
                sums[self.doc[part]] += times * self.score[part]
        if self.n_docs >= k:
            least = max(least, int(np.partition(sums, -k)[-k]))
        long = [(t, times * self.highest[t]) for t, times in item.items() if t in self.highest]
        bound = np.maximum.reduceat(sums, np.arange(0, self.n_docs, RUN)) + sum(high for _, high in long)
        top_doc = top_score = np.zeros(0, np.int64)
        for run in np.flatnonzero(bound >= least):
            if bound[run] < least:
                continue
            doc = np.arange(run * RUN, min((run + 1) * RUN, self.n_docs))
            score, open_bound = sums[doc], sum(int(high[run]) for _, high in long)
            for t, high in long:
                able = score + open_bound >= least
                doc, score = doc[able], score[able]
                part = slice(self.start[t], self.start[t + 1])
                at = np.minimum(np.searchsorted(self.doc[part], doc), part.stop - part.start - 1)
                score = score + np.where(self.doc[part][at] == doc, item[t] * self.score[part][at], 0)
                open_bound -= int(high[run])
            good = score >= least
            doc, score = np.concatenate([top_doc, doc[good]]), np.concatenate([top_score, score[good]])
            order = np.lexsort((doc, -score))[:k]
            top_doc, top_score = doc[order], score[order]
            if len(order) == k:
                least = max(least, int(top_score[-1]))
        return top_doc, top_score, least


def search(docs: DataFrame, items: DataFrame, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text",
           k: int = BEST, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` best documents of every item as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A document's score adds up, over the item's words with their repeats, the word's weight times a
    share that grows with its occurrences and shrinks with the length of the document.  Only scores
    above 0 count.  Equal scores are ranked by id; rows that repeat an id are ranked each on its own.

    A null or empty text has no words, in items as in documents.  Texts of rows with the same item id
    are searched as one item, in which equal rows count once.  Other columns are not looked at.  Without documents or items
    there are no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    wanted = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).distinct() \
        .groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_list("text"))).alias("text"))
    parts = 1 + wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // item_bytes
    part_of = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    kind = items.schema[item_col].dataType.simpleString()
    found = [_search_part(docs, wanted.where(part_of == part).toArrow(), kind, id_col, text_col, k) for part in range(parts)]
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_part(docs: DataFrame, wanted: pa.Table, item_kind: str, id_col: str, text_col: str, k: int) -> DataFrame:
    """The best documents of each block of documents for all items of a table of limited size."""
    item_words = [words(t) for t in wanted.column("text").to_pylist()]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for item in item_words for w in item))}
    item_ids = wanted.column("item_id").combine_chunks()
    counted = count_words(docs, vocabulary, id_col, text_col).checkpoint()

    n_docs, n_words = counted.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # a row for each word of the items
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    terms = [{vocabulary[w]: times for w, times in Counter(item).items() if weight[vocabulary[w]]} for item in item_words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = [1] * len(terms)
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pc.sort_indices(batch.column("doc_id"), null_placement="at_start"))
            length, held = batch.column("n").to_numpy(), batch.column("term").value_lengths().to_numpy()
            doc = np.repeat(np.arange(len(held)), held)
            term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "tf"))
            long_text = 75 + 25 * length * n_docs // max(n_words, 1)
            score = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * long_text[doc]))
            lists = Lists.of(len(held), len(weight), doc, term, score)
            for i, item in enumerate(terms):
                top, scores, least[i] = lists.best(item, least[i], k)
                if len(top):
                    yield pa.RecordBatch.from_arrays([item_ids.take(pa.array([i] * len(top))), batch.column("doc_id").take(pa.array(top)),
                                                      pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, f"item_id {item_kind}, doc_id {counted.schema['doc_id'].dataType.simpleString()}, score long")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for each item of the benchmark, to see what the corpus says about its questions."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
