"""Near-duplicate classes of documents by weighted MinHash with darts.

A text is a weighted set: its runs of five words, weighted by how often each occurs.  Every unit
of weight of every run is a region with its own stream of darts, seeded by the run itself, so equal
runs get equal darts in all documents.  Each dart comes at a random time and hits one of the
signature's coordinates, which keeps its earliest dart.  A document throws darts only until every
coordinate is hit, about 500 whatever its length.  Two documents agree in a coordinate with a
probability equal to their weighted Jaccard similarity.

Documents that agree in a band of coordinates are first held against one of them, so a group of copies
costs one comparison for each member instead of one for each pair.  Only bands that still hold several
classes are compared in full, within tasks, which return no more links than are needed to join the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.components import components
from inkline.llm.rolling import chunks, found_twice, mix
from inkline.operators.relational import join_small
from inkline.session import checkpoint_root
from inkline.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 4
COORDINATES = BANDS * BAND_ROWS
#: Most members of one part of a band, and about the most elements; two parts at a time are compared within a task.
PART_ROWS = 1000
PART_ELEMENTS = 500_000

#: Words are runs of letters and digits, in lower case.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of five words, repeats numbered apart, and the row of each.

    A text of fewer words is one run; one without words has none.
    """
    for chunk in chunks(texts, white=BREAKS, fold=LOWER):
        at = chunk.windows(SHINGLE_WORDS)
        size = np.diff(chunk.first)
        short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
        at, end = np.concatenate([at, chunk.first[short]]), np.concatenate([at + SHINGLE_WORDS, chunk.first[short + 1]])
        rows = chunk.text_of_word[at] + chunk.first_row
        keys = chunk.words_hash.of(at, end)
        by_text = mix(keys + rows.astype(np.uint64))
        again = np.flatnonzero(found_twice(by_text))
        again = again[np.argsort(by_text[again], kind="stable")]
        _, first, count = np.unique(by_text[again], return_index=True, return_counts=True)
        nth = np.arange(len(again)) - np.repeat(first, count)
        keys[again] = mix(keys[again] + nth.astype(np.uint64))
        yield keys, rows


def signatures(keys: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The earliest dart of each coordinate, by row; zeros for rows without elements."""
    weight = np.bincount(rows, minlength=n_rows)
    until = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(weight, 1)
    signature = np.zeros(n_rows * COORDINATES, np.uint64)
    time, dart = np.zeros(len(keys)), np.zeros(len(keys), np.uint64)
    while len(keys):
        hits = []
        active = np.arange(len(keys))
        # The first dart beyond the limit is kept back, in case the row needs more.
        nth = np.zeros(len(keys), np.uint64)
        while len(active):
            coming = dart[active] == 0
            new = active[coming]
            nth[new] += np.uint64(1)
            dart[new] = mix(keys[new] + mix(nth[new])) | np.uint64(1)
            time[new] += -np.log(((dart[new] >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            active = active[time[active] < until[rows[active]]]
            hits.append((time[active], rows[active] * COORDINATES + (mix(dart[active]) % np.uint64(COORDINATES)).astype(np.int64), dart[active]))
            dart[active] = 0
        when, where, what = map(np.concatenate, zip(*hits))
        latest_first = np.argsort(-when, kind="stable")
        signature[where[latest_first]] = what[latest_first]
        empty = (signature.reshape(n_rows, COORDINATES) == 0).any(axis=1) & (weight > 0)
        left = empty[rows]
        keys, rows = keys[left], rows[left]
        until *= 2
        time, dart = np.zeros(len(keys)), np.zeros(len(keys), np.uint64)
    return signature.reshape(n_rows, COORDINATES)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row_key, size, bands``: the number of elements, and one key for each band."""
    for batch in batches:
        for keys, rows in shingles(batch.column("text")):
            if not len(keys):
                continue
            there, rows = np.unique(rows, return_inverse=True)
            signature = signatures(keys, rows, len(there))
            values = np.tile(np.arange(BANDS, dtype=np.uint64), (len(there), 1))
            for i in range(BAND_ROWS):
                values = mix(values + signature[:, i::BAND_ROWS])
            values = values.view(np.int64)
            offsets = np.arange(len(there) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays([batch.column("row_key").take(pa.array(there)), pa.array(np.bincount(rows).astype(np.int32)),
                                              pa.ListArray.from_arrays(offsets, values.ravel())], ["row_key", "size", "bands"])


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each row; 0 if one has no words."""
    sides = [tuple(map(np.concatenate, zip(*shingles(x)))) for x in (left, right)]
    sizes = [np.bincount(rows, minlength=len(left)) for _, rows in sides]
    # A run cannot occur twice on one side, so what is found twice in a row is shared.
    keys = np.concatenate([mix(keys + mix(rows.astype(np.uint64))) for keys, rows in sides])
    shared = np.bincount(sides[0][1][found_twice(keys)[: len(sides[0][1])]], minlength=len(left))
    return shared / np.maximum(sizes[0] + sizes[1] - shared, 1)


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            near = similarity(batch.column("text_a"), batch.column("text_b")) >= MIN_SIMILARITY
            yield batch.select(["a", "b"]).filter(pa.array(near))


def _near(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts are similar."""
    return pairs.join(texts.select(F.col("row_key").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("row_key").alias("b"), F.col("text").alias("text_b")), "b") \
        .mapInArrow(_check, "a long, b long").checkpoint()


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row_key, elements``: all elements of each text, as unsigned 64-bit values."""
    for batch in batches:
        for keys, rows in shingles(batch.column("text")):
            order = np.argsort(rows, kind="stable")
            there, first = np.unique(rows[order], return_index=True)
            elements = [x.tobytes() for x in np.split(keys[order], first[1:])] if len(there) else []
            yield pa.RecordBatch.from_arrays([batch.column("row_key").take(pa.array(there)), pa.array(elements, pa.binary())], ["row_key", "elements"])


def _joining(part: pa.Table) -> pa.Table:
    """``a, b``: similar members of different classes, one link between every two groups that are not joined yet."""
    row_key, group = part.column("row_key").to_numpy(), np.unique(part.column("class_key").to_numpy(), return_inverse=True)[1]
    # The largest class comes last, as its members need no comparison with each other.
    largest = group == np.bincount(group).argmax()
    order = np.argsort(largest, kind="stable")
    row_key, group = row_key[order], group[order]
    elements = [np.frombuffer(x, np.uint64) for x in part.column("elements").take(pa.array(order)).to_pylist()]
    size = np.array([len(x) for x in elements])
    first = np.cumsum(size) - size
    names, element = np.unique(np.concatenate(elements), return_inverse=True)
    mine = np.zeros(len(names), np.int16)
    a, b = [row_key[:0]], [row_key[:0]]
    for i in range(len(order) - largest.sum()):
        if (group == group[i]).all():
            break
        at = first[i + 1]
        mine[element[first[i]: at]] = 1
        shared = np.add.reduceat(mine[element[at:]], first[i + 1:] - at, dtype=np.int64)
        mine[element[first[i]: at]] = 0
        near = shared / (size[i] + size[i + 1:] - shared) >= MIN_SIMILARITY
        near = np.flatnonzero(near & (group[i + 1:] != group[i])) + i + 1
        joined, one = np.unique(group[near], return_index=True)
        a.append(np.full(len(one), row_key[i]))
        b.append(row_key[near[one]])
        group[np.isin(group, joined)] = group[i]
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _links(bands: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all similar texts that share a band."""
    by_band = bands.select("row_key", "size", F.explode("bands").alias("band"))
    heads = by_band.groupBy("band").agg(F.min("row_key").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    held = by_band.join(heads, "band").select("band", "row_key", "size", "head").checkpoint()
    shared = held.select("row_key").distinct()
    texts = docs.join(shared, "row_key", "left_semi").groupBy("row_key").agg(F.first("text").alias("text")).checkpoint()
    # Copies mostly share their smallest head.
    found = _near(held.where("row_key != head").groupBy("row_key").agg(F.min("head").alias("b")).withColumnRenamed("row_key", "a"), texts)

    # Bands of one class are done.  Each text is compared in its largest other band first, which settles most of the rest.
    for largest_only in (True, False):
        classes = components(found).select(F.col("id").alias("row_key"), F.col("class_id").alias("class_key"))
        members = held.join(classes, "row_key", "left").select("band", "row_key", "size", F.coalesce("class_key", "row_key").alias("class_key")).checkpoint()
        parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_ROWS, F.sum("size") / PART_ELEMENTS)).cast("int")
        mixed = members.groupBy("band").agg(parts.alias("parts"), F.count(F.lit(1)).alias("n"), F.min("class_key").alias("low"), F.max("class_key").alias("high")) \
            .where("low != high").select("band", "parts", "n")
        apart = members.join(mixed, "band").select("row_key", "class_key", "n", "band", "parts")
        if largest_only:
            apart = apart.groupBy("row_key", "class_key").agg(F.max(F.struct("n", "band", "parts")).alias("most")).select("row_key", "class_key", "most.*")
        apart = apart.checkpoint()
        elements = texts.join(apart.select("row_key").distinct(), "row_key", "left_semi") \
            .select("row_key", "text").mapInArrow(_elements, "row_key long, elements binary")
        # Every two parts of a band meet in a task.
        met = apart.join(elements, "row_key").withColumn("part", F.pmod(F.hash("row_key"), "parts")) \
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
            .groupBy("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        found = found.unionByName(met.applyInArrow(_joining, "a long, b long").checkpoint())
    return found


#: A text with a word; others are never linked to anything.
WITH_WORD = "[0-9A-Za-z\\x{80}-\\x{10FFFF}]"


def _members(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, row_key, alone, class_key`` of every row; ``alone`` rows have no words."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("row_key", F.xxhash64("text"))
    # One row stands for all equal texts.
    bands = docs.select("row_key", "text").mapInArrow(_bands, "row_key long, size int, bands array<long>")
    bands = bands.groupBy("row_key").agg(F.first("size").alias("size"), F.first("bands").alias("bands")).checkpoint()
    links = _links(bands, docs)
    classes = components(links).select(F.col("id").alias("row_key"), F.col("class_id").alias("class_key"))
    return docs.select("doc_id", "row_key", (~F.coalesce(F.col("text").rlike(WITH_WORD), F.lit(False))).alias("alone")) \
        .join(classes, "row_key", "left").withColumn("class_key", F.coalesce("class_key", "row_key"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, class_id`` of every document; a class is named by its smallest id.

    Classes join documents over chains of similarity 0.8 or more.  Rows with equal texts are always in
    one class; documents without a word, null ones too, are classes of their own.  Rows that repeat an id
    are kept.  A null id is never chosen as a name unless the whole class has none.
    """
    members = _members(docs, id_col, text_col)
    names = members.where("not alone").groupBy("class_key").agg(F.min("doc_id").alias("name"))
    return members.join(names, "class_key", "left").select("doc_id", F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("name")).alias("class_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of each near-duplicate class, with all their columns.

    A null id counts as the largest.  Of rows that repeat both id and text one stays.  Documents without a word all stay.
    """
    rows = _members(docs, id_col, text_col).where("not alone").groupBy("class_key", "doc_id", "row_key").agg(F.count(F.lit(1)).alias("n"))
    first = rows.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "n")).alias("first"))
    # Named apart from whatever columns the documents bring.
    key, n = "__near_key", "__near_n"
    first = first.select(F.xxhash64("first.doc_id", "first.row_key").alias(key), F.col("first.n").alias(n)).checkpoint()
    keyed = docs.withColumn(key, F.xxhash64(id_col, F.xxhash64(text_col)))
    kept = join_small(keyed, first, key)
    once = kept.where(F.col(n) == 1).unionByName(kept.where(F.col(n) > 1).dropDuplicates([key]))
    wordless = docs.where(~F.coalesce(F.col(text_col).rlike(WITH_WORD), F.lit(False)))
    return once.select(*docs.columns).unionByName(wordless)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
