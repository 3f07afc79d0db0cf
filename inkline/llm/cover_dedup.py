"""Removal of word passages that occur earlier in the corpus, found by difference-cover anchors.

Of each text only the runs of 8 words that start at positions 0, 1, 3 and 9 modulo 13 are
hashed.  These residues hold every difference modulo 13, so two equal passages of 20 words
always have a hashed run at the same place inside both, wherever they start.  A run that
occurs once in the corpus drops out; around the others the match is extended to whole
windows of 20 words, and a window survives only where it occurs first.

Neighbouring windows mostly repeat together.  Those with the same smallest run of 8 words form a
stretch, and equal windows always lie in stretches of the same run.  Equal stretches are settled as
they are; only where different ones hold the same run are their windows compared one by one.

What repeats within one batch of a task is settled there, so a passage shared by a third
of all documents costs one row per batch in the shuffle, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.llm.rolling import RangeHash, chunks, covered, found_twice, mix
from inkline.llm.spans import keyed, list_column
from inkline.sources.tables import read_table

WINDOW = 20
PERIOD = 13
COVER = np.isin(np.arange(PERIOD), [0, 1, 3, 9])
ANCHOR = WINDOW - PERIOD + 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, key, pos``: the hashed runs; those that occur again in the same batch have ``-1 - pos``."""
    for batch in batches:
        keys, rows, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for chunk in chunks(batch.column("text")):
            at = chunk.windows(ANCHOR)
            place = at - chunk.first[chunk.text_of_word[at]]
            on_cover = COVER[place % PERIOD]
            at, place = at[on_cover], place[on_cover]
            keys.append(chunk.words_hash.of(at, at + ANCHOR))
            rows.append(chunk.text_of_word[at] + chunk.first_row)
            places.append(place)
        keys, rows, places = map(np.concatenate, (keys, rows, places))
        known = found_twice(keys)
        again = known.copy()
        again[np.unique(keys, return_index=True)[1]] = False
        keys[again] = mix(keys[again] + rows[again].astype(np.uint64) * np.uint64(PERIOD) + places[again].astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows)), pa.array(keys.view(np.int64)), pa.array(np.where(known, -1 - places, places).astype(np.int32))],
            ["doc_id", "key", "pos"])


def _settled(batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that come first in the batch with their keys, and those that repeat one of them; both in document order."""
    rank = batch.column("doc_id").to_pandas().rank(method="dense", na_option="top").to_numpy()[rows]
    row_keys = batch.column("row_key").to_numpy()[rows]
    order = np.lexsort((starts, row_keys, rank, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    # A row that repeats both id and text is the same document.
    again = order[(row_keys[order] != row_keys[first]) | (starts[order] != starts[first])]
    # In document order, neighbouring rows differ little and are compressed well.
    return tuple(x[np.lexsort((starts[x], rows[x]))] for x in (order[new], again))


def _joined(rows: np.ndarray, starts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches in document order, of which those that touch or overlap become one: which are first, and the new lengths."""
    row = rows * (1 << 32)
    end = np.maximum.accumulate(row + starts + n)
    cut = np.ones(len(rows), bool)
    cut[1:] = row[1:] + starts[1:] > end[:-1]
    heads = np.flatnonzero(cut)
    return heads, end[np.append(heads, len(rows))[1:] - 1] - (row + starts)[heads]


def _own_keys(row_keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys that deal out places which need no partner."""
    return mix(row_keys.view(np.uint64) + starts.astype(np.uint64))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, row_key, gone, n, start, run, content``: neighbouring windows around shared anchors with the same smallest run.

    ``gone`` is true for those that repeat an earlier one of the batch, and false if their windows must be compared one by one,
    as other words stand around the same run.  In place of the latter, a row of no windows tells other batches of the run.
    """
    for batch in batches:
        texts = pa.table(batch.select(["text"])).column(0)
        anchors, anchor_rows = list_column(batch.column("places"))
        found = []
        for chunk in chunks(texts):
            mine = (anchor_rows >= chunk.first_row) & (anchor_rows < chunk.first_row + len(chunk))
            shared = np.zeros(len(chunk.starts) + PERIOD, bool)
            at = chunk.first[anchor_rows[mine] - chunk.first_row] + anchors[mine]
            shared[at[at < len(chunk.starts)]] = True
            before = np.concatenate([[0], np.cumsum(shared)])
            at = chunk.windows(WINDOW)
            at = at[before[at + PERIOD] > before[at]]
            if not len(at):
                continue
            places = np.arange(len(chunk.starts) - ANCHOR + 1)
            runs = chunk.words_hash.of(places, places + ANCHOR)
            least, width = runs, 1
            while width < PERIOD:
                step = min(width, PERIOD - width)
                least, width = np.minimum(least[:-step], least[step:]), width + step
            least = least[at]
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1])
            heads = np.flatnonzero(new)
            n, start, run = np.diff(np.append(heads, len(at))), at[heads], least[heads]
            # A window can come twice in a stretch only if the run does.
            size = n + PERIOD - 1
            first = np.cumsum(size) - size
            inside = np.repeat(start - first, size) + np.arange(size.sum())
            twice = np.add.reduceat((runs[inside] == np.repeat(run, size)).astype(np.int64), first) > 1
            text = chunk.text_of_word[start]
            found.append((run, chunk.words_hash.of(start, start + n + WINDOW - 1), text + chunk.first_row, start - chunk.first[text], n, twice))
        if not found:
            continue
        run, content, rows, starts, n, twice = map(np.concatenate, zip(*found))
        asks, again = _settled(batch, rows, starts, run, content)
        _, which = np.unique(run[asks], return_inverse=True)
        unlike = ((np.bincount(which) > 1) | (np.bincount(which, weights=twice[asks]) > 0))[which]
        asks, compared = asks[~unlike], asks[unlike]
        told = compared[np.unique(run[compared], return_index=True)[1]]
        row_keys = batch.column("row_key").to_numpy()[rows]
        out = [(asks, n[asks], np.full(len(asks), -1), run[asks], content[asks]),
               (told, np.zeros(len(told), np.int64), np.full(len(told), -1), run[told], np.zeros(len(told), np.uint64))]
        for gone, which in enumerate((compared, again)):
            heads, length = _joined(rows[which], starts[which], n[which])
            own = _own_keys(row_keys[which[heads]], starts[which[heads]])
            out.append((which[heads], length, np.full(len(heads), gone), own, own))
        pick, n, gone, run, content = map(np.concatenate, zip(*out))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(rows[pick])), pa.array(row_keys[pick]), pa.array(gone == 1, mask=gone < 0),
            pa.array(n.astype(np.int32)), pa.array(starts[pick].astype(np.int32)), pa.array(run.view(np.int64)), pa.array(content.view(np.int64))],
            ["doc_id", "row_key", "gone", "n", "start", "run", "content"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, row_key, gone, n, start, key, key2``: single windows of the listed stretches, and those known to be gone.

    Of equal windows in one batch the first asks for earlier ones elsewhere; the others are known to be repeats.
    """
    for batch in batches:
        texts = pa.table(batch.select(["text"])).column(0)
        all_keys = batch.column("row_key").to_numpy()
        named, place_rows = list_column(batch.column("places"), 0)
        mine = named == all_keys[place_rows]
        place_rows, place, size, gone = place_rows[mine], *(list_column(batch.column("places"), i)[0][mine] for i in (1, 2, 3))
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for chunk in chunks(texts):
            mine = (place_rows >= chunk.first_row) & (place_rows < chunk.first_row + len(chunk)) & ~gone
            if not mine.any():
                continue
            n = size[mine].astype(np.int64)
            at = np.unique(np.repeat(chunk.first[place_rows[mine] - chunk.first_row] + place[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum()))
            second = RangeHash(mix(chunk.words_hash.of(np.arange(len(chunk.starts)), np.arange(len(chunk.starts)) + 1)))
            text = chunk.text_of_word[at]
            found.append((chunk.words_hash.of(at, at + WINDOW), second.of(at, at + WINDOW), text + chunk.first_row, at - chunk.first[text]))
        keys, keys2, rows, starts = map(np.concatenate, zip(*found))
        asks, again = _settled(batch, rows, starts, keys, keys2)
        # Places known to be gone need no partner: neighbours become one row.
        gone_rows, gone_starts = np.concatenate([rows[again], place_rows[gone]]), np.concatenate([starts[again], place[gone]])
        n = np.concatenate([np.ones(len(again), np.int64), size[gone]])
        order = np.lexsort((gone_starts, gone_rows))
        heads, length = _joined(gone_rows[order], gone_starts[order], n[order])
        gone_rows, gone_starts = gone_rows[order[heads]], gone_starts[order[heads]]
        rows, starts = np.concatenate([rows[asks], gone_rows]), np.concatenate([starts[asks], gone_starts])
        own = _own_keys(all_keys[gone_rows], gone_starts)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(rows)), pa.array(all_keys[rows]), pa.array(np.arange(len(rows)) >= len(asks)),
            pa.array(np.concatenate([np.ones(len(asks)), length]).astype(np.int32)), pa.array(starts.astype(np.int32)),
            pa.array(np.concatenate([keys[asks], own]).view(np.int64)), pa.array(np.concatenate([keys2[asks], own]).view(np.int64).astype(np.int32))],
            ["doc_id", "row_key", "gone", "n", "start", "key", "key2"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_words, n_removed, text``: what is left of each text."""
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, row_key, places in zip(*(batch.column(c).to_pylist() for c in ("text", "row_key", "places"))):
            words = (text or "").encode().split()
            n_words.append(len(words))
            places = [np.arange(p["start"], p["start"] + p["n"]) for p in places or () if p["row_key"] == row_key]
            if places:
                starts = np.concatenate(places)
                gone = covered(len(words), starts, WINDOW)
                words = list(compress(words, ~gone))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        if kept:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept)],
                                             ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every document, without the words of repeated windows.

    A window of 20 words is repeated if the same words start at a smaller document id, or earlier in
    the same document.  Rows with equal id and text count as one document and get equal results; a null
    id comes first; null or empty texts have no words.  Other columns are not read.
    """
    # The joins below deal the texts out by this id, so one shuffle of them serves all.
    docs = keyed(docs, id_col, text_col).withColumn("id", F.struct("doc_id"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    same = Window.partitionBy("key")
    anchors = docs.select("doc_id", "text").mapInArrow(_anchors, f"doc_id {kind}, key long, pos int")
    shared = anchors.select("doc_id", "pos", F.count(F.lit(1)).over(same).alias("n"), F.min("pos").over(same).alias("least")).where("n > 1 or least < 0")
    places = shared.groupBy(F.struct("doc_id").alias("id")).agg(F.collect_list(F.greatest("pos", -1 - F.col("pos"))).alias("places"))
    occurrence = F.struct("doc_id", "row_key", "start")
    place = f"doc_id {kind}, row_key long, gone boolean, n int, start int"

    # Equal stretches are settled whole.  Where different ones hold the same run, the first of each kind is left to compare.
    by_run = Window.partitionBy("run")
    stretches = docs.join(places, "id").mapInArrow(_stretches, f"{place}, run long, content long") \
        .withColumn("first", F.min(occurrence).over(Window.partitionBy("run", "content"))) \
        .withColumn("several", F.min("content").over(by_run) != F.max("content").over(by_run)) \
        .withColumn("gone", F.coalesce("gone", F.when(F.col("first") != occurrence, True).when(F.col("several"), False))) \
        .where("n > 0 and gone is not null")
    places = stretches.groupBy(F.struct("doc_id").alias("id")).agg(F.collect_list(F.struct("row_key", "start", "n", "gone")).alias("places"))
    windows = docs.join(places, "id").mapInArrow(_windows, f"{place}, key long, key2 int") \
        .withColumn("first", F.min(occurrence).over(Window.partitionBy("key", "key2")))
    repeated = windows.where(F.col("gone") | (F.col("first") != occurrence)) \
        .groupBy(F.struct("doc_id").alias("id")).agg(F.collect_list(F.struct("row_key", "start", "n")).alias("places"))
    return docs.join(repeated, "id", "left").mapInArrow(_without, f"doc_id {kind}, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words without passages of 20 words seen earlier, as counts and a digest."""
    left = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
