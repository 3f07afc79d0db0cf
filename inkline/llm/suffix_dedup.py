"""Removal of byte strings that occur more than once in the corpus, by sorted suffixes.

A string of 200 bytes is dealt out by the smallest hash of the 32-byte runs inside it, so equal strings meet
in one task wherever they start.  Neighbouring strings with the same smallest run form a segment.  Segments
whose run is found nowhere else drop out, and equal segments are settled as they are.  What is left are
different segments around a common run.  Their suffixes are sorted eight bytes at a time, and one that stands
alone drops out at once, until those are left that share 200 bytes with another.

Segments around a very frequent run are cut once more, by the second smallest run of their strings, which
equal strings share too.  So a phrase found in a third of all documents is no single task's work.

Equal segments within one batch of a task are settled there, so a passage shared by a third of all documents
costs one row per batch in the shuffle, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.llm.rolling import Chunk, chunks, mix, running
from inkline.llm.spans import gather, join_places, keyed, list_column
from inkline.sources.tables import read_table

LENGTH = 200
RUN = 32
WORD = 8
#: Runs with more different segments than this are dealt out again.
FREQUENT = 10_000
#: Texts searched, and bytes cut out or gathered for sorting, at once.
BLOCK_BYTES = 1 << 20
#: Suffixes sorted at once.
SORTED_AT_ONCE = 1 << 20


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number; numbers are in the order of the bytes."""
    return np.ndarray(max(0, len(data) - WORD + 1), ">u8", data, strides=(1,))


def _run_hashes(data: np.ndarray) -> np.ndarray:
    """A quick hash of each run; different runs that share one only meet in a task."""
    words, n = _words(data).astype(np.uint64), len(data) - RUN + 1
    out = np.zeros(n, np.uint64)
    for d in range(0, RUN, WORD):
        out = (out ^ (out >> np.uint64(29)) ^ words[d: d + n]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(out)


def _segments(chunk: Chunk, but: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """``run, row, start, n, inner``: stretches of ``n`` strings of 200 bytes with the same smallest run.

    ``inner`` marks those that hold the run twice, so that a string may repeat inside them.  ``but`` names a
    run for each text that doesn't count.
    """
    n_strings = len(chunk.data) - LENGTH + 1
    if n_strings <= 0:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, bool))
    runs = _run_hashes(chunk.data)
    if but is not None:
        runs[runs == np.repeat(but, np.diff(chunk.bounds))[: len(runs)]] = np.iinfo(np.uint64).max
    # The minimum of a window is that of the end of one block and the beginning of the next.
    width = LENGTH - RUN + 1
    padded = np.full(-(-len(runs) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(runs)] = runs
    blocks = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(to_end[:n_strings], from_start[width - 1: width - 1 + n_strings])
    row = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))[:n_strings]
    inside = np.arange(n_strings) + LENGTH <= chunk.bounds[1:][row]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(new)
    n = np.diff(np.append(np.searchsorted(np.flatnonzero(inside), start), inside.sum()))
    return least[start], row[start], start, n, _count_inside(runs, least[start], start, start + n + width - 1) > 1


def _count_inside(runs: np.ndarray, run: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How often each run starts from ``start`` up to ``end``."""
    names = np.unique(run)
    if not len(names):
        return np.zeros(0, np.int64)
    # A small table sorts out most places where none of the runs starts.
    low_bits = np.uint64((1 << 20) - 1)
    table = np.zeros(1 << 20, bool)
    table[names & low_bits] = True
    places = np.flatnonzero(table[runs & low_bits])
    name = np.minimum(np.searchsorted(names, runs[places]), len(names) - 1)
    found = names[name] == runs[places]
    ordered = np.sort(name[found] * len(runs) + places[found])
    name = np.searchsorted(names, run)
    low, high = (np.searchsorted(ordered, name * len(runs) + at) for at in (start, np.minimum(end, len(runs))))
    return high - low


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``run, content, row_key, start, n, known, inner`` of all segments; known ones equal another in the batch."""
    for batch in batches:
        found = []
        for chunk in chunks(batch.column("text"), BLOCK_BYTES):
            run, row, start, n, inner = _segments(chunk)
            content = chunk.bytes_hash.of(start, start + n + LENGTH - 1)
            found.append((run, content, row + chunk.first_row, start - chunk.bounds[row], n, inner))
        if not found:
            continue
        run, content, row, start, n, inner = map(np.concatenate, zip(*found))
        _, first, which, count = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
        known = count[which] > 1
        ask = np.zeros(len(run), bool)
        ask[first] = True
        # The others need no partner: neighbours become one row, dealt out by a key of its own.
        rest = np.flatnonzero(~ask)
        cut = np.ones(len(rest), bool)
        cut[1:] = (row[rest][1:] != row[rest][:-1]) | (start[rest][1:] != (start + n)[rest][:-1])
        heads = rest[cut]
        total = np.add.reduceat(n[rest], np.flatnonzero(cut)) if len(rest) else n[:0]
        row_key = batch.column("row_key").to_numpy()
        own = mix(row_key[row[heads]].view(np.uint64) + start[heads].astype(np.uint64))
        asks = np.flatnonzero(ask)
        pick = np.concatenate([asks, heads])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([run[asks], own]).view(np.int64)), pa.array(np.concatenate([content[asks], own]).view(np.int64)),
            pa.array(row_key[row[pick]]), pa.array(start[pick].astype(np.int32)),
            pa.array(np.concatenate([n[asks], total]).astype(np.int32)), pa.array(known[pick]), pa.array(inner[pick])],
            ["run", "content", "row_key", "start", "n", "known", "inner"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``run, row_key, start, single, bytes`` of the segments listed for each text; frequent ones in smaller pieces."""
    for batch in batches:
        run, row = list_column(batch.column("places"), 0)
        start, n, single, frequent = (list_column(batch.column("places"), i)[0] for i in (1, 2, 3, 4))
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        block = running(n + LENGTH - 1)[:-1] // BLOCK_BYTES
        for places in np.split(np.arange(len(run)), np.flatnonzero(np.diff(block)) + 1):
            for again in (False, True):
                at = places[frequent[places] == again]
                parts = [texts[r][a: a + k + LENGTH - 1] for r, a, k in zip(row[at].tolist(), start[at].tolist(), n[at].tolist())]
                if not parts:
                    continue
                key, begin = run[at], start[at]
                if again:
                    data, bounds = b"".join(parts), running(np.array([len(p) for p in parts]))
                    second, part, piece, size, _ = _segments(Chunk(np.frombuffer(data, np.uint8), bounds, 0), key.view(np.uint64))
                    parts = [data[a: a + k + LENGTH - 1] for a, k in zip(piece.tolist(), size.tolist())]
                    key, begin, at = mix(key[part].view(np.uint64) + mix(second)).view(np.int64), begin[part] + piece - bounds[part], at[part]
                yield pa.RecordBatch.from_arrays([
                    pa.array(key), batch.column("row_key").take(pa.array(row[at])), pa.array(begin.astype(np.int32)), pa.array(single[at]),
                    pa.array(parts, pa.binary())], ["run", "row_key", "start", "single", "bytes"])


def repeated_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, at_once: int = SORTED_AT_ONCE) -> np.ndarray:
    """Places in ``at`` whose next 200 bytes also follow another place of the same group, in rising order.

    ``group`` numbers the groups from 0 on and never falls.
    """
    words = _words(data)
    if len(at) > at_once:
        # Equal strings have equal words, so they stay together.
        share = np.zeros(len(at), np.uint8 if len(at) < 255 * at_once else np.uint32)
        for i in range(0, len(at), at_once):
            some = at[i: i + at_once]
            share[i: i + at_once] = mix(sum(mix(words[some + d].astype(np.uint64) + np.uint64(d)) for d in range(0, LENGTH, 48))) % np.uint64(len(at) // at_once + 1)
        parts = [share == k for k in range(len(at) // at_once + 1)]
        return np.sort(np.concatenate([_sorted_out(words, at[p], group[p]) for p in parts]))
    return np.sort(_sorted_out(words, at, group))


def _sorted_out(words: np.ndarray, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    new = np.ones(len(at), bool)
    new[1:] = group[1:] != group[:-1]
    for depth in range(0, LENGTH, WORD):
        word, group, heads = words[at + depth].astype(np.uint64), np.cumsum(new) - 1, np.flatnonzero(new)
        # Groups that go on alike are in order already.
        mixed = np.zeros(len(heads), bool)
        mixed[group[word != word[heads][group]]] = True
        sort = np.flatnonzero(mixed[group])
        order = sort[np.lexsort((word[sort], group[sort]))]
        at[sort], word[sort] = at[order], word[order]
        new[1:] |= word[1:] != word[:-1]
        shared = ~(new & np.append(new[1:], True)) if len(new) else new
        at, new = at[shared], new[shared]
    return at


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``run`` in tables that hold all rows of their runs."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and sum(b.nbytes for b in held) >= BLOCK_BYTES:
            other = np.flatnonzero(batch.column("run").to_numpy() != held[-1].column("run")[-1].as_py())
            if len(other):
                yield pa.Table.from_batches([*held, batch.slice(0, other[0])])
                held, batch = [], batch.slice(other[0])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row_key, start, n``: strings of segments that another segment of the run, or another place in one, holds too."""
    for rows in _whole_runs(batches):
        parts = rows["bytes"].cast(pa.large_binary()).combine_chunks()
        _, offsets, data = parts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[parts.offset: parts.offset + len(parts) + 1]
        run, n = rows["run"].to_numpy(), np.diff(bounds) - LENGTH + 1
        segment = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(segment)) + (bounds[:-1] - running(n)[:-1])[segment]
        places = repeated_suffixes(np.frombuffer(data, np.uint8), at, running(run[1:] != run[:-1])[segment])
        segment = np.searchsorted(bounds, places, "right") - 1
        keep = rows["single"].to_numpy()[segment]
        places, segment = places[keep], segment[keep]
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1] + 1) | (segment[1:] != segment[:-1])
        heads = np.flatnonzero(new)
        n = np.diff(np.append(heads, len(places)))
        places, segment = places[heads], segment[heads]
        yield pa.RecordBatch.from_arrays([
            pa.array(rows["row_key"].to_numpy()[segment]), pa.array((rows["start"].to_numpy()[segment] + places - bounds[segment]).astype(np.int32)),
            pa.array(n.astype(np.int32))], ["row_key", "start", "n"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each text."""
    for batch in batches:
        out = []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            data = (text or "").encode()
            kept, done, spans = [], 0, 0
            for start, n in sorted((p["start"], p["n"]) for p in places or ()):
                if start > done or not spans:
                    kept.append(data[done: start])
                    spans += 1
                done = max(done, start + n + LENGTH - 1)
            kept = b"".join([*kept, data[done:]])
            out.append((len(data), len(data) - len(kept), spans, kept))
        if out:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*out))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    Every byte in a string of 200 bytes that starts at two places or more is removed, at all of them.
    What is kept is binary, as a character may lose some of its bytes.  Rows that repeat an id and text are
    documents like any others and so lose what they share; a null or empty text has no bytes.  Runs in more than
    ``frequent`` different segments are dealt out to several tasks, with the same result.
    """
    docs = keyed(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    segments = docs.select("row_key", "text").mapInArrow(_find, "run long, content long, row_key long, start int, n int, known boolean, inner boolean")
    by_run = Window.partitionBy("run")
    equal = Window.partitionBy("run", "content")
    shared = segments.withColumn("copies", F.count(F.lit(1)).over(equal)).withColumn("all", F.count(F.lit(1)).over(by_run)) \
        .where("all > 1 or known or inner") \
        .withColumn("first", F.row_number().over(equal.orderBy("row_key", "start")) == 1) \
        .withColumn("unlike", F.count(F.when(F.col("first"), 1)).over(by_run)) \
        .select("*", (F.col("known") | (F.col("copies") > 1)).alias("whole")).checkpoint()
    whole = shared.where("whole").select("row_key", "start", "n")
    # One of all equal segments is enough to find what others share with them.
    unlike = shared.where("first and (all > copies or inner and not whole)").select(
        "row_key", "run", "start", "n", (~F.col("whole")).alias("single"), (F.col("unlike") > frequent).alias("frequent"))
    places = gather(unlike, "row_key", "run", "start", "n", "single", "frequent")
    parts = join_places(docs, places, "row_key", "places", "inner", item_bytes=32) \
        .mapInArrow(_cut_out, "run long, row_key long, start int, single boolean, bytes binary")
    sorted_out = parts.repartition("run").sortWithinPartitions("run").mapInArrow(_sort_runs, "row_key long, start int, n int")
    repeated = gather(whole.unionByName(sorted_out), "row_key", "start", "n")
    return join_places(docs, repeated, "row_key", "places", "left").mapInArrow(
        _without, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes without strings of 200 that occur elsewhere, as counts and a digest."""
    left = remove_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
