"""Quality rules: how much of a text lies in repeated word runs and repeated lines.

Every text is measured whole and on its own, so the job is one pass without a
shuffle.  Rolling hashes find the word runs of several lengths that occurred earlier in the
text; the characters of the words in such runs, as a share of the characters of all
words, are held against a limit for each length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkline.llm.rolling import Chunk, chunks, covered, found_twice, mix
from inkline.llm.spans import slices
from inkline.sources.tables import read_table

#: By length in words: the largest share of characters in runs that occurred earlier. One repeated
#: sentence in a short text stays within these limits.
MAX_REPEATED_CHARS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
MAX_REPEATED_LINE_CHARS = 0.20
MAX_SYMBOLS_PER_WORD = 0.10
MIN_WORDS = 50
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

STATS_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, dup_line_chars long, max_repeat_excess double")


def _repeated_runs(chunk: Chunk) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 3 words and each length of ``MAX_REPEATED_CHARS``: first words of the runs found twice, and their keys.

    A run can only occur twice if the shorter run at its start does, so each length looks at what is left.
    """
    at = chunk.windows(3)
    for n in (3, *MAX_REPEATED_CHARS):
        at = at[at + n <= chunk.first[1:][chunk.text_of_word[at]]]
        keys = mix(chunk.words_hash.of(at, at + n) + chunk.text_of_word[at].astype(np.uint64))
        twice = found_twice(keys)
        at = at[twice]
        yield n, at, keys[twice]


def _lines(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """By text: lines with a word that equal an earlier line, and the characters of their words."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.sort(np.concatenate([chunk.bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, chunk.bounds[1:]]), kind="stable")
    text = np.sort(np.concatenate([np.arange(len(chunk)), np.searchsorted(chunk.bounds, breaks, "right") - 1]), kind="stable")
    first, last = np.searchsorted(chunk.starts, starts), np.searchsorted(chunk.starts, ends)
    full = last > first
    starts, ends, text = starts[full], ends[full], text[full]
    keys = mix(chunk.bytes_hash.of(starts, ends) + text.astype(np.uint64))
    _, seen_first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[seen_first] = False
    size = chunk.word_chars_before[last[full]] - chunk.word_chars_before[first[full]]
    count = lambda weight: np.bincount(text[again], weight, len(chunk)).astype(np.int64)
    return count(None), count(size[again])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``STATS_SCHEMA`` for a column of texts."""
    parts = []
    for chunk in chunks(texts):
        size = chunk.chars[chunk.ends] - chunk.chars[chunk.starts]
        chunk.word_chars_before = np.concatenate([[0], np.cumsum(size)])
        n_words, word_chars = np.diff(chunk.first), chunk.per_text(size)
        n_symbols = np.diff(np.searchsorted(np.flatnonzero(SYMBOLS[chunk.data]), chunk.bounds))
        n_dup_lines, dup_line_chars = _lines(chunk)
        share = 1 / np.maximum(word_chars, 1)
        excess = dup_line_chars * share - MAX_REPEATED_LINE_CHARS
        for n, at, keys in _repeated_runs(chunk):
            if n == 3:
                n_repeat = chunk.per_text(covered(len(size), at, n))
                continue
            again = np.ones(len(at), bool)
            again[np.unique(keys, return_index=True)[1]] = False
            chars = chunk.per_text(covered(len(size), at[again], n) * size)
            excess = np.maximum(excess, chars * share - MAX_REPEATED_CHARS[n])
        failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
        kept = ~failed & (excess <= 0) & (n_symbols <= MAX_SYMBOLS_PER_WORD * n_words)
        parts.append((n_words, word_chars, n_symbols, n_dup_lines, n_repeat, failed, kept, dup_line_chars, excess))
    names = [x.split()[0] for x in STATS_SCHEMA.split(", ")]
    columns = zip(*parts) if parts else ([np.zeros(0)] for _ in names)
    return dict(zip(names, map(np.concatenate, columns)))


def repetition_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its id, its counts and whether the rules keep it.

    A null or empty text has no words and is not kept.  Repeated rows are measured
    each on its own; columns other than the id and the text are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            stats = {k: pa.array(v) for k, v in measure(batch.column(1)).items()}
            yield pa.RecordBatch.from_arrays([batch.column(0), *stats.values()], [id_col, *stats])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {STATS_SCHEMA}")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(measure(batch.column(at))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    return repetition_stats(read_table(spark, sf_dir, "documents"))
