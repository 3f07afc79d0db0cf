"""Tokens of two tokenizers matched by the bytes that they cover.

Both tokenizers cut the same bytes, so a text gives two lists of byte offsets at which
tokens end.  The shorter list is looked up in the longer one by galloping: from the last
place found, steps double until the offset is passed, then a binary search settles it.
Offsets in both lists cut the tokens into groups that cover the same bytes; the places
found also tell which tokens of the other side each token overlaps.

Lists of many texts are laid end to end and searched at once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from inkline.session import checkpoint_root
from inkline.sources.tables import read_table

TEXTS_AT_ONCE = 200
#: Largest table of linked ids that is sent to every task; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20
#: Every GALLOP_STRIDE-th offset is looked up first; those between start where it was found.
GALLOP_STRIDE = 8
#: More than all pairs of ids of two tokenizers.
PAIR_SPAN = 1 << 48


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Index of the first value of ``long`` that is not less than each value of ``short``; both are sorted.

    The last value of ``long`` must not be less than that of ``short``.
    """
    if len(short) <= GALLOP_STRIDE:
        low = np.zeros(len(short), np.int64)
    else:
        low = np.repeat(gallop(short[::GALLOP_STRIDE], long), GALLOP_STRIDE)[: len(short)]
    high, step, last = low.copy(), 1, len(long) - 1
    open_ = np.flatnonzero(long[high] < short)
    while len(open_):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, last)
        open_ = open_[long[high[open_]] < short[open_]]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = long[middle] < short[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return low


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Common ends and overlapping tokens of two lists of token ends that finish at the same offset.

    Returns, for each common end, how many tokens of A and of B finish up to it, and then the places in A and B of
    every two tokens that share a byte.
    """
    if len(ends_a) > len(ends_b):
        common_b, common_a, b, a = overlaps(ends_b, ends_a)
        return common_a, common_b, a, b
    last = gallop(ends_a, ends_b)
    common = np.flatnonzero(ends_b[last] == ends_a) if len(ends_a) else last
    first = np.zeros_like(last)
    first[1:] = last[:-1]
    first[common[:-1] + 1] += 1
    times = last - first + 1
    a = np.repeat(np.arange(len(ends_a)), times)
    b = np.arange(len(a)) + np.repeat(first - np.cumsum(times) + times, times)
    return common + 1, last[common] + 1, a, b


class BytePairs:
    """A byte-level tokenizer file whose token ids follow the order of its merges."""

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        # In a token's name printable Latin-1 characters stand for their bytes, and those from 256 on for the other bytes in turn.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        special = tokenizer.get_added_tokens_decoder()
        self.token_bytes = [b"" if i in special else bytes(map(byte_of.__getitem__, tokenizer.id_to_token(i)))
                            for i in range(tokenizer.get_vocab_size())]
        ranks = {b: i for i, b in enumerate(self.token_bytes) if b}
        self.encoding = Encoding("byte pairs", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A piece model file with byte pieces, which itself puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("\u2581", " ").encode()
                            for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@cache
def _tokenizers(path_a: str, path_b: str) -> tuple[BytePairs, Pieces, np.ndarray, np.ndarray]:
    """Both tokenizers and the sizes of their tokens, loaded once by each Python worker."""
    a, b = BytePairs(path_a), Pieces(path_b)
    return a, b, *(np.array([len(t) for t in side.token_bytes], np.int64) for side in (a, b))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with a byte-level tokenizer (A) and a piece model (B) and match their tokens.

    One row per row of ``docs``: its id, the lists ``a_ids`` and ``b_ids``, and ``a_ends`` and ``b_ends``, how many
    tokens of each side lie before the end of every group.  ``pairs`` lists the distinct pairs of ids whose
    tokens share a byte, as A's id * 2 ** 32 + B's, and ``times`` how many such tokens there are.

    The lists are empty for a null or empty text, and for one whose bytes a tokenizer changes.  Repeated rows are
    aligned each on its own, and other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side, a_sizes, b_sizes = _tokenizers(path_a, path_b)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                ids = []
                for text, a, b in zip(texts, a_side.encode(texts), b_side.encode(texts)):
                    same = text and all(b"".join(map(side.token_bytes.__getitem__, tokens)) == b" " + text.encode()
                                        for side, tokens in ((a_side, a), (b_side, b)))
                    ids.append((a, b) if same else ([], []))
                a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int32) for side in zip(*ids))
                a_texts, b_texts = (np.cumsum([len(tokens) for tokens in side]) for side in zip(*ids))
                a_ends, b_ends, a, b = overlaps(np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids]))
                groups = np.searchsorted(a_ends, a_texts, "right")
                text_of_group = np.repeat(np.arange(len(texts)), np.diff(groups, prepend=0))
                text_of_link = np.searchsorted(a_texts, a, "right")
                pairs, times = np.unique(text_of_link * PAIR_SPAN + a_ids[a] * np.int64(len(b_sizes)) + b_ids[b], return_counts=True)
                text_of_pair, pairs = np.divmod(pairs, PAIR_SPAN)
                links = np.searchsorted(text_of_pair, np.arange(len(texts)), "right")
                pairs = (pairs // len(b_sizes) << 32) + pairs % len(b_sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), _lists(a_ids, a_texts), _lists(b_ids, b_texts),
                     _lists((a_ends - np.concatenate([[0], a_texts])[text_of_group]).astype(np.int32), groups),
                     _lists((b_ends - np.concatenate([[0], b_texts])[text_of_group]).astype(np.int32), groups),
                     _lists(pairs, links), _lists(times.astype(np.int32), links)],
                    ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends", "pairs", "times"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, a_ids array<int>, b_ids array<int>, a_ends array<int>, "
                                                         "b_ends array<int>, pairs array<long>, times array<int>")


@F.arrow_udf(StringType())
def groups_sha256(a_ids: pa.Array, a_ends: pa.Array, b_ids: pa.Array, b_ends: pa.Array) -> pa.Array:
    """Checksum of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
    out = []
    for a, i, b, j in zip(*(column.to_numpy(zero_copy_only=False) for column in (a_ids, a_ends, b_ids, b_ends))):
        # Each id is followed by a comma, but by a bar or semicolon at the end of its group.
        marks = np.full(len(a) + len(b), ",")
        n_a, n_b = np.diff(i, prepend=0), np.diff(j, prepend=0)
        marks[i + j - n_b - 1], marks[i + j - 1] = "|", ";"
        ids = np.empty(len(marks), np.int64)
        from_a = np.repeat(np.tile([True, False], len(i)), np.stack([n_a, n_b], 1).ravel())
        ids[from_a], ids[~from_a] = a, b
        text = "".join(chain.from_iterable(zip(map(str, ids.tolist()), marks.tolist())))
        out.append(hashlib.sha256(text[:-1].encode()).hexdigest() if text else "")
    return pa.array(out, pa.string())


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair``, the number of rows that hold it as ``docs``, and whether no other pair of its A id has more (``best``)."""
    docs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("pair").alias("docs"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))  # at most a row for each token of B
    return docs.withColumn("best", F.col("docs") == F.max("docs").over(of_a))


def link_statistics(aligned: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links that no other link of the same A id beats in the number of rows that hold it, and
    ``count_sum`` adds up that number over all links.
    """
    checkpoint_root(aligned.sparkSession)
    stored = aligned.withColumn("aligned_row", F.monotonically_increasing_id()).checkpoint()
    counts = count_links(stored).checkpoint()
    if 64 * counts.count() <= broadcast_bytes:
        counts = F.broadcast(counts)
    links = stored.select("aligned_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(counts, "pair").groupBy("aligned_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    return stored.join(sums, "aligned_row", "left").select(*kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")])


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    sizes = [F.size(c).cast("long").alias(n) for c, n in (("a_ids", "n_a"), ("b_ids", "n_b"), ("a_ends", "n_groups"))]
    digest = aligned.select("doc_id", *sizes, groups_sha256("a_ids", "a_ends", "b_ids", "b_ends").alias("groups_sha256"), "pairs", "times")
    return link_statistics(digest).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
