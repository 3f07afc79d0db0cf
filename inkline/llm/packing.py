"""Packing tokenized documents into sequences of a fixed length, best fit first.

Documents are ranked by length, longest first, and packed in synchronous
rounds, one for each length.  In a round every document of that length looks for the
smallest gap that still holds it; documents that want the same gap are told apart by
their rank, all gaps shrink at once, and the next length follows.

Documents of one length and sequences with one gap are interchangeable, so a round
works on runs of them.  The state is bounded by the sequence length, not by the
number of documents: the rounds yield a short table of rank ranges, and every
document finds its sequence and offset by its own rank, in parallel.  Ranks come from
counts of each length in each task, so token ids are stored once and never sorted.
"""

from __future__ import annotations

import bisect
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.operators.relational import join_small
from inkline.session import checkpoint_root
from inkline.sources.tables import read_table

MAX_TOKENS = 4096
END_OF_TEXT = 1
#: Memory for words whose token ids a Python worker keeps at hand, and what an entry takes besides its word and ids.
CACHE_BYTES = 64 << 20
ENTRY_BYTES = 250
TEXTS_AT_ONCE = 500

PIECE_SCHEMA = "piece int, start long, length long, ids binary, task int, nth long"


class WordEncoder:
    """Token ids of whole texts from ids kept for each word.

    The tokenizer cuts at white space before anything else, so a text's ids are those of
    its space-separated words in turn.  New words of Latin letters, with or without a full
    stop or comma, go straight to the tokenizer's model in lower case and in its own
    alphabet of bytes; other new words take the whole tokenizer.
    """

    PLAIN = re.compile("([A-Za-zß-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_chars = {ord(c): alphabet.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
        self.marks = dict(zip(("", ".", ","), self._encode(["", ".", ","])))
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        model, id_bytes, rest = self.tokenizer.model, self.id_bytes, []
        for w in words:
            m = self.PLAIN.fullmatch(w)
            if not m:
                rest.append(w)
                continue
            stem = m[1].lower()
            if not stem.isascii():
                stem = stem.translate(self.byte_chars)
            self.known[w] = b"".join([id_bytes[t.id] for t in model.tokenize(stem)]) + self.marks[m[2]]
        self.known.update(zip(rest, self._encode(rest)))
        self.known_bytes += sum(ENTRY_BYTES + len(w) + len(self.known[w]) for w in words)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; none for null."""
        if self.known_bytes > CACHE_BYTES:
            self.known.clear()
            self.known_bytes = 0
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        ids = [[*map(self.known.get, w)] for w in words]
        self._learn({word for w, i in zip(words, ids) if None in i for word, known in zip(w, i) if known is None})
        return [b"".join(map(self.known.__getitem__, w) if None in i else i) for w, i in zip(words, ids)]


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenize whole texts, end each with the end-of-text id and cut those longer than a sequence.

    ``ids`` holds a piece's token ids as little-endian 32-bit integers.  A null or empty text has only the
    end-of-text id.  ``nth`` counts the pieces of equal length within a ``task`` from 0.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _encoder(tokenizer_path), Counter()
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                rows = []
                for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                        part = ids[start: start + 4 * max_tokens]
                        length = len(part) // 4
                        rows.append((row, piece, start // 4, length, part, seen[length]))
                        seen[length] += 1
                row, piece, start, length, ids, nth = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), piece.cast(pa.int32()), start, length, ids, batch.column(2).take(row), nth],
                    [id_col, "piece", "start", "length", "ids", "task", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, F.spark_partition_id()).mapInArrow(run, f"`{id_col}` {kind}, {PIECE_SCHEMA}")


def plan_sequences(counts: dict[int, int], max_tokens: int = MAX_TOKENS) -> np.ndarray:
    """Best-fit rounds over the number of pieces of each length.

    Returns rows (first rank, first sequence, pieces per sequence, offset in the sequence),
    ordered by first rank; ranks count all pieces from 0, longest first.
    """
    plan: list[tuple[int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), smallest gap first
    rank = n_sequences = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                each = max_tokens // length
                gaps.append((max_tokens, n_sequences, -(-left // each)))
                n_sequences += gaps[-1][2]
            gap, first, n = gaps.pop(at)
            each = min(gap // length, left)
            full = min(n, left // each)
            plan.append((rank, first, each, max_tokens - gap))
            for rest in ((gap - each * length, first, full), (gap, first + full, n - full)):
                if rest[0] and rest[2]:
                    bisect.insort(gaps, rest)
            rank += full * each
            left -= full * each
    return np.array(plan, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Replace ``task`` and ``nth`` of stored pieces of 1 to ``max_tokens`` tokens by ``sequence_id`` and ``offset``.

    Sequences are filled from offset 0 without gaps.  Equal rows are packed each on its own;
    no pieces give no sequences.
    """
    counts = pieces.groupBy("task", "length").count().checkpoint()
    by_length = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}  # at most max_tokens rows
    plan = plan_sequences(by_length, max_tokens)
    lengths = np.array(sorted(by_length, reverse=True), np.int64)
    longer = np.cumsum([0, *(by_length[n] for n in lengths)])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        rank = longer[np.searchsorted(-lengths, -length.to_numpy())] + nth.to_numpy()
        first, sequence, each, offset = plan[np.searchsorted(plan[:, 0], rank, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return join_small(pieces, before, ["task", "length"]) \
        .select(*kept, place("length", F.col("before") + F.col("nth")).alias("place")).select(*kept, "place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack documents; one row per piece with its token ids, sequence and offset."""
    checkpoint_root(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer_path, id_col, text_col).checkpoint())


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into training sequences of at most 4,096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path())
    return packed.select(*[F.crc32("ids").alias("ids_crc32") if c == "ids" else c for c in packed.columns])
