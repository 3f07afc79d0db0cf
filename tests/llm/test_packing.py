"""Packed pieces against the plain tokenizer, and how full the sequences are."""

import os
import zlib

import numpy as np
from corpus_rows import documents, pairs, stored
from tokenizers import Tokenizer

from inkline.llm.packing import MAX_TOKENS, pack_documents, packed_sequences, tokenizer_path


def check(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(os.environ["TOKENIZER_DIR"]))
    expected = []
    for doc_id, text in pairs(docs):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id, k, at, len(ids[at: at + MAX_TOKENS]), zlib.crc32(ids[at: at + MAX_TOKENS].tobytes()))
                     for k, at in enumerate(range(0, len(ids), MAX_TOKENS))]
    got = pack_documents(docs, tokenizer_path()).toPandas()
    got["ids_crc32"] = got.ids.map(zlib.crc32)
    assert sorted(map(repr, got[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).where(got.notna(), None).itertuples(index=False, name=None))) \
        == sorted(repr(tuple(float(x) if i == 0 and got.doc_id.dtype == float and x is not None else x for i, x in enumerate(r))) for r in expected)
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= MAX_TOKENS
    return got


def test_pieces_and_sequences(spark):
    check(documents(spark))
    got = check(stored(spark, "documents"))
    assert got.sequence_id.nunique() <= 1.05 * got.length.sum() / MAX_TOKENS + 1


def test_sequences_hold_the_token_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = ["one two three", "four", "word " * 5000]
    rows = pack_documents(documents(spark, texts).where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_path()).collect()
    for doc_id, text in enumerate(texts):
        parts = sorted((r.piece, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        assert np.frombuffer(b"".join(p for _, p in parts), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_checksums_of_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in pack_documents(stored(spark, "documents"), tokenizer_path()).collect()}
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in packed_sequences(spark, root).collect()} == packed


def test_no_rows(spark):
    assert pack_documents(documents(spark).limit(0), tokenizer_path()).count() == 0
