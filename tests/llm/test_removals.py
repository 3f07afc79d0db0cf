"""Removal of repeated byte strings and word passages against plain versions."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from corpus_rows import documents, in_order, pairs, stored

from inkline.llm.cover_dedup import remove_repeated_passages
from inkline.llm.suffix_dedup import LENGTH, remove_repeated_bytes, repeated_suffixes


def plain_bytes(docs):
    data = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(b[i: i + LENGTH] for _, b in data for i in range(len(b) - LENGTH + 1))
    for doc_id, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i: i + LENGTH]] > 1:
                gone[i: i + LENGTH] = b"\1" * LENGTH
        yield doc_id, len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone) if not g)


def plain_passages(docs):
    """Rows that repeat an id and text are one document."""
    words = {r: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in docs}
    first = {}
    for r in sorted(words, key=lambda r: (r[0] is not None, r[0] or 0)):
        for i in range(len(words[r]) - 19):
            first.setdefault(tuple(words[r][i: i + 20]), (r, i))
    for r in docs:
        w = words[r]
        gone = {i + k for i in range(len(w) - 19) if first[tuple(w[i: i + 20])] != (r, i) for k in range(20)}
        yield r[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("scale", [None, "sf0.001"])
@pytest.mark.parametrize("remove, plain", [(remove_repeated_bytes, plain_bytes), (remove_repeated_passages, plain_passages)])
def test_removals(spark, remove, plain, scale):
    docs = stored(spark, "documents", scale) if scale else documents(spark)
    got = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in remove(docs).collect()]
    expected = in_order(plain(pairs(docs)))
    assert any(r[2] for r in expected)
    assert in_order(got) == expected


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_no_rows(spark, remove):
    assert remove(documents(spark).limit(0)).count() == 0


def test_frequent_runs_dealt_out_again(spark):
    docs = documents(spark)
    got = [(*r[:4], bytes(r[4])) for r in remove_repeated_bytes(docs, frequent=1).collect()]
    assert in_order(got) == in_order(plain_bytes(pairs(docs)))


@pytest.mark.parametrize("at_once", [50, 1 << 20])
def test_repeated_suffixes(at_once):
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 256, 260, np.uint8)
    data = np.concatenate([shared, rng.integers(0, 256, 90, np.uint8), shared[20:250], np.full(230, 7, np.uint8), shared])
    group = np.repeat([0, 1], [len(data) - 260, 61])
    at = np.arange(len(group))
    strings = [(g, data[i: i + LENGTH].tobytes()) for i, g in zip(at, group)]
    seen = Counter(strings)
    expected = [i for i, s in enumerate(strings) if seen[s] > 1]
    assert len(expected) == 2 * 31 + 31 and repeated_suffixes(data, at, group, at_once).tolist() == expected


def test_a_million_suffixes_take_seconds():
    """Strings around common runs are a large part of real corpora, so each may cost a microsecond or so."""
    rng = np.random.default_rng(2)
    words = [rng.integers(97, 123, n, np.uint8) for n in rng.integers(2, 9, 3000)]
    data = np.concatenate([words[i] for i in rng.integers(0, 3000, 200_000)])
    data = np.concatenate([data, data[5000:205_000]])
    at = np.arange(len(data) - LENGTH + 1)
    start = time.process_time()
    found = repeated_suffixes(data, at, np.zeros_like(at))
    assert len(found) == 2 * (200_000 - LENGTH + 1)
    assert time.process_time() - start < 8
