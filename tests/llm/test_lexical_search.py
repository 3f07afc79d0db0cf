"""Ranked search against a plain version that scores every document for every item."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus_rows import documents, stored

from inkline.llm.lexical_search import Lists, ranked_documents, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=20):
    """``docs`` and ``items`` are lists of (id, text)."""
    counts = [(i, Counter(words(t))) for i, t in docs]
    df = Counter(w for _, c in counts for w in c)
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                                for w in words(text)), i))
        best = sorted((s, i is not None, i or 0) for s, i in scored if s < 0)[:k]
        out += [(item, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(best, 1)]
    return out


def found(rows):
    return sorted(map(tuple, rows), key=repr)


def test_odd_texts(spark):
    docs = documents(spark)
    texts = [r.text for r in docs.select("text").distinct().collect()]
    items = [(f"i{n}", " ".join((t or "").split()[:30])) for n, t in enumerate(sorted(texts, key=repr))]
    items += [("none", None), ("empty", ""), ("marks", "-- !"), ("unknown", "qqq"), ("repeats", "The the THE ing")]
    table = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    want = found(plain_search([tuple(r) for r in docs.select("doc_id", "text").collect()], items, k=5))
    assert found(search(docs, table, k=5).collect()) == want
    assert found(search(docs, table, k=5, item_bytes=1000).collect()) == want


def test_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, items = stored(spark, "documents", "sf0.01"), stored(spark, "benchmark", "sf0.01")
    got = ranked_documents(spark, root)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert found(got.collect()) == found(plain_search([tuple(r) for r in docs.select("doc_id", "text").collect()],
                                                      [tuple(r) for r in items.select("item_id", "text").collect()]))


def test_texts_of_one_item_and_no_rows(spark):
    docs = documents(spark, ["one two", "two three", "three four"])
    items = spark.createDataFrame([(None, "one"), (None, "three"), (None, None)], "item_id long, text string")
    assert {(r.item_id, r.doc_id) for r in search(docs, items).collect()} == {(None, i) for i in (0, 1, 2, None)}
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_skipping_leaves_out_no_best_document(seed):
    rng, n_docs, n_terms = random.Random(seed), 3000, 30
    rows = [(d, t, rng.choice([1, 2, 3, 50]) if d < 400 else rng.choice([1, 2])) for t in range(n_terms) for d in range(n_docs) if rng.random() < 2 ** -(t % 8)]
    doc, term, score = np.array(rows, np.int64).T
    lists = Lists.of(n_docs, n_terms, doc, term, score)
    assert lists.highest and len(lists.highest) < n_terms
    for _ in range(20):
        item = Counter(rng.choices(range(n_terms), k=6))
        sums = np.zeros(n_docs, np.int64)
        np.add.at(sums, doc, score * np.array([item[t] for t in term]))
        best = np.lexsort((np.arange(n_docs), -sums))[:20]
        best = best[sums[best] > 0]
        got, scores, least = lists.best(item, 1, 20)
        assert got.tolist() == best.tolist() and scores.tolist() == sums[best].tolist()
        assert least == (sums[best[-1]] if len(best) == 20 else least)
