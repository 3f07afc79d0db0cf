"""Benchmark passages in documents against a plain search of every window."""

import re

import pytest
from corpus_rows import documents, in_order, made_up_texts, pairs, stored

from inkline.llm.decontamination import benchmark_hits, drop_contaminated


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i: i + 10]), set()).add(str(item) if item is not None else "")
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                at = windows.get(tuple(w[i: i + n]))
                if at:
                    hit.update(range(i, i + n))
                    found |= at
        yield doc_id, len(w), len(hit), sorted(found)


def benchmark(spark):
    texts = made_up_texts()
    rows = [(1, " ".join(texts[5].split()[:30])), (2, " ".join(texts[5].split()[10:25])), (3, "one"), (4, None), (5, ""), (6, "never seen words here"),
            (7, texts[9].upper()), (7, "over ing"), (None, "line of words line")]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("scale", [None, "sf0.001", "odd"])
def test_hits(spark, scale):
    docs = stored(spark, "documents", scale) if scale else documents(spark)
    items = stored(spark, "benchmark", scale) if scale else benchmark(spark)
    expected = in_order(plain(pairs(docs), pairs(items, "item_id", "text")))
    assert any(r[2] for r in expected)
    assert in_order(benchmark_hits(docs, items).collect()) == expected


def test_drops_only_hit_documents(spark):
    docs, items = documents(spark), benchmark(spark)
    clean = [(r[0], r[1]) for r in plain(pairs(docs), pairs(items, "item_id", "text")) if not r[2]]
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert in_order((d, len(words(t))) for d, t in pairs(left)) == in_order(clean)


def test_no_rows(spark):
    docs, items = documents(spark), benchmark(spark)
    assert benchmark_hits(docs.limit(0), items).count() == 0
    assert {tuple(r)[2:] for r in map(lambda r: (r[0], r[1], r[2], tuple(r[3])), benchmark_hits(docs, items.limit(0)).collect())} == {(0, ())}
