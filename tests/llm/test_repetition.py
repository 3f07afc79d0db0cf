"""Counts of words, symbols, repeated lines and word runs against a plain version."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import documents, in_order, pairs, stored

from inkline.llm.repetition import keep_good, measure, repetition_stats
from inkline.llm.rolling import PRIME, chunks, times


def plain(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i: i + 3])] > 1 for k in range(3)}
    seen, n_dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            n_dup += line in seen
            seen.add(line)
    return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), n_dup, len(repeated),
            len(words) < 50 or 2 * len(repeated) > len(words))


@pytest.mark.parametrize("make", [documents, lambda spark: stored(spark, "documents"), lambda spark: stored(spark, "documents", "odd")])
def test_counts(spark, make):
    docs = make(spark)
    got = repetition_stats(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert in_order(got.collect()) == in_order(plain(*r) for r in pairs(docs))


def test_kept_rows_are_whole_and_agree_with_the_counts(spark):
    docs = stored(spark, "documents")
    kept = repetition_stats(docs).where("kept").select("doc_id").collect()
    assert in_order(keep_good(docs).collect()) == in_order(docs.join(spark.createDataFrame(kept), "doc_id").select(docs.columns).collect())


def test_repeated_sentences_fail_and_one_repeat_passes(spark):
    words = " ".join(f"w{i}" for i in range(200))
    text = {1: words, 2: words + " " + " ".join(f"w{i}" for i in range(10)), 3: words + " " + words, 4: (words[:300] + "\n") * 3}
    kept = repetition_stats(spark.createDataFrame(list(text.items()), "doc_id long, text string")).where("kept")
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_large_columns_are_measured_a_few_texts_at_a_time():
    texts = pa.array([" ".join(f"w{i * k}" for i in range(400)) for k in range(2000)])
    measure(texts[:1])
    tracemalloc.start()
    assert len(measure(texts)["kept"]) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_no_rows(spark):
    docs = documents(spark).limit(0)
    assert repetition_stats(docs).count() == keep_good(docs).count() == 0


def test_long_lines_without_repeats_differ():
    """Thue-Morse words, which sums modulo a power of two cannot tell apart, and products against Python's."""
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: 98, 98: 97})
    other = word.translate({97: 98, 98: 97})
    chunk, = chunks(pa.array([word + " " + other]))
    assert len(set(chunk.words_hash.of(np.arange(2), np.arange(2) + 1).tolist())) == 2
    a, b = (np.array([0, 1, PRIME - 1, PRIME - 2, 3 ** 38], np.uint64)[i] for i in np.indices((5, 5)).reshape(2, -1))
    assert times(a, b).tolist() == [x * y % PRIME for x, y in zip(a.tolist(), b.tolist())]
