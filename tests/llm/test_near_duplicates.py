"""Near-duplicate classes against all pairs compared in plain Python."""

import random
import re
from collections import Counter

import pytest
from corpus_rows import documents, pairs, prose, stored

from inkline.llm.dart_minhash import keep_one_of_each, near_duplicate_classes


def runs(text):
    words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def plain_classes(docs):
    docs = sorted(docs, key=lambda r: (r[0] is None, r[0] or 0))
    seen, name = [runs(t) for _, t in docs], list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            both = (seen[i] & seen[j]).total()
            if both and both >= 0.8 * (seen[i].total() + seen[j].total() - both):
                a, b = sorted((name[i], name[j]))
                name = [a if n == b else n for n in name]
    return sorted(((d, docs[n][0]) for (d, _), n in zip(docs, name)), key=repr)


def edited(rng, text):
    words = text.split()
    for _ in range(rng.randrange(1, 4)):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def group_of_copies(spark):
    rng = random.Random(3)
    text = prose(rng, 300)
    return documents(spark, [text] * 5 + [edited(rng, text) for _ in range(60)] + [prose(rng, 100) for _ in range(20)])


def chain_of_edits(spark):
    """Each text is similar to the next one only, so one lost link splits the class."""
    rng = random.Random(5)
    texts = [prose(rng, 300)]
    for step in range(40):
        words = texts[-1].split()
        for i in range(5):
            words[(step * 5 + i) * 60 % len(words) + step] = f"step{step}"
        texts.append(" ".join(words))
    return documents(spark, texts)


@pytest.mark.parametrize("make", [documents, group_of_copies, chain_of_edits, lambda spark: stored(spark, "documents")])
def test_classes(spark, make):
    docs = make(spark)
    expected = plain_classes(pairs(docs))
    assert len({c for _, c in expected}) < len(expected)
    assert sorted(map(tuple, near_duplicate_classes(docs).collect()), key=repr) == expected


def test_one_of_each_stays_whole(spark):
    docs = group_of_copies(spark)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in plain_classes(pairs(docs))})


def test_no_rows(spark):
    docs = documents(spark).limit(0)
    assert near_duplicate_classes(docs).count() == keep_one_of_each(docs).count() == 0
