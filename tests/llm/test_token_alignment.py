"""Aligned tokens against a plain version that looks at every byte."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from corpus_rows import documents, stored
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inkline.llm.token_alignment import align_tokens, aligned_documents, gallop, groups_sha256, link_statistics, overlaps

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["<|endoftext|> <s>", "a  b   c\n\n\n d \r\n\t e", " leading", "trailing  ", "é ﬁ 　x", "▁ block", "\x00\x1c \x85", "don't 12345 ...!!", "a" * 3000, " " * 5000,
       "𝔘𝔫𝔦 👩‍👩‍👧"]


def plain_alignment(texts):
    """Rows (n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each text."""
    a_side, b_side = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_side.encode_special_tokens = True
    codes = {c: b for b in range(256) for c in [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else None] if c}
    codes |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if chr(b) not in codes)}
    found = []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(codes[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:-1], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, b_side.id_to_piece(b))] if b else []
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(None)
            continue
        owner_a = [i for i, t in enumerate(a_bytes) for _ in t]
        owner_b = [i for i, t in enumerate(b_bytes) for _ in t]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, start = [], 0
        for at in range(1, len(owner_a) + 1):
            if at == len(owner_a) or owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]:
                groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(o[start:at])) for ids, o in ((a, owner_a), (b, owner_b))))
                start = at
        found.append((a, b, groups, [(a[i], b[j]) for i, j in links]))
    docs = Counter(pair for f in found if f for pair in set(f[3]))
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(best.get(a, 0), n)
    return [(len(f[0]), len(f[1]), len(f[2]), len(f[3]), sum(docs[p] == best[p[0]] for p in f[3]), sum(docs[p] for p in f[3]),
             hashlib.sha256(";".join(f[2]).encode()).hexdigest()) if f else (0, 0, 0, 0, 0, 0, "") for f in found]


@pytest.mark.parametrize("seed", range(20))
def test_galloping_and_overlaps(seed):
    rng = random.Random(seed)
    total = rng.choice([1, 5, 300])
    a, b = (np.array(sorted({*rng.sample(range(1, total + 1), rng.randint(0, total)), total})) for _ in range(2))
    assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
    common_a, common_b, i, j = overlaps(a, b)
    assert [a[n - 1] for n in common_a] == [b[n - 1] for n in common_b] == sorted({*a} & {*b})
    starts_a, starts_b = np.concatenate([[0], a[:-1]]), np.concatenate([[0], b[:-1]])
    assert sorted(zip(i, j)) == [(x, y) for x in range(len(a)) for y in range(len(b)) if max(starts_a[x], starts_b[y]) < min(a[x], b[y])]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_odd_texts(spark, broadcast_bytes):
    docs = documents(spark, [*(r.text for r in documents(spark).select("text").collect()), *ODD])
    rows = docs.select("doc_id", "text").collect()
    aligned = align_tokens(docs, *PATHS).withColumn("sha", groups_sha256("a_ids", "a_ends", "b_ids", "b_ends"))
    got = link_statistics(aligned, broadcast_bytes).select(
        "doc_id", F.size("a_ids"), F.size("b_ids"), F.size("a_ends"), "n_links", "n_best", "count_sum", "sha").collect()
    want = [(r.doc_id, *x) for r, x in zip(rows, plain_alignment([r.text for r in rows]))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_stored_documents(spark):
    docs = stored(spark, "documents").select("doc_id", "text").collect()
    got = aligned_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted((r.doc_id, *x) for r, x in zip(docs, plain_alignment([r.text for r in docs])))


def test_no_rows(spark):
    assert link_statistics(align_tokens(documents(spark).limit(0), *PATHS)).count() == 0
