"""Documents made up for the tests of this folder, and helpers to compare results with plain versions."""

import os
import random

from pyspark.sql import functions as F

from inkline.sources.tables import read_table

VOCABULARY = [a + b for a in ("the", "ou", "tion", "über", "lé", "wor", "中文", "😀", "x1") for b in ("", "ing", "ed", "s", "ö", ",", ".")]


def prose(rng, n_words):
    return "".join(rng.choice(VOCABULARY) + rng.choice(["  ", " ", " ", " ", "\n", "\t"]) for _ in range(n_words))


def made_up_texts(seed=7):
    """Random texts that share passages, with copies, near copies and odd cases."""
    rng = random.Random(seed)
    passages = [prose(rng, n) for n in (12, 25, 40, 90)]
    texts = []
    for _ in range(40):
        parts = [prose(rng, rng.choice([3, 30, 80]))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), prose(rng, rng.choice([0, 1, 20]))]
        texts.append("".join(parts))
    texts += [texts[0], texts[1] + " end", "x " + texts[2], texts[3] * 3, None, "", " \n ", "one", "a" * 450, "é" * 210, "line of words\n" * 30,
              prose(rng, 12_000) + passages[2]]
    return texts


def documents(spark, texts=None):
    """``doc_id, text`` and columns whose names an operator might use itself; one row comes twice and one has no id."""
    texts = made_up_texts() if texts is None else texts
    rows = [*enumerate(texts), *([(1, texts[1]), (None, texts[0])] if len(texts) > 1 else [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return docs.select("*", *[F.lit(7).alias(c) for c in ("row_key", "key", "places", "n", "rank", "piece", "a", "items", "band")])


def stored(spark, name, scale="sf0.001"):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), name)


def pairs(docs, *cols):
    return [tuple(r) for r in docs.select(*(cols or ("doc_id", "text"))).collect()]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)
