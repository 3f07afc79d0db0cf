"""Top title terms against a plain-Python tokenizer over the stored tables."""

import collections
import os

import pandas as pd
import pytest
import regex

from inkline.plans import doc_jobs, dump_jobs

RUNS = regex.compile(r"\p{Han}+|[[\p{L}\p{Nd}]--\p{Han}]+", regex.V1)


def tokens(text):
    out = []
    for run in RUNS.findall(text or ""):
        if regex.match(r"\p{Han}", run):
            out += [run] if len(run) == 1 else [run[i:i + 2] for i in range(len(run) - 1)]
        else:
            out.append(run.lower())
    return [t for t in out if len(t) >= 2]


def top(texts, k=600):
    counts = collections.Counter(t for text in texts for t in tokens(text))
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i, t, n) for i, (t, n) in enumerate(best, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_doc_title_terms(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    titles = pd.read_parquet(os.path.join(root, "store_docs.parquet"))["title"].dropna().tolist()
    got = [tuple(r) for r in doc_jobs.doc_title_term_frequencies(spark, root).orderBy("position").collect()]
    assert got == top(titles)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_paper_title_terms(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    titles = [r["title"] for r in dump_jobs.paper_titles_job(spark, root).collect()]
    got = [tuple(r) for r in dump_jobs.title_term_frequencies(spark, root).orderBy("position").collect()]
    assert got == top(titles)
