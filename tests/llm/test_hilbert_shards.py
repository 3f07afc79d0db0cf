"""Shards along the Hilbert curve: the curve itself, exact places, and how well files can be skipped."""

import itertools
import zlib

import numpy as np
import pytest
from corpus_rows import documents, stored
from pyspark.sql import functions as F

from inkline.llm.hilbert_shards import SHARDS, hilbert_index, hilbert_shards, sharded_documents, split_points, write_shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_steps_to_a_neighbour(dimensions, bits):
    grid = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(grid, bits)
    assert sorted(index) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def check_places(rows, shards):
    sizes = [sum(r.shard == s for r in rows) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    for s in range(shards):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s]))
    in_order = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.curve_index for r in in_order] == sorted(r.curve_index for r in rows)


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_odd_rows_keep_their_columns(spark, shards):
    docs = documents(spark).select("*", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3).alias("lang"),
                                   F.lit("same").alias("source"), F.length("text").alias("n_chars"),
                                   F.lit("x").alias("shard"), F.lit(1).alias("position"), F.lit(1).alias("doc"))
    got = hilbert_shards(docs, shards=shards)
    assert sorted(got.columns) == sorted([*docs.columns, "slot", "curve_index"])
    rows = got.collect()
    check_places(rows, shards)
    kept = [c for c in docs.columns if c != "shard"]
    assert sorted(map(repr, got.select(kept).collect())) == sorted(map(repr, docs.select(kept).collect()))


def test_no_rows(spark):
    docs = stored(spark, "documents").limit(0)
    assert hilbert_shards(docs).count() == 0


def test_split_points_cut_rows_evenly(spark):
    values = [5] * 500 + list(range(100, 600))
    docs = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    splits = split_points(docs, docs.v, 10)
    assert splits[0] == 5 and len(splits) <= 10
    shares = np.bincount(np.searchsorted(splits, values, "right"))[1:]
    assert shares[0] <= 600 and max(shares[1:]) <= 101


def test_stored_documents_in_shards_and_files(spark, tmp_dir):
    import os
    rows = sharded_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in stored(spark, "documents", "sf0.01").collect()}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {(i, len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    check_places(rows, SHARDS)

    docs = stored(spark, "documents", "sf0.01")
    write_shards(hilbert_shards(docs), f"{tmp_dir}/shards")
    back = spark.read.parquet(f"{tmp_dir}/shards")
    assert back.count() == docs.count()
    # A reader skips a shard whose smallest and largest values exclude what it wants.
    ranges = back.groupBy("shard").agg(*[f(c).alias(f"{n}_{c}") for c in ("lang", "source", "n_chars") for n, f in (("min", F.min), ("max", F.max))]).collect()
    wanted = {"lang": ["de", "en", "es", "fr"], "source": ["src10", "src15", "src3", "src9"], "n_chars": [50, 500, 2000, 8000]}
    read = np.mean([r[f"min_{c}"] <= v <= r[f"max_{c}"] for r in ranges for c, values in wanted.items() for v in values])
    assert read < 0.55
