"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` takes the ``documents`` table through all stages.  Every stage's result is
written to a new folder below the session's checkpoint folder and read again, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inkline.llm import dart_minhash, decontamination, packing, personal_data, repetition
from inkline.session import scratch_path
from inkline.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return repetition.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return dart_minhash.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document, and where it lies in the training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", clean_documents),
    ("personal data", masked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the whole ``documents`` table."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage={number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
