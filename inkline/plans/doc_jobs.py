"""Document jobs: numbered text files to documents, the document store, 20-minute batches.

A document's batch is ``1 + floor((created_at - origin) / 20 minutes)``.
Scanning one batch is a range filter on ``created_at``, so it is pushed to
the Parquet scan instead of computing the batch number of every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.functions.time import BUCKET_ORIGIN, BUCKET_WIDTH, bucket_end, bucket_no
from inkline.operators.relational import join_small
from inkline.operators.weights import term_frequencies
from inkline.session import checkpoint_root, scratch_path
from inkline.sinks.files import append_table, quarantine, write_lines_per_key
from inkline.sources.numbered import numbered_text_rejects, pair_numbered_docs, read_numbered_text, \
    title_line_rejects
from inkline.sources.tables import read_table

DOC_COLUMNS = ["id", "title", "detail"]


def read_numbered_text_job(spark: SparkSession, root: str) -> DataFrame:
    """``id text`` lines split into id and text; lines without a numeric id quarantined."""
    lines = read_table(spark, root, "numbered_lines")
    quarantine(numbered_text_rejects(lines), scratch_path(spark, "numbered_rejects"))
    return read_numbered_text(lines)


def load_numbered_docs(lines: DataFrame, store: str, rejects: str) -> DataFrame:
    """Pair title and detail files into documents, append them to ``store``, quarantine bad title lines."""
    docs = pair_numbered_docs(lines).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine(title_line_rejects(lines), rejects)
    append_table(docs.select(*DOC_COLUMNS), store)
    return docs


def numbered_docs_load(spark: SparkSession, root: str) -> DataFrame:
    """Numbered title and detail files paired into documents and appended to a new store."""
    out = scratch_path(spark, "numbered_docs")
    return load_numbered_docs(read_table(spark, root, "numbered_lines"), f"{out}/store", f"{out}/rejects")


def append_documents(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Run the load ``runs`` times into a new store and count the stored copies of each document."""
    lines = read_table(spark, root, "numbered_lines")
    out = scratch_path(spark, "doc_store")
    for _ in range(runs):
        load_numbered_docs(lines, f"{out}/store", f"{out}/rejects")
    stored = spark.read.parquet(f"{out}/store")
    return stored.groupBy(*DOC_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def batch_filter(n: int, ts: str = "created_at") -> F.Column:
    """``ts`` inside batch ``n`` as a plain range, so Parquet row groups can be skipped."""
    start = BUCKET_ORIGIN + (n - 1) * BUCKET_WIDTH
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(start + BUCKET_WIDTH))


def scan_collection(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """All stored documents of batch ``n`` with every column and ``batch_no``."""
    docs = read_table(spark, root, "store_docs").where(batch_filter(n))
    return docs.select("oid", "id", "title", "detail", "created_at", "inserted_at",
                       bucket_no("created_at").alias("batch_no"))


def export_lines(docs: DataFrame) -> DataFrame:
    """Exported text of each document: its title, or the letters 'null' when it has none."""
    return docs.select("oid", F.coalesce("title", F.lit("null")).alias("line"))


def export_batch(docs: DataFrame, path: str) -> None:
    """Write a batch's lines as UTF-8 text with CR LF endings, replacing an earlier export."""
    export_lines(docs).select(F.col("line").alias("value")) \
        .write.mode("overwrite").option("lineSep", "\r\n").text(path)


def export_titles(spark: SparkSession, root: str, n: int = 1, out: str | None = None) -> DataFrame:
    """Export batch ``n``'s titles to ``out/batch_no=<n>``, replacing an earlier export; ``(oid, line)`` per document.

    ``out`` is by default a new folder.
    """
    batch = scan_collection(spark, root, n)
    export_batch(batch, f"{out or scratch_path(spark, 'title_exports')}/batch_no={n}")
    return export_lines(batch)


def refresh_exports(docs: DataFrame, path: str, since: dt.datetime | None = None) -> DataFrame:
    """Bring the title exports at ``path`` up to date and return the batches written, ``(batch_no)``.

    Only batches with a document inserted at or after ``since`` (all, if None) are written, each whole: one UTF-8 file
    with CR LF line ends in ``path/batch_no=<n>``, in order of insertion.  The files of other batches are not touched.
    """
    checkpoint_root(docs.sparkSession)
    numbered = docs.withColumn("batch_no", bucket_no("created_at"))
    new = numbered if since is None else numbered.where(F.col("inserted_at") >= F.lit(since))
    changed = new.select("batch_no").distinct().checkpoint()
    lines = join_small(numbered, changed, "batch_no", "left_semi").select(
        "batch_no", "inserted_at", "oid", F.coalesce("title", F.lit("null")).alias("line"))
    write_lines_per_key(lines, "batch_no", ["inserted_at", "oid"], F.col("line"), path, line_sep="\r\n", mode="overwrite", replace_keys_only=True)
    return changed


#: Documents inserted before this instant are there when the exports are first written.
REFRESH_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def title_export_refresh(spark: SparkSession, root: str, cutoff: dt.datetime = REFRESH_CUTOFF, out: str | None = None) -> DataFrame:
    """Export all batches as of ``cutoff``, then refresh them with what came later: ``(oid, batch_no, line, run)``.

    ``run`` is 2 for documents of batches that the refresh wrote, else 1.  ``out`` is by default a new folder.
    """
    out = out or scratch_path(spark, "title_exports")
    docs = read_table(spark, root, "store_docs")
    refresh_exports(docs.where(F.col("inserted_at") < F.lit(cutoff)), out)
    changed = refresh_exports(docs, out, since=cutoff).withColumn("run", F.lit(2))
    exported = docs.select("oid", bucket_no("created_at").alias("batch_no"), F.coalesce("title", F.lit("null")).alias("line"))
    return join_small(exported, changed, "batch_no", "left").select("oid", "batch_no", "line", F.coalesce("run", F.lit(1)).alias("run"))


def late_doc_batches(spark: SparkSession, root: str) -> DataFrame:
    """Documents stored after their batch had closed, with the delay past the batch end in seconds."""
    docs = read_table(spark, root, "store_docs")
    b = bucket_no("created_at")
    a = bucket_no("inserted_at")
    late = docs.select("oid", "id", "inserted_at", b.alias("batch_no"), a.alias("arrival_batch")) \
        .where(F.col("arrival_batch") > F.col("batch_no"))
    delay_us = F.unix_micros("inserted_at") - F.unix_micros(bucket_end("batch_no"))
    return late.select("oid", "id", "batch_no", "arrival_batch",
                       F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_s"))


def doc_title_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The 600 most frequent words in stored document titles, every stored row counted."""
    docs = read_table(spark, root, "store_docs").where(F.col("title").isNotNull())
    return term_frequencies(docs, "title")
