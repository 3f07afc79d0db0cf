"""Writers: text files per key in a given order, document stores, quarantine tables.

Files that must be read in order are written with one task per key
(``repartition`` on the key) and sorted inside the task, so each key's
folder holds one file in the right line order and all keys are written in
parallel.  Stores are Parquet folders appended as bags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines_per_key(df: DataFrame, key: str, order: list[str], line: Column, path: str,
                        line_sep: str | None = None, mode: str = "errorifexists", replace_keys_only: bool = False) -> None:
    """One text file per ``key`` value under ``path/<key>=<value>/``, lines in ``order``.

    With ``replace_keys_only``, mode ``overwrite`` leaves the files of all other keys as they are.
    """
    out = (df.select(key, *[c for c in order if c != key], line.alias("value"))
           .repartition(key)
           .sortWithinPartitions(key, *order)
           .select(key, "value"))
    writer = out.write.mode(mode).partitionBy(key)
    if replace_keys_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if line_sep is not None:
        writer = writer.option("lineSep", line_sep)
    writer.text(path)


def write_rank_files(ranks: DataFrame, path: str) -> None:
    """``id rank`` lines per center, best first; the rank prints so it parses back to the same double."""
    write_lines_per_key(ranks, "center", ["position"],
                        F.concat_ws(" ", F.col("id").cast("string"), F.col("rank").cast("string")), path)


def write_titled_rank_files(titled: DataFrame, path: str) -> None:
    """``id rank title`` lines per center in position order."""
    write_lines_per_key(titled, "center", ["position"],
                        F.concat(F.col("id").cast("string"), F.lit(" "), F.col("rank").cast("string"),
                                 F.lit(" "), F.col("title")), path)


def write_encoded_lines_per_key(df: DataFrame, key: str, order: list[str], line: Column, path: str,
                                encoding: str) -> None:
    """Like ``write_lines_per_key`` in a non-UTF-8 encoding (one unquoted CSV column)."""
    out = (df.select(key, *[c for c in order if c != key], line.alias("value"))
           .repartition(key).sortWithinPartitions(key, *order).select(key, "value"))
    (out.write.partitionBy(key).option("encoding", encoding).option("sep", "\x01").option("quote", "")
     .option("escape", "\x00").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("emptyValue", "").csv(path))


def write_id_sets(ids: DataFrame, path: str) -> None:
    """Each center's ids as ``id `` tokens (every id followed by one space, no newline)."""
    (ids.select("center", F.col("id").cast("string").alias("value")).repartition("center")
     .write.partitionBy("center").option("lineSep", " ").text(path))


def write_edge_list(edges: DataFrame, path: str) -> None:
    """``src dst`` lines, one per edge, repeats kept, in any order."""
    edges.select(F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value")) \
        .write.text(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet store: a bag union, nothing merged or replaced."""
    df.write.mode("append").parquet(path)


def quarantine(rejects: DataFrame, path: str) -> None:
    """Set rejected rows aside with their reason so the job can go on."""
    rejects.write.mode("append").parquet(path)


def overwrite_partition(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
