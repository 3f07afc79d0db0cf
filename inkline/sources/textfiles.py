"""Reading text files back in line order.

Spark's text and CSV readers give no line numbers.  ``read_ordered_lines``
adds them without a per-file window: each file split is one contiguous run of
``monotonically_increasing_id`` values inside its task, so a line's number is
the row count of the file's earlier splits (a table with one row per split)
plus its offset inside its own split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.functions.text import to_long


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``path`` and 1-based ``line_no`` to a freshly loaded file DataFrame."""
    tagged = df.select("*", F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_block_start").alias("__block"),
                       F.monotonically_increasing_id().alias("__mid"))
    splits = tagged.groupBy("path", "__block").agg(F.min("__mid").alias("__first"),
                                                  F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "__block", "__first",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    out = tagged.join(splits, ["path", "__block"])
    line_no = (F.col("__before") + F.col("__mid") - F.col("__first") + 1).cast("long")
    return out.select(*df.columns, "path", line_no.alias("line_no"))


def read_ordered_lines(spark: SparkSession, path: str, line_sep: str | None = None,
                       partitions: str | None = None) -> DataFrame:
    """``(value, <partition columns>, path, line_no)`` of every text line under ``path``.

    ``partitions`` declares partition columns (for example ``"center bigint"``)
    so their values are not type-guessed from folder names.
    """
    reader = spark.read
    if partitions:
        reader = reader.schema(f"value string, {partitions}")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return number_lines(reader.text(path))


def read_encoded_lines(spark: SparkSession, path: str, encoding: str,
                       partitions: str | None = None) -> DataFrame:
    """Lines of text files in a non-UTF-8 ``encoding``, read whole as one CSV column."""
    schema = "value string" + (f", {partitions}" if partitions else "")
    df = (spark.read.schema(schema)
          .option("encoding", encoding).option("sep", "\x01").option("quote", "")
          .option("escape", "\x00").option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "\x00null\x00")
          .option("emptyValue", "")
          .csv(path))
    return number_lines(df)


def read_rank_files(spark: SparkSession, path: str) -> DataFrame:
    """``(center, line_no, id, rank)`` from ``center=<id>`` folders of ``id rank`` lines."""
    lines = read_ordered_lines(spark, path, partitions="center bigint")
    parts = F.split("value", " ", 2)
    return lines.select("center", "line_no",
                        to_long(F.get(parts, 0)).alias("id"),
                        F.get(parts, 1).try_cast("double").alias("rank"))


def read_id_sets(spark: SparkSession, path: str) -> DataFrame:
    """``(center, id)`` from ``center=<id>`` folders of space-terminated id tokens."""
    tokens = spark.read.schema("value string, center bigint").option("lineSep", " ").text(path)
    ids = tokens.select("center", to_long("value").alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct()
