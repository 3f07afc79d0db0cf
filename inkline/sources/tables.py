"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Text inputs are stored one line per row with the file name and 1-based line
number, exactly as a text reader would see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkline.functions.text import col_of


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def request_centers(requests: DataFrame) -> DataFrame:
    """Distinct requested papers as ``center``; a paper requested several times counts once."""
    return requests.select(col_of("center_id").alias("center")).distinct()
