"""Builds stored text files (one row per line) for tests."""


def lines_df(spark, text: str, file: str = "f.txt"):
    """A stored text file: one row per line with its 1-based number."""
    rows = [(file, i + 1, v) for i, v in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")
