"""Documents in shards along a Hilbert curve through their metadata.

Each metadata column is cut into cells that hold about equally many documents, so a
document is a point in a small grid.  The Hilbert curve visits every point of the
grid and steps only between neighbours: runs of the curve are compact in all columns
at once.  Shards are such runs, equally many documents each, so a reader that filters
by any of the columns skips most shards by their smallest and largest values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.operators.relational import global_positions
from inkline.session import checkpoint_root
from inkline.sources.tables import read_table

SHARDS = 24
DIMENSIONS = ("lang", "source", "n_chars")
#: Each column has 2 ** BITS cells, of which the first is for nulls.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, a column for each dimension.

    Every value lies in 0 .. 2 ** bits - 1.  The steps are Skilling's: undo the curve's turns from
    the coarsest bit down, take the Gray code, and weave the bits of all dimensions together.
    """
    x = list(np.asarray(cells, np.int64).T.copy())
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[i] = x[i] ^ swap
            x[0] = x[0] ^ np.where(turned, low, swap)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis ^ flip) >> bit & 1
    return index


def split_points(docs: DataFrame, column: Column, cells: int) -> list:
    """Smallest value of each cell, at most ``cells`` of them; a value that fills several cells has one.

    All rows count.  Equal values are counted before they move, so a value that most rows share is no
    burden, and the running total over the distinct values is taken in parallel ranges.
    """
    counts = docs.select(column.alias("value")).where("value is not null").groupBy("value").count()
    ranges = counts.orderBy("value").withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("range").agg(F.sum("count").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    n_rows = totals.agg(F.sum("rows")).first()[0]
    if not n_rows:
        return []
    in_range = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.withColumn("in_range", F.coalesce(F.sum("count").over(in_range), F.lit(0))).join(F.broadcast(offsets), "range")
    cell = F.floor((F.col("offset") + F.col("in_range")) / n_rows * cells)
    return sorted(r[0] for r in before.groupBy(cell.alias("cell")).agg(F.min("value").alias("least")).select("least").collect())


def cell_of(column: Column, splits: list) -> Column:
    """Number of split points up to the value; 0 for null."""
    return F.coalesce(reduce(add, [(column >= F.lit(s)).cast("int") for s in splits], F.lit(0)), F.lit(0))


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS, shards: int = SHARDS, id_col: str = "doc_id",
                   bits: int = BITS) -> DataFrame:
    """All rows and columns of ``docs`` with ``curve_index``, ``shard`` and ``slot``.

    Shards 0 to ``shards - 1`` are consecutive runs of the curve whose numbers of rows differ by one at
    most; ``slot`` counts the rows of a shard from 0 in the order of the curve, then of ``id_col``.
    Nulls in a dimension share its first cell.  Repeated rows are placed each on its own; fewer rows than
    shards leave some shards empty; no rows give no rows.  Columns of ``docs`` named like a new one are replaced.

    Rows are sorted with all their columns: leave the texts out where only places are wanted.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"))
    cells = [cell_of(F.col("doc")[c], split_points(docs, docs[c], (1 << bits) - 1)) for c in dimensions]

    @F.pandas_udf("long")
    def place(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    on_curve = rows.withColumn("curve_index", place(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(cells)])))
    ordered = global_positions(on_curve, [F.col("curve_index"), F.col("doc")[id_col]])
    n_rows = ordered.count()
    shard = F.expr(f"(position - 1) * {shards} div {max(n_rows, 1)}")
    dealt = ordered.withColumn("shard", shard.cast("int"))
    slot = F.expr(f"position - 1 - (shard * {n_rows}L + {shards - 1}) div {shards}")
    new = {"curve_index": F.col("curve_index"), "shard": F.col("shard"), "slot": slot}
    return dealt.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in new], *[v.alias(k) for k, v in new.items()])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows that ``hilbert_shards`` placed to ``path/shard=<n>/``, in the order of their slots.

    Large shards become several files, each a run of the curve of its own.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 shards with equally many rows, its text's size and checksum."""
    text = F.col("text")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), *DIMENSIONS)
    placed = hilbert_shards(docs)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")
