"""Helpers of the operators that first find places in documents and then come back to their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkline.session import checkpoint_root

#: Largest table of places that is sent to every task; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20

Mapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text`` and ``row_key``, which is the same only for repeated rows."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("row_key"))


def join_places(docs: DataFrame, places: DataFrame, on: str, list_col: str, how: str, item_bytes: int = 16) -> DataFrame:
    """Join documents with a checkpointed table of a list for each document.

    The table is broadcast if its measured size allows; else the planner shuffles both sides.
    """
    rows, items = places.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(list_col)), F.lit(0))).first()
    return docs.join(F.broadcast(places) if 64 * rows + item_bytes * items <= BROADCAST_BYTES else places, on, how)


def gather(found: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per document with the list of its places, stored so that it is worked out once."""
    checkpoint_root(found.sparkSession)
    return found.groupBy(key).agg(F.collect_list(F.struct(*cols) if len(cols) > 1 else F.col(cols[0])).alias("places")).checkpoint()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, for tasks that hold much more for each row than its columns."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def list_column(column: pa.Array, field: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and the row of each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    values = column.flatten()
    return (values if field is None else values.field(field)).to_numpy(zero_copy_only=False), rows
