"""Generic relational building blocks shared by the jobs.

* ``forward_fill`` carries the latest non-null value down ordered lines without
  putting a whole file into one task: lines are cut into fixed-size blocks,
  filled inside each block, and the last value of earlier blocks is joined in
  from a table with one row per block.
* ``last_per_key`` keeps the value of the latest row per key (map overwrite).
* ``join_small`` broadcasts a side only after counting it, and shuffles beyond
  the bound; ``join_split`` shuffles so that no task gets all rows of a frequent key.
* ``group_positions`` / ``global_positions`` number rows in a total order;
  ``spread_group_positions`` numbers within groups from one global
  range-partitioned sort, so a huge group is never one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkline.session import checkpoint_root

# Lines per block for forward filling; a block is filled inside one task.
FILL_BLOCK_ROWS = 1 << 16
# Largest row count a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
# A key with fewer rows than this is never worth splitting.
SPLIT_ROWS = 1_000


def forward_fill(df: DataFrame, partition_cols: Sequence[str], order_col: str,
                 fill: dict[str, Column], block_rows: int = FILL_BLOCK_ROWS) -> DataFrame:
    """Add each ``fill`` column as the latest non-null value at or before the row.

    ``order_col`` must be an integer (for example a line number); rows are
    grouped into blocks of ``block_rows`` consecutive values per partition.
    Values never cross from one partition key into another.
    """
    parts = list(partition_cols)
    names = list(fill)
    marked = df.select("*", *[c.alias(f"__v_{n}") for n, c in fill.items()],
                       F.floor(F.col(order_col) / F.lit(block_rows)).alias("__block"))
    in_block = Window.partitionBy(*parts, "__block").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = marked.select(
        "*", *[F.last(f"__v_{n}", ignorenulls=True).over(in_block).alias(f"__in_{n}") for n in names])

    # One row per block: the last non-null value of each column inside the block.
    summary = marked.groupBy(*parts, "__block").agg(
        *[F.max_by(f"__v_{n}", F.when(F.col(f"__v_{n}").isNotNull(), F.col(order_col))).alias(f"__last_{n}")
          for n in names])
    before = Window.partitionBy(*parts).orderBy("__block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *parts, "__block",
        *[F.last(f"__last_{n}", ignorenulls=True).over(before).alias(f"__carry_{n}") for n in names])

    out = filled.join(carry, [*parts, "__block"], "left")
    return out.select(
        *df.columns,
        *[F.coalesce(f"__in_{n}", f"__carry_{n}").alias(n) for n in names])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 values: Sequence[str]) -> DataFrame:
    """One row per key with the values of the row that is last in ``order``.

    A partial aggregate runs before the shuffle, so a hot key costs one row per
    task, not one per occurrence.
    """
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    packed = F.struct(*[F.col(v) for v in values])
    agg = df.groupBy(*keys).agg(F.max_by(packed, order_struct).alias("__last"))
    return agg.select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values])


def hot_keys(df: DataFrame, keys: Sequence[str], split_rows: int | None = None) -> DataFrame | None:
    """Keys with more rows than one task should take, and the number of ``parts`` to cut each into; None if there are none.

    ``df`` should be cheap to count.  By default a task should take the table's rows divided by the number of shuffle
    partitions; there are never more such keys than partitions, so their list can always be broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    limit = split_rows or max(SPLIT_ROWS, df.count() // int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > limit)
    hot = counts.select(*keys, F.ceil(F.col("rows") / limit).cast("int").alias("parts")).checkpoint()
    return None if hot.isEmpty() else hot


def join_split(big: DataFrame, small: DataFrame, on: Sequence[str], hot: DataFrame, spread: str, how: str = "inner") -> DataFrame:
    """Join whose ``hot`` keys are cut into parts: ``big``'s rows by their ``spread`` column, ``small``'s are copied to all.

    ``how`` may be inner, left, left_semi or left_anti.
    """
    parts = F.coalesce("__parts", F.lit(1))
    hot = F.broadcast(hot.withColumnRenamed("parts", "__parts"))
    dealt = big.join(hot, on, "left").withColumn("__part", F.pmod(F.xxhash64(spread), parts).cast("int")).drop("__parts")
    copied = small.join(hot, on, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    return dealt.join(copied, [*on, "__part"], how).drop("__part")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, spread: str | None = None) -> DataFrame:
    """Join, broadcasting ``small`` only if it is proven to hold at most ``max_rows`` rows.

    ``small`` should be cheap to count (cached, checkpointed or tiny).  Above the bound both sides are
    shuffled; ``spread`` names a column of ``big`` by which the rows of frequent keys are then split.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    keys = [on] if isinstance(on, str) else list(on)
    hot = hot_keys(big, keys) if spread else None
    return big.join(small, on, how) if hot is None else join_split(big, small, keys, hot, spread, how)


def rank_order(rank_col: str = "rank", id_col: str = "id", digits: int = 9) -> list[Column]:
    """Best first: rank rounded to ``digits`` places descending, then id ascending."""
    return [F.round(F.col(rank_col), digits).desc(), F.col(id_col).asc()]


def group_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    name: str = "position") -> DataFrame:
    """Number rows from 1 within each group in ``order`` (a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def spread_group_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                           name: str = "position") -> DataFrame:
    """Like ``group_positions`` without putting a whole group in one task.

    Rows are numbered globally in (group, order) by a range-partitioned sort;
    a row's position is its global number minus the first number of its group
    (one row per group) plus one.
    """
    g = [F.col(c).asc() for c in group_cols]
    numbered = global_positions(df, [*g, *order], name="__global")
    first = numbered.groupBy(*group_cols).agg(F.min("__global").alias("__first"))
    out = numbered.join(first, list(group_cols))
    return out.select(*df.columns, (F.col("__global") - F.col("__first") + 1).alias(name))


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order`` without moving them to one task.

    The rows are range-partitioned and sorted, checkpointed so the numbering is
    taken from one materialisation, then each row's position is its index in
    its partition plus the row count of the partitions before it.  Only the
    per-partition counts (one small row per partition) reach the driver, and
    their running sums go back as a map literal.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mid"))
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted(tuple(r) for r in sorted_df.groupBy("__part").agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets += [F.lit(part).cast("int"), F.lit(total).cast("long")]
        total += n
    offset_of = F.create_map(*offsets) if offsets else F.create_map().cast("map<int,bigint>")
    out = sorted_df.withColumn("__offset", F.try_element_at(offset_of, F.col("__part")))
    index_in_part = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    return out.select(*df.columns, (F.col("__offset") + index_in_part + 1).cast("long").alias(name))
