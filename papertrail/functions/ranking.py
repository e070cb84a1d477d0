"""Ranking helpers: top-k with a total order, and prefix counts that scale.

``running_count`` numbers rows inside a group (a file, a seed) without putting
the whole group into one task: rows are cut into fixed-size blocks of the order
column, block totals are summed in order (one small row per block), and each
block is numbered locally. No task sees more than one block of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order (end it with the key). Plans as a
    per-partition top-k (``TakeOrderedAndProject``); only k rows per partition
    move, and the rank window runs over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    flag: Column,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out`` = number of rows with ``flag`` true at or before this row in its group.

    Groups are ``keys``; rows are ordered by the integer ``order_col``, which
    should be unique within a group (line numbers, link positions).
    """
    keys = list(keys)
    blk = "__block"
    flg = "__flag"
    with_block = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block))).withColumn(
        flg, F.when(flag, 1).otherwise(0)
    )
    per_block = with_block.groupBy(*keys, blk).agg(F.sum(flg).alias("__n"))
    before = (
        Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_block.select(
        *keys, blk, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    upto = (
        Window.partitionBy(*keys, blk)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = with_block.withColumn("__local", F.sum(flg).over(upto))
    return (
        local.join(offsets, [*keys, blk], "inner")
        .withColumn(out, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop(blk, flg, "__local", "__offset")
    )
