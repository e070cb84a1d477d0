"""Equi-joins of a table with itself when a few keys hold most rows.

A self-join on a key whose group has ``m`` rows makes one task pair ``m x m``
rows. ``self_pairs`` first counts rows per key (a map-side combined
aggregation) and splits each group above ``target_rows`` into
``ceil(m / target_rows)`` parts: the left side is cut by a hash of the row id,
the right side is copied once per part. Every pair still meets exactly once;
other keys join as usual.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_ROWS = 20_000


def hot_key_splits(
    df: DataFrame,
    keys: Sequence[str],
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """``(keys..., splits)`` for every group above ``target_rows``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    hot = counts.filter(F.col("__rows") > target_rows)
    splits = F.ceil(F.col("__rows") / F.lit(target_rows)).cast("int")
    return hot.select(*keys, splits.alias("__splits"))


def task_count(spark: SparkSession, rows: int, rows_a_task: int) -> int:
    """Tasks for ``rows``, at most about ``rows_a_task`` each; never fewer than the session's shuffle partitions.

    For steps that make many rows of each one they receive: Spark sizes its
    tasks by what arrives, so such a task would outgrow its memory and spill.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_a_task))


def self_pairs(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    carry: Sequence[str],
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """All pairs of rows sharing ``keys`` with ``a.id < b.id``, hot groups split.

    Returns ``keys``, ``a_<id>``, ``b_<id>`` and ``a_<c>``, ``b_<c>`` for each
    ``c`` in ``carry``.
    """
    keys = list(keys)
    hot = hot_key_splits(df, keys, target_rows)
    tagged = df.join(hot, keys, "left").withColumn(
        "__splits", F.coalesce(F.col("__splits"), F.lit(1))
    )
    cols = [id_col, *carry]
    left = tagged.select(
        *keys,
        F.pmod(F.xxhash64(F.col(id_col)), F.col("__splits")).cast("int").alias("__part"),
        *[F.col(c).alias(f"a_{c}") for c in cols],
    )
    right = tagged.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.col("__splits") - 1)).alias("__part"),
        *[F.col(c).alias(f"b_{c}") for c in cols],
    )
    return (
        left.join(right, [*keys, "__part"])
        .filter(F.col(f"a_{id_col}") < F.col(f"b_{id_col}"))
        .drop("__part")
    )
