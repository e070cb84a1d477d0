"""Positions of rows inside the files they were read from, without a file in one task.

A text scan yields each file split's rows in order. Rows are numbered with
``monotonically_increasing_id`` right at the scan, which is consecutive
within one split; a per-split table (one row per split: its row count and
first id), summed in split order per file, gives every split's first
position. The result is each row's 0-based position in its file, computed
with two small aggregations and a join instead of a sort of whole files. The
numbered lines are stored first: a second scan of the files could be split
differently, for instance after more executors have joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.runtime import reliable_checkpoint


def with_file_positions(scan: DataFrame, keep: Column | None = None, out: str = "pos") -> DataFrame:
    """Add ``file_path`` and ``out`` (0-based position among kept rows of the file).

    ``scan`` must be a file scan not yet shuffled; ``keep`` selects the rows
    that count (all by default); other rows are dropped.
    """
    located = scan.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("__block"),
    )
    if keep is not None:
        located = located.filter(keep)
    numbered = reliable_checkpoint(located.drop("_metadata").withColumn("__seq", F.monotonically_increasing_id()))
    splits = numbered.groupBy("file_path", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__first")
    )
    before = Window.partitionBy("file_path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file_path", "__block", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        numbered.join(starts, ["file_path", "__block"])
        .withColumn(out, (F.col("__offset") + F.col("__seq") - F.col("__first")).cast("long"))
        .drop("__block", "__seq", "__first", "__offset")
    )
