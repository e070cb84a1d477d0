"""JSON exports split into folders by a column, each row with a unique id.

Partitioning by a column with few values (a language) gives one folder per
value. For a column whose values are nearly unique (an article id), one
folder per value would mean one folder per row; ``buckets`` then groups
values into that many hash buckets instead (``<column>_bucket=<n>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.runtime import reliable_checkpoint


def write_partitioned(df: DataFrame, by: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as JSON under ``path``, split by ``by``; return the rows as written.

    Every row gets a ``row_id`` unique across the export. An unknown column is
    an error before anything is written. The rows are stored before writing,
    so the written and the returned ``row_id`` values agree.
    """
    if by not in df.columns:
        raise ValueError(f"unknown partition column {by!r}")
    if buckets is not None and buckets < 1:
        raise ValueError("buckets must be a positive number")
    rows = reliable_checkpoint(df.withColumn("row_id", F.monotonically_increasing_id()))
    if buckets is None:
        rows.write.partitionBy(by).json(path)
    else:
        bucket = f"{by}_bucket"
        rows.withColumn(bucket, F.pmod(F.xxhash64(F.col(by)), F.lit(buckets))).write.partitionBy(bucket).json(path)
    return rows
