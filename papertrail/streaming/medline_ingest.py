"""Continuous ingest of XML update files into a current article table.

Records arrive as files of ``(record_id, file_name, record_pos, xml)`` rows.
Each micro-batch is parsed with the same column expressions as the batch
job; per pmid only the batch's latest version (greatest ``(file_name,
record_pos)``) is kept and written to ``<out>/updates/batch=<id>``;
malformed records go to ``<out>/quarantine/batch=<id>``.

Restart safety comes from Structured Streaming's checkpoint: a batch's input
files are logged before it runs, and a batch that did not commit is re-run
with the same id and the same files, so its ``overwrite`` of its own folder
replaces any partial output. The current table is the upsert of all update
folders by pmid (``max_by`` on the version key), which gives the same rows
whatever the batch boundaries were. ``compact`` folds the batches up to a
committed one into a base table, so reads touch that table and the newer
batches only, however long the stream has run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from papertrail.operators import medline as md

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record_pos", T.IntegerType()),
        T.StructField("xml", T.StringType()),
    ]
)
CURRENT_COLUMNS = (
    "pmid", "record_id", "file_name", "record_pos", "title", "author", "publish_date", "ref_type", "ref_ids",
)


def latest_by_pmid(articles: DataFrame) -> DataFrame:
    """One row per non-empty pmid: the version with the greatest ``(file_name, record_pos)``."""
    cols = [c for c in articles.columns if c != "pmid"]
    return (
        articles.filter(F.col("pmid") != "")
        .groupBy("pmid")
        .agg(F.max_by(F.struct(*cols), F.struct("file_name", "record_pos")).alias("v"))
        .select("pmid", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def _ingest_batch(out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        # A small file arrives as one task; its records are dealt to all cores before they are parsed.
        cores = batch.sparkSession.sparkContext.defaultParallelism
        parsed = md.parsed_with_status(batch.repartition(cores, "record_id")).persist()
        articles = parsed.filter("is_article").select(*md.RECORD_COLUMNS, *md.ARTICLE_FIELDS)
        latest_by_pmid(articles).write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")
        parsed.filter(~F.col("well_formed")).select(*md.RECORD_COLUMNS, "root", "xml").write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine/batch={batch_id}")
        parsed.unpersist()

    return run


def start_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the record files under ``source``; progress is kept in ``checkpoint``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps polling for new files.
    """
    stream = (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    writer = stream.writeStream.foreachBatch(_ingest_batch(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _newest_base(spark: SparkSession, out: str) -> tuple[DataFrame | None, int]:
    """The newest complete compacted table and the last batch it covers, or ``(None, -1)``."""
    try:
        newest = spark.read.parquet(f"{out}/compacted").orderBy(F.desc("upto")).first()
    except AnalysisException:
        return None, -1
    if newest is None:
        return None, -1
    return spark.read.parquet(f"{out}/base/{newest.folder}"), newest.upto


def _merged(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    base, covered = _newest_base(spark, out)
    updates = spark.read.parquet(f"{out}/updates").filter(F.col("batch") > covered)
    if upto is not None:
        updates = updates.filter(F.col("batch") <= upto)
    updates = updates.drop("batch")
    if base is not None:
        updates = base.unionByName(updates)
    return latest_by_pmid(updates)


def current_articles(spark: SparkSession, out: str) -> DataFrame:
    """The upserted article table: the latest version of every pmid over all ingested batches.

    Reads the newest compacted table (if any) and only the batches after it;
    the batch folders are partitions, so older ones are pruned from the scan.
    """
    return _merged(spark, out).select(*CURRENT_COLUMNS)


def compact(spark: SparkSession, out: str, upto: int) -> str:
    """Write the merged table of all batches up to ``upto`` and return its path.

    ``upto`` must be a batch id that has committed (for example the last
    batch id of a stopped query's progress); later reads start from this
    table. It counts only once a row in ``<out>/compacted`` names it, which is
    written last, so a compaction that died half-way changes nothing. Earlier
    tables and batch folders are left in place.
    """
    folder = f"upto-{upto}-{uuid.uuid4().hex}"
    _merged(spark, out, upto).write.parquet(f"{out}/base/{folder}")
    done = spark.createDataFrame([(upto, folder)], "upto long, folder string")
    done.coalesce(1).write.mode("append").parquet(f"{out}/compacted")
    return f"{out}/base/{folder}"


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Malformed records met so far."""
    return spark.read.parquet(f"{out}/quarantine").drop("batch")
