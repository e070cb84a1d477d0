"""Alerts for watched papers: one row for each stored article that cites one of them.

Article rows arrive as Parquet files, later versions and files read twice
included. The stream drops alerts that it has raised before with stateful
de-duplication and no watermark, so a revision never raises one again however
late it comes. The seen alerts live in the checkpointed state store, and the
file sink's own log makes each batch count once, so a restart neither loses
nor repeats an alert.

On a large cluster set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so the seen alerts live on disk rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from papertrail.functions.text import strip_white_space
from papertrail.runtime import reliable_checkpoint
from papertrail.schemas import STORED_ARTICLE_SCHEMA

ALERT_SCHEMA = "watched_pmid string, citing_pmid string"


def watched_ids(requests: DataFrame) -> DataFrame:
    """The distinct ids that users asked about, outer white space removed."""
    return requests.select(strip_white_space(F.col("seed_pmid")).alias("watched_pmid")).distinct()


def start_citation_alerts(
    spark: SparkSession,
    source: str,
    watched: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start reading the article files under ``source``; append alerts to the Parquet table ``out``.

    ``watched`` has one ``watched_pmid`` column and is stored once at the start.
    """
    known = reliable_checkpoint(watched)
    articles = spark.readStream.schema(STORED_ARTICLE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    cited = articles.filter(F.col("ref_type") == "pmid").select(
        F.explode(F.array_distinct("ref_ids")).alias("watched_pmid"), F.col("pmid").alias("citing_pmid")
    )
    alerts = cited.join(known, "watched_pmid").dropDuplicates(["watched_pmid", "citing_pmid"])
    writer = alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def raised_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert raised so far, once each."""
    return spark.read.schema(ALERT_SCHEMA).parquet(out)
