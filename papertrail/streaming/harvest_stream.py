"""Serving harvest requests continuously, late ones included.

Requests arrive as files of ``(request_id, seed_pmid, max_links,
requested_at)`` rows, possibly out of time order and possibly repeated. The
stream drops repeated ``request_id`` values with stateful de-duplication and
no watermark, so a request is never refused for being late; the seen ids live
in the checkpointed state store and survive restarts. Each new request is
joined to the per-seed link counts and to the seeds' first links (tables
stored once when the stream starts); a micro-batch writes one row per request to
``<out>/served/batch=<id>`` and the links it served to
``<out>/links/batch=<id>``. A re-run batch overwrites only its own folders.

On a large cluster set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so the seen-id state lives on disk rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from papertrail.functions.text import strip_white_space
from papertrail.operators.links import DEFAULT_LINKS, named_links, ranked_links
from papertrail.runtime import reliable_checkpoint

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("seed_pmid", T.StringType()),
        T.StructField("max_links", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)


def link_counts(pmc_links: DataFrame) -> DataFrame:
    """``(seed_pmid, available)``: links per seed of a de-duplicated link table (``named_links``)."""
    return pmc_links.groupBy("seed_pmid").agg(F.count(F.lit(1)).alias("available"))


def serve(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Requests with the number of links served (capped at their ``n``) and ``found``.

    ``requested_at`` is read as written (a time without zone) and served as a
    session-time timestamp.
    """
    reqs = requests.select(
        "request_id",
        strip_white_space(F.col("seed_pmid")).alias("seed_pmid"),
        "requested_at",
        F.coalesce(F.col("max_links"), F.lit(DEFAULT_LINKS)).alias("n"),
    )
    served = reqs.join(counts, "seed_pmid", "left").select(
        "request_id",
        "seed_pmid",
        "requested_at",
        F.least(F.coalesce(F.col("available"), F.lit(0)), F.col("n")).cast("long").alias("links"),
    )
    return served.withColumn("found", F.col("links") > 0)


def served_links(requests: DataFrame, links: DataFrame) -> DataFrame:
    """``(request_id, seed_pmid, rank, target_pmid)``: each request's first n links by position.

    Only links of the requested seeds are ranked. The per-seed group limit is
    the largest n among the requests given (one micro-batch), read as a single
    value.
    """
    reqs = requests.select(
        "request_id",
        strip_white_space(F.col("seed_pmid")).alias("seed_pmid"),
        F.coalesce(F.col("max_links"), F.lit(DEFAULT_LINKS)).alias("n"),
    )
    largest = reqs.agg(F.max("n")).first()[0] or 0
    top = ranked_links(links.join(reqs, "seed_pmid", "left_semi"), largest)
    return reqs.join(top, "seed_pmid").filter(F.col("rank") <= F.col("n")).select(
        "request_id", "seed_pmid", F.col("rank").cast("int"), "target_pmid"
    )


def start_harvest_stream(
    spark: SparkSession,
    source: str,
    links: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start serving the request files under ``source``; progress is kept in ``checkpoint``.

    The de-duplicated link table and the per-seed link counts are stored once
    when the stream starts (a snapshot of ``links``), so micro-batches join
    small stored tables instead of re-reading the raw links each time.
    """
    pmc_links = reliable_checkpoint(named_links(links))
    counts = reliable_checkpoint(link_counts(pmc_links))
    requests = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .dropDuplicates(["request_id"])
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        serve(batch, counts).write.mode("overwrite").parquet(f"{out}/served/batch={batch_id}")
        served_links(batch, pmc_links).write.mode("overwrite").parquet(f"{out}/links/batch={batch_id}")
        batch.unpersist()

    writer = requests.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def served_link_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every link served so far: ``(request_id, seed_pmid, rank, target_pmid)``."""
    return spark.read.parquet(f"{out}/links").select("request_id", "seed_pmid", "rank", "target_pmid")


def served_requests(spark: SparkSession, out: str) -> DataFrame:
    """Every request served so far, once each."""
    return spark.read.parquet(f"{out}/served").select(
        "request_id", "seed_pmid", "requested_at", "links", "found"
    )
