"""Replaying XML update files: which articles are current after all revisions and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import strip_white_space
from papertrail.operators import medline as md
from papertrail.runtime import reliable_checkpoint
from papertrail.schemas import UPDATE_RECORD_SCHEMA

DELETE_ROOT = "DeleteCitation"


def parsed_updates(records: DataFrame) -> DataFrame:
    """Every record parsed once: the columns of ``parsed_with_status`` and ``deleted_pmids``.

    ``deleted_pmids`` lists what a well-formed deletion record deletes; it is
    null for all other records.
    """
    listed = F.transform("r.PMID", lambda p: strip_white_space(p["_VALUE"]))
    deletes = F.when((F.col("root") == DELETE_ROOT) & F.col("well_formed"), listed).alias("deleted_pmids")
    return md.parse_articles(md.parse_records(records, UPDATE_RECORD_SCHEMA), keep=(*md.status_columns(), deletes))


def replay_updates(parsed: DataFrame) -> DataFrame:
    """Per pmid with an article record: its last record, its number of versions, and whether it is deleted.

    Records apply in the order of file name, position and record id. A
    deletion holds until a later article record brings the pmid back. Each
    pmid's history is reduced on the map side, so a pmid revised very often
    sends one row per task.
    """
    place = F.struct("file_name", "record_pos", "record_id")
    articles = parsed.filter(F.col("is_article") & (F.col("pmid") != "")).select("pmid", place.alias("written"))
    deletions = parsed.select(F.explode("deleted_pmids").alias("pmid"), place.alias("removed"))
    history = articles.unionByName(deletions, allowMissingColumns=True)
    return (
        history.groupBy("pmid")
        .agg(F.max("written").alias("last"), F.count("written").alias("versions"), F.max("removed").alias("removed"))
        .filter(F.col("last").isNotNull())
        .select(
            "pmid",
            "last.record_id",
            "last.file_name",
            "last.record_pos",
            "versions",
            F.coalesce(F.col("removed") > F.col("last"), F.lit(False)).alias("deleted"),
        )
    )


def citations_of_deleted(parsed: DataFrame) -> DataFrame:
    """``(pmid, cited_pmid, record_id, deleted_by)``: current articles whose last record cites a deleted id.

    ``parsed`` comes from ``parsed_updates``. ``deleted_by`` is the deletion
    that took effect: the first one after the id's last article record, or the
    first of all for an id without any.
    """
    place = F.struct("file_name", "record_pos", "record_id")
    records = parsed.filter(F.col("is_article") & (F.col("pmid") != ""))
    last = records.groupBy("pmid").agg(F.max(place).alias("last"), F.max_by("ref_ids", place).alias("ref_ids"))
    removals = parsed.select(F.explode("deleted_pmids").alias("pmid"), place.alias("removed"))
    in_force = removals.join(last.select("pmid", "last"), "pmid", "left").filter("last is null or removed > last")
    deleted = reliable_checkpoint(in_force.groupBy("pmid").agg(F.min("removed").alias("removed")))
    current = last.join(deleted, "pmid", "left_anti")
    cited = current.select("pmid", "last.record_id", F.explode(F.array_distinct("ref_ids")).alias("cited_pmid"))
    by = deleted.select(F.col("pmid").alias("cited_pmid"), F.col("removed.record_id").alias("deleted_by"))
    return cited.join(by, "cited_pmid").select("pmid", "cited_pmid", "record_id", "deleted_by")
