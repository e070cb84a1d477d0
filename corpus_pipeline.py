"""The corpus pipeline: from raw documents to a mix ready for training.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
stored and read again as the next stage's ``docs``. All return the columns they
were given; the last adds how often each text is to be used. ``doc_id`` names a
document: until the mix, rows that repeat one stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.decontamination import find_leaks
from papertrail.llm.mixing import mixed_documents
from papertrail.llm.quality import judge_quality
from papertrail.llm.simhash import near_duplicate_groups
from papertrail.llm.surrogates import replace_personal_data, surrogate_key
from papertrail.runtime import reliable_checkpoint
from papertrail.tables import load_table


def _matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` whose ``doc_id`` is in ``ids`` (``left_semi``) or is not (``left_anti``); null is an id like any other."""
    listed = ids.select(F.col("doc_id").alias("listed_id"))
    return docs.join(listed, docs["doc_id"].eqNullSafe(listed["listed_id"]), how)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from ``labels``."""
    return _matching(docs, judge_quality(docs, load_table(spark, sf_dir, "labels")).filter("kept"), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    groups = near_duplicate_groups(docs)
    return _matching(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return _matching(docs, find_leaks(docs, load_table(spark, sf_dir, "benchmark")), "left_anti")


def _counted_again(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where given, set to the length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))


def replace_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced."""
    return _counted_again(replace_personal_data(docs, surrogate_key(spark)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts of the final mix, each to be used ``epochs`` times; documents that give no words are left out."""
    return _counted_again(mixed_documents(docs))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_people),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``, each stored before the next one reads it."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return docs
