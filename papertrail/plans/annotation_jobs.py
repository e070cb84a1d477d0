"""Annotation jobs: read the raw scanner table from a folder and answer one question each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.operators import annotations as ops
from papertrail.operators.annotation_report import annotation_answers, summarise_lines
from papertrail.operators.domains import common_combinations, domain_architecture
from papertrail.plans.explain import plan_text
from papertrail.runtime import fresh_dir, reliable_checkpoint
from papertrail.tables import load_table


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_annotations(load_table(spark, folder, "interpro_hits"))


def annotation_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated scanner lines with their feature length."""
    return _clean(spark, folder).select(
        "protein_accession",
        "sequence_length",
        "start_location",
        "stop_location",
        ops.ACC,
        "length_feature",
        "go_terms",
    )


def large_features(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated features longer than 90 % of their protein."""
    return ops.large_features(_clean(spark, folder)).select(
        "protein_accession", ops.ACC, "sequence_length", "length_feature"
    )


def distinct_interpro_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct InterPro accessions on annotated lines."""
    return ops.distinct_annotations(_clean(spark, folder))


def annotations_per_protein(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of annotated lines per protein."""
    return ops.annotations_per_protein(_clean(spark, folder))


def mean_feature_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean feature length per accession averaged over accessions, and the row-weighted mean."""
    return ops.mean_feature_size(_clean(spark, folder))


def length_count_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r (and r squared) of protein length against annotated line count."""
    return ops.length_count_correlation(_clean(spark, folder))


def go_term_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """GO term counts, plain and with single-term lines counted twice."""
    return ops.go_term_occurrences(_clean(spark, folder))


def top_go_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The most common GO term by the weighted count."""
    return ops.top_go_terms(_clean(spark, folder), k=1)


def top_interpro_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common InterPro accessions."""
    return ops.top_features(_clean(spark, folder), k=10)


def top_large_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common InterPro accessions among large features."""
    return ops.top_large_features(_clean(spark, folder), k=10)


def top_description_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common words of InterPro descriptions."""
    return ops.top_words(_clean(spark, folder), k=10)


def rarest_description_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten least common words of InterPro descriptions."""
    return ops.rarest_words(_clean(spark, folder), k=10)


def top_large_feature_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common description words over all large features."""
    return ops.top_large_feature_words(_clean(spark, folder), k=10)


def interpro_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per accession: lines, proteins, mean length, large lines and distinct GO terms."""
    return ops.interpro_feature_summary(_clean(spark, folder))


def annotation_member_database_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per member database: lines, proteins, annotated lines and share, mean feature length."""
    return ops.member_database_summary(load_table(spark, folder, "interpro_hits"))


def protein_annotation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per protein: length, lines, annotated lines, distinct accessions and member databases."""
    return ops.protein_annotation_summary(load_table(spark, folder, "interpro_hits"))


def protein_domain_architecture(spark: SparkSession, folder: str) -> DataFrame:
    """Per annotated protein: its merged domains in order and the share of the sequence they cover."""
    return domain_architecture(_clean(spark, folder))


def common_domain_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of domains that often occur together in one protein."""
    return common_combinations(_clean(spark, folder))


# ---- The ten-question report ----

def write_annotation_report(ann: DataFrame, out: str) -> str:
    """Write the ten answers as Parquet, and as CSV with each question's plan. Returns the Parquet path.

    A plan has two parts: the answer's own, and the pass over all lines that it shares with the others.
    """
    spark = ann.sparkSession
    counted = summarise_lines(ann)
    answers = annotation_answers(reliable_checkpoint(counted))
    shared = plan_text(counted)
    reduce(DataFrame.unionByName, answers).coalesce(1).write.mode("errorifexists").parquet(f"{out}/table")
    typed = spark.read.parquet(f"{out}/table")
    plan_rows = spark.createDataFrame(
        [(i, f"{plan_text(answer)}\n{shared}") for i, answer in enumerate(answers, 1)], "question int, plan string"
    )
    (
        typed.join(F.broadcast(plan_rows), "question", "left")
        .orderBy("question", "rank")
        .coalesce(1)
        .write.option("header", "true")
        .option("escape", '"')
        .csv(f"{out}/csv")
    )
    return f"{out}/table"


def annotation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten annotation answers; also written as a CSV with each question's plan."""
    out = fresh_dir(spark, "annotation-report")
    return spark.read.parquet(write_annotation_report(_clean(spark, folder), out))
