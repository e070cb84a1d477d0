"""The ten answers of the annotation report from one pass over the annotated lines.

Every answer depends on how many lines share a protein, an accession, a
description or a list of GO terms. One aggregation with a grouping set for each
counts them all; the answers then read that summary, which has one row for each
distinct value instead of one for each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions.ranking import top_k
from papertrail.functions.text import words
from papertrail.operators.annotations import ACC, DESC

GROUPED_BY = ("protein_accession", ACC, DESC, "go_terms")


def summarise_lines(ann: DataFrame, pct: float = 90.0) -> DataFrame:
    """``(grouped_by, item, lines, large_lines, length_sum, lengths, sequence_length)`` of a cleaned annotation table.

    ``grouped_by`` names the column that ``item`` is a value of. Large lines
    have a feature longer than ``pct`` percent of their protein.
    """
    large = F.col("length_feature") > F.col("sequence_length") / F.lit(100.0) * F.lit(float(pct))
    counted = ann.withColumn("large", large).groupingSets([[c] for c in GROUPED_BY], *GROUPED_BY).agg(
        F.grouping_id().alias("left_out"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("large").alias("large_lines"),
        F.sum("length_feature").alias("length_sum"),
        F.count("length_feature").alias("lengths"),
        F.max("sequence_length").alias("sequence_length"),
    )
    # The id has a bit for every column that a row is not grouped by, the first column's highest.
    every = (1 << len(GROUPED_BY)) - 1
    names = F.create_map(*[F.lit(x) for i, c in enumerate(reversed(GROUPED_BY)) for x in (every - (1 << i), c)])
    return counted.select(
        names[F.col("left_out").cast("int")].alias("grouped_by"),
        F.coalesce(*GROUPED_BY).alias("item"),
        "lines",
        "large_lines",
        "length_sum",
        "lengths",
        "sequence_length",
    )


def _answer(question: int, df: DataFrame, value: Column) -> DataFrame:
    return df.agg(value.cast("double").alias("value")).select(
        F.lit(question).alias("question"), F.lit(1).alias("rank"), F.lit("").alias("item"), "value"
    )


def _ranking(question: int, counts: DataFrame, k: int, ascending: bool = False) -> DataFrame:
    """The ``k`` items with the highest (or lowest) ``value``, ties by item."""
    first = F.asc("value") if ascending else F.desc("value")
    ranked = top_k(counts.filter(F.col("value") > 0), k, [first, F.asc("item")])
    return ranked.select(
        F.lit(question).alias("question"), F.col("rank").cast("int"), "item", F.col("value").cast("double")
    )


def _parts(df: DataFrame, parts: Column, lines: str) -> DataFrame:
    """How many lines have each part of their item, repeats included."""
    found = df.select(F.explode(parts).alias("item"), F.col(lines).alias("value"))
    return found.groupBy("item").agg(F.sum("value").alias("value"))


def annotation_answers(summary: DataFrame) -> list[DataFrame]:
    """The ten answers as frames ``(question, rank, item, value)``, from ``summarise_lines``."""
    proteins, accessions, descriptions, go_lists = (summary.filter(F.col("grouped_by") == c) for c in GROUPED_BY)
    terms = F.filter(F.split("item", r"\|"), lambda t: t != "")
    listed = go_lists.filter(F.col("item") != "-")
    # A term that is the only one of its line counts twice.
    counted = listed.withColumn("lines", F.when(F.size(terms) == 1, F.col("lines") * 2).otherwise(F.col("lines")))
    length, lines = F.col("sequence_length").cast("double"), F.col("lines").cast("double")
    correlation = F.try_divide(F.covar_samp(length, lines), F.stddev_samp(length) * F.stddev_samp(lines))
    return [
        _answer(1, accessions, F.count(F.lit(1))),
        _answer(2, proteins, F.avg("lines")),
        _ranking(3, _parts(counted, terms, "lines"), 1),
        _answer(4, accessions, F.avg(F.try_divide("length_sum", "lengths"))),
        _ranking(5, accessions.select("item", F.col("lines").alias("value")), 10),
        _ranking(6, accessions.select("item", F.col("large_lines").alias("value")), 10),
        _ranking(7, _parts(descriptions, words(F.col("item")), "lines"), 10),
        _ranking(8, _parts(descriptions, words(F.col("item")), "lines"), 10, ascending=True),
        _ranking(9, _parts(descriptions, words(F.col("item")), "large_lines"), 10),
        _answer(10, proteins, correlation),
    ]
