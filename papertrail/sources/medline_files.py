"""Bibliographic XML update files on disk.

Spark's XML reader splits each file into ``PubmedArticle`` records (other
record kinds such as ``DeleteCitation`` are skipped) and applies the explicit
article schema, so there is no inference pass. Gzipped files are read too.
Records that are not well-formed are kept as text in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions.positions import with_file_positions
from papertrail.operators import medline as md
from papertrail.schemas import ARTICLE_COLUMNS, CORRUPT_COLUMN, PUBMED_ARTICLE_SCHEMA


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("xml")
        .option("rowTag", md.ARTICLE_ROOT)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .schema(PUBMED_ARTICLE_SCHEMA)
        .load(path)
    )


def read_article_xml(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per ``PubmedArticle`` of the files under ``path``, with ``file_name``."""
    return _scan(spark, path).select(
        F.col("_metadata.file_name").alias("file_name"),
        "MedlineCitation",
        "PubmedData",
        F.col(CORRUPT_COLUMN).isNull().alias("well_formed"),
    )


def article_table_from_files(spark: SparkSession, path: str) -> DataFrame:
    """The 14-column article table of well-formed article records in XML files, with ``file_name``."""
    nested = read_article_xml(spark, path).filter(F.col("well_formed"))
    return md.parse_articles(
        nested.select("file_name", F.struct("MedlineCitation", "PubmedData").alias("r")),
        keep=("file_name",),
    )


def stored_articles_from_files(spark: SparkSession, path: str) -> DataFrame:
    """The article table of XML files with ``source_file`` and ``file_row``, ready to be stored.

    ``file_row`` is the record's place among its file's article records.
    Files may sit in ``source_file=<name>`` folders, which then name the file.
    """
    raw = _scan(spark, path)
    source = F.col("source_file") if "source_file" in raw.columns else F.col("_metadata.file_name")
    record = F.struct("MedlineCitation", "PubmedData").alias("r")
    named = raw.select(record, F.col(CORRUPT_COLUMN).isNull().alias("well_formed"), source.alias("source_file"), "_metadata")
    placed = with_file_positions(named, out="file_row").filter("well_formed")
    position = ("source_file", F.col("file_row").cast("int").alias("file_row"))
    return md.parse_articles(placed, keep=position).select(*ARTICLE_COLUMNS, "source_file", "file_row")
