"""Stored article tables: Parquet, JSON Lines, and JSON-array files.

JSON-array files hold one array per file, in any layout. Files that are known
to have one element per line can be read line by line, so that a large one is
split across tasks like any text. Files may sit
in ``source_file=<name>`` folders, in which case that name is the file a row
came from; otherwise it is the file's own name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions.positions import with_file_positions
from papertrail.functions.text import strip_white_space
from papertrail.schemas import ARTICLE_COLUMNS, ARTICLE_SCHEMA, STORED_ARTICLE_SCHEMA

FORMATS = ("parquet", "json")


def write_articles(articles: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Store an article table as Parquet or JSON Lines.

    ``mode`` is a Spark save mode: the default refuses an existing target,
    ``"overwrite"`` replaces it.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    writer = articles.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("ignoreNullFields", "false").json(path)


def read_articles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table stored by ``write_articles``."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.schema(STORED_ARTICLE_SCHEMA).json(path)


def read_article_arrays(spark: SparkSession, path: str, one_per_line: bool = False) -> DataFrame:
    """One row per array element of every JSON-array file under ``path``.

    Returns the 14 article columns plus ``source_file`` and ``file_row``
    (0-based position of the element in its file). Numbers in string fields
    (such as a numeric ``pmid``) are read as text. Any JSON layout is accepted,
    at one task per file. ``one_per_line=True`` is for files known to have one
    element on each line: they are read line by line and split across tasks.
    """
    if not one_per_line:
        return _read_free_form_arrays(spark, path)
    raw = spark.read.text(path)
    source = F.col("source_file") if "source_file" in raw.columns else F.col("_metadata.file_name")
    text = strip_white_space(F.col("value"))
    lines = raw.select(F.col("value"), source.alias("source_file"), "_metadata")
    numbered = with_file_positions(lines, keep=text.rlike(r"^\[?\{"), out="file_row")
    element = F.regexp_replace(F.regexp_replace(text, r"^\[", ""), r"\}[\],]*\z", "}")
    parsed = numbered.select(
        "source_file",
        F.col("file_row").cast("int").alias("file_row"),
        F.from_json(element, ARTICLE_SCHEMA).alias("a"),
    )
    return parsed.select(*[F.col(f"a.{c}").alias(c) for c in ARTICLE_COLUMNS], "source_file", "file_row")


def _read_free_form_arrays(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("multiLine", True).schema(ARTICLE_SCHEMA).json(path)
    source = F.col("source_file") if "source_file" in raw.columns else F.col("_metadata.file_name")
    named = raw.select(*ARTICLE_COLUMNS, source.alias("source_file"), "_metadata")
    numbered = with_file_positions(named, out="file_row")
    return numbered.select(*ARTICLE_COLUMNS, "source_file", F.col("file_row").cast("int").alias("file_row"))
