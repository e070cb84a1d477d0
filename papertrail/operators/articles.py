"""Operators over the stored article table (one row per stored article record).

An article may be stored more than once; the version with the greatest
``(source_file, file_row)`` is the current one. Rows equal in
``(source_file, file_row)`` are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import normalise_title

POSITION = ("source_file", "file_row")


def version_key() -> F.Column:
    """Ordering key of article versions: later file, then later row, wins."""
    return F.struct(F.col("source_file"), F.col("file_row"))


def latest_articles(articles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``pmid``: its latest version, with ``columns`` (default all) copied.

    An aggregation with ``max_by`` on the version key: partially combined on
    the map side, so a pmid stored many times sends one row per map task, and
    no task holds a pmid's versions at once. Naming only the needed
    ``columns`` keeps the others out of the scan. Exact copies tie on the key
    and are identical, so either may be kept.
    """
    wanted = [c for c in articles.columns if c != "pmid"] if columns is None else list(columns)
    others = [c for c in wanted if c != "pmid"]
    latest = articles.groupBy("pmid").agg(
        F.max_by(F.struct(*others), version_key()).alias("__v")
    )
    return latest.select("pmid", *[F.col(f"__v.{c}").alias(c) for c in others])


def distinct_records(articles: DataFrame) -> DataFrame:
    """Drop exact copies: one row per ``(source_file, file_row)``."""
    return articles.dropDuplicates(list(POSITION))


def articles_by_ref_type(articles: DataFrame, kind: str = "author", complement: bool = False) -> DataFrame:
    """Rows whose ``ref_type`` equals ``kind`` (or differs from it with ``complement``)."""
    cond = F.col("ref_type") == F.lit(kind)
    if complement:
        cond = ~cond | F.col("ref_type").isNull()
    return articles.filter(cond)


def mean_co_authors(articles: DataFrame) -> DataFrame:
    """One row: mean number of co-authors over all stored rows; a null list counts 0."""
    return articles.agg(
        F.avg(F.coalesce(F.array_size("co_authors"), F.lit(0))).alias("mean_co_authors")
    )


def max_references(articles: DataFrame) -> DataFrame:
    """One row: the longest ``ref_ids`` list among ``pmid``-type rows (null if none)."""
    return articles.filter(F.col("ref_type") == "pmid").agg(
        F.max(F.array_size("ref_ids")).cast("int").alias("max_refs")
    )


def article_match_keys(articles: DataFrame) -> DataFrame:
    """Lookup keys per stored record: position, pmid, first author, normalised title."""
    return distinct_records(articles).select(
        "source_file",
        "file_row",
        "pmid",
        "author",
        normalise_title(F.col("title")).alias("norm_title"),
    )


def no_reference_ids(articles: DataFrame) -> DataFrame:
    """Distinct pmids having a row that is not ``pmid``-typed or has no ``ref_ids``.

    These are the articles that an adjacency listing would leave out.
    """
    cond = (
        (F.col("ref_type") != "pmid")
        | F.col("ref_type").isNull()
        | (F.coalesce(F.array_size("ref_ids"), F.lit(0)) == 0)
    )
    return articles.filter(cond).select("pmid").distinct()


def adjacency_lines(articles: DataFrame) -> DataFrame:
    """One text line per distinct ``pmid``-type record: its pmid, then its references in order."""
    rows = distinct_records(articles.filter(F.col("ref_type") == "pmid"))
    line = F.concat_ws(" ", F.col("pmid"), F.coalesce(F.col("ref_ids"), F.array().cast("array<string>")))
    return rows.select("source_file", "file_row", line.alias("line"))


# ---- Reference SQL (DuckDB) over the raw article_rows table ----

LATEST_ARTICLE_VERSIONS_SQL = """
SELECT pmid, source_file, file_row, author, title, ref_type, ref_ids, publish_date FROM (
  SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, file_row DESC) AS rn
  FROM article_rows) t WHERE rn = 1
"""
ARTICLES_BY_REF_TYPE_SQL = """
SELECT pmid, source_file, file_row, ref_type FROM article_rows WHERE ref_type = 'author'
"""
ARTICLE_MATCH_KEYS_SQL = r"""
SELECT DISTINCT source_file, file_row, pmid, author,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(title, '.', ''),
    '^,+', ''), '^\s+', ''), ',+$', ''), '\s+$', '') AS norm_title
FROM article_rows
"""
MEAN_CO_AUTHORS_SQL = "SELECT avg(coalesce(len(co_authors), 0)) AS mean_co_authors FROM article_rows"
MAX_REFERENCE_COUNT_SQL = """
SELECT CAST(max(len(ref_ids)) AS INTEGER) AS max_refs FROM article_rows WHERE ref_type = 'pmid'
"""
NO_REFERENCE_NODES_SQL = """
SELECT DISTINCT pmid FROM article_rows
WHERE ref_type IS NULL OR ref_type <> 'pmid' OR coalesce(len(ref_ids), 0) = 0
"""
ADJACENCY_LINES_SQL = """
SELECT DISTINCT source_file, file_row,
  array_to_string(list_prepend(pmid, list_filter(ref_ids, lambda x: x IS NOT NULL)), ' ') AS line
FROM article_rows WHERE ref_type = 'pmid'
"""
ARTICLE_TABLE_WRITE_SQL = """
SELECT pmid, source_file, file_row, count(*) AS copies FROM article_rows GROUP BY ALL
"""
