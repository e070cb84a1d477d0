"""Genome-assembly scoring: FASTA text lines to contigs, N50 per assembly, the best k-mer size.

Input is one row per text line of the assemblers' FASTA files
(``assembly_k, file_name, line_no, line``). A record starts at a line whose
first character is ``>``; its number inside a file is the running count of
header lines up to each line. That count is computed in fixed-size blocks of
line numbers (``running_count``), so a huge file is never held by one task.
Records then come from one aggregation keyed by ``(file, record)``.

N50 works on ``(assembly, length) -> count`` histograms: the running sum
from the longest length down is a window over distinct lengths only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions.ranking import running_count, top_k
from papertrail.functions.text import strip_white_space


def fasta_records(lines: DataFrame) -> DataFrame:
    """Each line with ``text`` (trailing CR and outer white space removed), ``is_header`` and ``record``.

    ``record`` is the number of header lines at or before the line in its file;
    lines before the first header have record 0.
    """
    text = strip_white_space(F.regexp_replace(F.col("line"), r"\r\z", ""))
    cleaned = lines.select(
        "assembly_k", "file_name", "line_no", text.alias("text"), F.col("line").startswith(">").alias("is_header")
    )
    return running_count(cleaned, ["assembly_k", "file_name"], "line_no", F.col("is_header"), "record")


def _records(numbered: DataFrame) -> DataFrame:
    records = numbered.groupBy("assembly_k", "file_name", "record").agg(
        F.max(F.when(F.col("is_header"), F.substring(F.col("text"), 2, 1 << 30))).alias("header"),
        F.sum(F.when(F.col("is_header"), F.lit(0)).otherwise(F.length("text"))).cast("long").alias("length"),
    )
    # A file whose first line is not a header has a headerless first record,
    # which shifts the positions of all its other records by one.
    first = records.groupBy("assembly_k", "file_name").agg((F.min("record") == 0).cast("int").alias("shift"))
    return records.join(first, ["assembly_k", "file_name"]).select(
        "assembly_k",
        "file_name",
        (F.col("record") + F.col("shift")).cast("int").alias("contig_pos"),
        "record",
        F.coalesce(F.col("header"), F.lit("")).alias("header"),
        "length",
    )


def fasta_contigs(lines: DataFrame) -> DataFrame:
    """One row per non-empty record: ``assembly_k, file_name, contig_pos, header, length``."""
    return (
        _records(fasta_records(lines))
        .filter(F.col("length") > 0)
        .select("assembly_k", "file_name", "contig_pos", "header", "length")
    )


def n50(contigs: DataFrame, by: str = "assembly_k") -> DataFrame:
    """Per ``by``: the first length, longest first, at which the running sum reaches half the total."""
    hist = contigs.groupBy(by, "length").agg(F.count(F.lit(1)).alias("c"))
    mass = F.col("length") * F.col("c")
    whole = Window.partitionBy(by)
    down = Window.partitionBy(by).orderBy(F.col("length").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    h = hist.withColumn("total", F.sum(mass).over(whole)).withColumn("run", F.sum(mass).over(down))
    return h.filter(F.lit(2) * F.col("run") >= F.col("total")).groupBy(by).agg(
        F.max("length").cast("long").alias("n50")
    )


def best_assembly(scores: DataFrame) -> DataFrame:
    """The ``assembly_k`` with the highest N50, ties to the smallest k; no row without scores."""
    return top_k(scores, 1, [F.col("n50").desc(), F.col("assembly_k").asc()]).select("assembly_k", "n50")


def assembly_scores(contigs: DataFrame) -> DataFrame:
    """Per assembly: contigs, total length, N50 and ``is_best`` (exactly one row is best)."""
    stats = contigs.groupBy("assembly_k").agg(
        F.count(F.lit(1)).alias("contigs"), F.sum("length").cast("long").alias("total_length")
    )
    scores = stats.join(n50(contigs), "assembly_k")
    best = best_assembly(scores.select("assembly_k", "n50")).select(
        "assembly_k", F.lit(True).alias("is_best")
    )
    return scores.join(F.broadcast(best), "assembly_k", "left").select(
        "assembly_k",
        "contigs",
        "total_length",
        "n50",
        F.coalesce(F.col("is_best"), F.lit(False)).alias("is_best"),
    )


def contig_fasta_lines(lines: DataFrame, assemblies: DataFrame) -> DataFrame:
    """FASTA text of the non-empty contigs of the given assemblies, in file and line order.

    ``assemblies`` has one ``assembly_k`` column. Returns ``(file_name, line_no, text)``.
    """
    numbered = fasta_records(lines).join(assemblies.select("assembly_k"), "assembly_k", "left_semi")
    keep = _records(numbered).filter(F.col("length") > 0).select("assembly_k", "file_name", "record", "header")
    out = numbered.join(keep, ["assembly_k", "file_name", "record"]).select(
        "file_name",
        "line_no",
        F.when(F.col("is_header"), F.concat(F.lit(">"), F.col("header"))).otherwise(F.col("text")).alias("text"),
    )
    return out.filter(F.col("text") != "")


# ---- Reference SQL (DuckDB) over the raw fasta_lines table ----

_CONTIG_CTES = r"""
WITH l AS (
  SELECT assembly_k, file_name, line_no, c, starts_with(c, '>') AS h FROM (
    SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS c FROM fasta_lines) x),
r AS (
  SELECT *, sum(CASE WHEN h THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS rec
  FROM l),
g AS (
  SELECT assembly_k, file_name, rec, max(CASE WHEN h THEN substr(c, 2) END) AS header,
         sum(CASE WHEN h THEN 0 ELSE length(c) END) AS length
  FROM r GROUP BY assembly_k, file_name, rec),
f AS (SELECT file_name, min(rec) = 0 AS pre FROM g GROUP BY file_name),
contigs AS (
  SELECT g.assembly_k, g.file_name, CAST(rec + CASE WHEN pre THEN 1 ELSE 0 END AS INTEGER) AS contig_pos,
         coalesce(header, '') AS header, CAST(length AS BIGINT) AS length
  FROM g JOIN f USING (file_name) WHERE length > 0),
sorted AS (
  SELECT assembly_k, length,
         sum(length) OVER (PARTITION BY assembly_k ORDER BY length DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(length) OVER (PARTITION BY assembly_k) AS total
  FROM contigs),
n50 AS (
  SELECT assembly_k, CAST(max(length) AS BIGINT) AS n50 FROM sorted WHERE 2 * run >= total
  GROUP BY assembly_k)
"""

FASTA_CONTIGS_SQL = _CONTIG_CTES + "SELECT assembly_k, file_name, contig_pos, header, length FROM contigs"
ASSEMBLY_N50_SQL = _CONTIG_CTES + "SELECT assembly_k, n50 FROM n50"
BEST_ASSEMBLY_SQL = _CONTIG_CTES + "SELECT assembly_k, n50 FROM n50 ORDER BY n50 DESC, assembly_k LIMIT 1"
ASSEMBLY_SELECTION_SQL = _CONTIG_CTES + """,
best AS (SELECT assembly_k FROM n50 ORDER BY n50 DESC, assembly_k LIMIT 1)
SELECT c.assembly_k, count(*) AS contigs, CAST(sum(c.length) AS BIGINT) AS total_length, n.n50,
       c.assembly_k IN (SELECT assembly_k FROM best) AS is_best
FROM contigs c JOIN n50 n USING (assembly_k) GROUP BY c.assembly_k, n.n50"""
