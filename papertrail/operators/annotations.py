"""Protein-annotation measures over a domain scanner's output.

Input is the raw annotation table (one row per scanner line). ``clean_annotations``
keeps lines that carry an InterPro accession; every other operator here takes
that cleaned table. Aggregations are hash aggregates with map-side partial
aggregation, so a hot accession (one holds a tenth of all lines) is combined
on the map side before any shuffle.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
``interpro_hits`` table; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions.ranking import top_k
from papertrail.functions.skew import task_count
from papertrail.functions.text import WORD_SEPARATORS, words

ACC = "interpro_annot_accession"
DESC = "interpro_annot_description"


def clean_annotations(raw: DataFrame) -> DataFrame:
    """Lines with an accession (neither ``-`` nor null), plus ``length_feature``.

    ``length_feature = stop_location - start_location`` with no ``+ 1``.
    Repeated lines stay repeated.
    """
    return raw.filter(F.col(ACC).isNotNull() & (F.col(ACC) != "-")).withColumn(
        "length_feature", F.col("stop_location") - F.col("start_location")
    )


def large_features(ann: DataFrame, pct: float = 90.0) -> DataFrame:
    """Features longer than ``pct`` percent of their protein.

    The bound is ``sequence_length / 100 * pct`` in doubles, divided first and
    multiplied second, compared strictly; so a feature of exactly 90 % passes
    for length 70 but not for length 200.
    """
    bound = F.col("sequence_length") / F.lit(100.0) * F.lit(float(pct))
    return ann.filter(F.col("length_feature") > bound)


def distinct_annotations(ann: DataFrame) -> DataFrame:
    """One row: ``n`` distinct accession texts."""
    return ann.agg(F.count_distinct(ACC).alias("n"))


def annotations_per_protein(ann: DataFrame) -> DataFrame:
    """One row: mean number of annotated lines per protein that has any."""
    per = ann.groupBy("protein_accession").agg(F.count(F.lit(1)).alias("lines"))
    return per.agg(F.avg("lines").alias("mean_annotations"))


def mean_feature_size(ann: DataFrame) -> DataFrame:
    """One row: mean over accessions of their mean length, and the row-weighted mean.

    Both come from one aggregation per accession (sum, count, mean).
    """
    per = ann.groupBy(ACC).agg(
        F.avg("length_feature").alias("m"),
        F.sum("length_feature").alias("s"),
        F.count("length_feature").alias("c"),
    )
    return per.agg(
        F.avg("m").alias("mean_of_means"),
        F.try_divide(F.sum("s").cast("double"), F.sum("c")).alias("row_mean"),
    )


def length_count_correlation(ann: DataFrame) -> DataFrame:
    """One row: Pearson ``r`` of protein length and line count, and ``r_squared``.

    One point per protein: its largest ``sequence_length`` and its row count.
    Null with fewer than two points or a constant variable.
    """
    pts = ann.groupBy("protein_accession").agg(
        F.max("sequence_length").cast("double").alias("x"),
        F.count(F.lit(1)).cast("double").alias("y"),
    )
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    return pts.agg(r.alias("r")).select("r", (F.col("r") * F.col("r")).alias("r_squared"))


def go_term_occurrences(ann: DataFrame) -> DataFrame:
    """Per GO term: ``count`` of (line, term) occurrences and ``weighted_count``.

    ``weighted_count`` adds the lines whose GO field holds that term alone, so
    such lines count twice in it. ``-`` and null are ignored.
    """
    terms = F.filter(F.split(F.col("go_terms"), r"\|"), lambda t: t != F.lit(""))
    rows = ann.filter(F.col("go_terms").isNotNull() & (F.col("go_terms") != "-")).select(
        terms.alias("terms")
    )
    exploded = rows.select(
        F.explode("terms").alias("term"), (F.size("terms") == 1).cast("long").alias("alone")
    )
    return exploded.groupBy("term").agg(
        F.count(F.lit(1)).alias("count"),
        (F.count(F.lit(1)) + F.sum("alone")).alias("weighted_count"),
    )


def top_go_terms(ann: DataFrame, k: int = 1, by: str = "weighted_count") -> DataFrame:
    """The ``k`` most common GO terms by ``by`` (default the weighted count), ties by term."""
    occ = go_term_occurrences(ann)
    ranked = top_k(occ, k, [F.col(by).desc(), F.col("term").asc()])
    return ranked.select(
        F.col("rank").cast("int"), "term", "weighted_count", "count"
    )


def _top_accessions(ann: DataFrame, k: int) -> DataFrame:
    counts = ann.groupBy(F.col(ACC).alias("accession")).agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("accession").asc()])
    return ranked.select(F.col("rank").cast("int"), "accession", "count")


def top_features(ann: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common accessions, ties by accession."""
    return _top_accessions(ann, k)


def top_large_features(ann: DataFrame, k: int = 10, pct: float = 90.0) -> DataFrame:
    """The ``k`` most common accessions among large features."""
    return _top_accessions(large_features(ann, pct), k)


def word_counts(ann: DataFrame) -> DataFrame:
    """Per description word: its number of occurrences."""
    exploded = ann.select(F.explode(words(F.col(DESC))).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _ranked_words(ann: DataFrame, k: int, ascending: bool) -> DataFrame:
    counts = word_counts(ann)
    first = F.col("count").asc() if ascending else F.col("count").desc()
    ranked = top_k(counts, k, [first, F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def top_words(ann: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common description words, ties by word."""
    return _ranked_words(ann, k, ascending=False)


def rarest_words(ann: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` least common description words, ties by word."""
    return _ranked_words(ann, k, ascending=True)


def top_large_feature_words(ann: DataFrame, k: int = 10, pct: float = 90.0) -> DataFrame:
    """The ``k`` most common description words over all large features."""
    return _ranked_words(large_features(ann, pct), k, ascending=False)


def interpro_feature_summary(ann: DataFrame, pct: float = 90.0) -> DataFrame:
    """Per accession: lines, distinct proteins, mean length, large lines, distinct GO terms.

    Two aggregations keyed by accession (lines and proteins; GO terms) joined
    on the accession; both sides have one row per accession.
    """
    bound = F.col("sequence_length") / F.lit(100.0) * F.lit(float(pct))
    base = ann.groupBy(F.col(ACC).alias("accession")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("protein_accession").alias("proteins"),
        F.avg("length_feature").alias("mean_length"),
        F.count_if(F.col("length_feature") > bound).alias("large_lines"),
    )
    terms = F.filter(F.split(F.col("go_terms"), r"\|"), lambda t: t != F.lit(""))
    go = (
        ann.filter(F.col("go_terms").isNotNull() & (F.col("go_terms") != "-"))
        .select(F.col(ACC).alias("accession"), F.explode(terms).alias("term"))
        .groupBy("accession")
        .agg(F.count_distinct("term").alias("go_terms_n"))
    )
    return base.join(go, "accession", "left").select(
        "accession",
        "lines",
        "proteins",
        "mean_length",
        "large_lines",
        F.coalesce("go_terms_n", F.lit(0)).cast("long").alias("go_terms_n"),
    )


#: Annotation lines that one task groups in memory.
LINES_A_TASK = 1_000_000


def protein_annotation_summary(raw: DataFrame, lines_a_task: int = LINES_A_TASK) -> DataFrame:
    """Per protein of the raw table: length, lines, annotated lines, accessions, analyses.

    A protein's lines meet in one task before anything is grouped, so the
    distinct values are kept for one task's proteins only.
    """
    annotated = F.col(ACC).isNotNull() & (F.col(ACC) != "-")
    lines = raw.select("protein_accession", "sequence_length", ACC, "analysis")
    met = lines.repartition(task_count(raw.sparkSession, raw.count(), lines_a_task), "protein_accession")
    return met.groupBy("protein_accession").agg(
        F.max("sequence_length").alias("sequence_length"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(annotated).alias("annotated_lines"),
        F.size(F.collect_set(F.when(annotated, F.col(ACC)))).cast("long").alias("accessions"),
        F.size(F.collect_set("analysis")).cast("long").alias("analyses"),
    )


def member_database_summary(raw: DataFrame) -> DataFrame:
    """Per member database (``analysis``) of the raw table: how much it finds and how much is annotated.

    ``lines``, distinct ``proteins``, ``annotated_lines`` (lines with an
    InterPro accession), their share, and the mean feature length
    (``stop - start``) over all its lines. One hash aggregation.
    """
    annotated = F.col(ACC).isNotNull() & (F.col(ACC) != "-")
    return (
        raw.groupBy("analysis")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("protein_accession").alias("proteins"),
            F.count_if(annotated).alias("annotated_lines"),
            F.avg(F.col("stop_location") - F.col("start_location")).alias("mean_length"),
        )
        .withColumn("annotated_share", F.col("annotated_lines") / F.col("lines"))
        .select("analysis", "lines", "proteins", "annotated_lines", "annotated_share", "mean_length")
    )


# ---- Reference SQL (DuckDB) over the raw interpro_hits table ----

_CLEAN = f"""
  SELECT *, stop_location - start_location AS length_feature FROM interpro_hits
  WHERE {ACC} IS NOT NULL AND {ACC} <> '-'
"""
_LARGE = f"""
  SELECT * FROM ({_CLEAN}) c
  WHERE length_feature > CAST(sequence_length AS DOUBLE) / 100.0 * 90.0
"""
_WORDS = """
  SELECT w AS word FROM (
    SELECT unnest(regexp_split_to_array(interpro_annot_description, '{sep}')) AS w FROM ({src}) s
    WHERE interpro_annot_description IS NOT NULL
  ) t WHERE w <> ''
"""
_GO = f"""
  SELECT term, count(*) AS count, CAST(count(*) + sum(alone) AS BIGINT) AS weighted_count FROM (
    SELECT unnest(terms) AS term, CASE WHEN len(terms) = 1 THEN 1 ELSE 0 END AS alone FROM (
      SELECT list_filter(string_split(go_terms, '|'), lambda x: x <> '') AS terms FROM ({_CLEAN}) c
      WHERE go_terms IS NOT NULL AND go_terms <> '-'
    ) r
  ) e GROUP BY term
"""

ANNOTATION_CLEAN_SQL = f"""
SELECT protein_accession, sequence_length, start_location, stop_location, {ACC},
       length_feature, go_terms FROM ({_CLEAN}) c
"""
LARGE_FEATURES_SQL = f"""
SELECT protein_accession, {ACC}, sequence_length, length_feature FROM ({_LARGE}) l
"""
DISTINCT_INTERPRO_COUNT_SQL = f"SELECT count(DISTINCT {ACC}) AS n FROM ({_CLEAN}) c"
ANNOTATIONS_PER_PROTEIN_SQL = f"""
SELECT avg(n) AS mean_annotations FROM (
  SELECT protein_accession, count(*) AS n FROM ({_CLEAN}) c GROUP BY protein_accession) p
"""
MEAN_FEATURE_SIZE_SQL = f"""
SELECT (SELECT avg(m) FROM (SELECT avg(length_feature) AS m FROM ({_CLEAN}) c GROUP BY {ACC}) g)
         AS mean_of_means,
       (SELECT avg(length_feature) FROM ({_CLEAN}) c) AS row_mean
"""
LENGTH_COUNT_CORRELATION_SQL = f"""
SELECT r, r * r AS r_squared FROM (
  SELECT CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
              ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
  FROM (SELECT CAST(max(sequence_length) AS DOUBLE) AS x, CAST(count(*) AS DOUBLE) AS y
        FROM ({_CLEAN}) c GROUP BY protein_accession) p) q
"""
GO_TERM_OCCURRENCES_SQL = _GO
TOP_GO_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY weighted_count DESC, term) AS INTEGER) AS rank,
       term, weighted_count, count FROM ({_GO}) g
ORDER BY weighted_count DESC, term LIMIT 1
"""
TOP_INTERPRO_FEATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {ACC}) AS INTEGER) AS rank,
       {ACC} AS accession, count(*) AS count
FROM ({_CLEAN}) c GROUP BY {ACC} ORDER BY count DESC, accession LIMIT 10
"""
TOP_LARGE_FEATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {ACC}) AS INTEGER) AS rank,
       {ACC} AS accession, count(*) AS count
FROM ({_LARGE}) c GROUP BY {ACC} ORDER BY count DESC, accession LIMIT 10
"""


def _word_rank_sql(src: str, order: str) -> str:
    body = _WORDS.format(sep=WORD_SEPARATORS, src=src)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) {order}, word) AS INTEGER) AS rank,
       word, count(*) AS count
FROM ({body}) w GROUP BY word ORDER BY count {order}, word LIMIT 10
"""


TOP_DESCRIPTION_WORDS_SQL = _word_rank_sql(_CLEAN, "DESC")
RAREST_DESCRIPTION_WORDS_SQL = _word_rank_sql(_CLEAN, "ASC")
TOP_LARGE_FEATURE_WORDS_SQL = _word_rank_sql(_LARGE, "DESC")
INTERPRO_FEATURE_SUMMARY_SQL = f"""
SELECT b.accession, b.lines, b.proteins, b.mean_length, b.large_lines,
       coalesce(g.go_terms_n, 0) AS go_terms_n
FROM (SELECT {ACC} AS accession, count(*) AS lines, count(DISTINCT protein_accession) AS proteins,
             avg(length_feature) AS mean_length,
             count(*) FILTER (WHERE length_feature > CAST(sequence_length AS DOUBLE) / 100.0 * 90.0)
               AS large_lines
      FROM ({_CLEAN}) c GROUP BY {ACC}) b
LEFT JOIN (SELECT accession, count(DISTINCT term) AS go_terms_n FROM (
             SELECT {ACC} AS accession, unnest(list_filter(string_split(go_terms, '|'), lambda x: x <> ''))
               AS term FROM ({_CLEAN}) c WHERE go_terms IS NOT NULL AND go_terms <> '-') e
           GROUP BY accession) g USING (accession)
"""
PROTEIN_ANNOTATION_SUMMARY_SQL = f"""
SELECT protein_accession, max(sequence_length) AS sequence_length, count(*) AS lines,
       count(*) FILTER (WHERE {ACC} IS NOT NULL AND {ACC} <> '-') AS annotated_lines,
       count(DISTINCT CASE WHEN {ACC} IS NOT NULL AND {ACC} <> '-' THEN {ACC} END) AS accessions,
       count(DISTINCT analysis) AS analyses
FROM interpro_hits GROUP BY protein_accession
"""


def _report_part(question: int, sql: str, item: str | None, value: str) -> str:
    rank = "rank" if item else "1"
    item_sql = item if item else "''"
    return (
        f"SELECT {question} AS question, CAST({rank} AS INTEGER) AS rank, {item_sql} AS item, "
        f"CAST({value} AS DOUBLE) AS value FROM ({sql}) q{question}"
    )


_REPORT_HEAD = "SELECT CAST(question AS INTEGER) AS question, rank, item, value FROM (\n"
ANNOTATION_REPORT_SQL = _REPORT_HEAD + "\nUNION ALL ".join(
    [
        _report_part(1, DISTINCT_INTERPRO_COUNT_SQL, None, "n"),
        _report_part(2, ANNOTATIONS_PER_PROTEIN_SQL, None, "mean_annotations"),
        _report_part(3, TOP_GO_TERMS_SQL, "term", "weighted_count"),
        _report_part(4, MEAN_FEATURE_SIZE_SQL, None, "mean_of_means"),
        _report_part(5, TOP_INTERPRO_FEATURES_SQL, "accession", "count"),
        _report_part(6, TOP_LARGE_FEATURES_SQL, "accession", "count"),
        _report_part(7, TOP_DESCRIPTION_WORDS_SQL, "word", "count"),
        _report_part(8, RAREST_DESCRIPTION_WORDS_SQL, "word", "count"),
        _report_part(9, TOP_LARGE_FEATURE_WORDS_SQL, "word", "count"),
        _report_part(10, LENGTH_COUNT_CORRELATION_SQL, None, "r"),
    ]
) + "\n) report"

MEMBER_DATABASE_SUMMARY_SQL = f"""
SELECT analysis, count(*) AS lines, count(DISTINCT protein_accession) AS proteins,
       count(*) FILTER (WHERE {ACC} IS NOT NULL AND {ACC} <> '-') AS annotated_lines,
       count(*) FILTER (WHERE {ACC} IS NOT NULL AND {ACC} <> '-') / count(*) AS annotated_share,
       avg(stop_location - start_location) AS mean_length
FROM interpro_hits GROUP BY analysis
"""
