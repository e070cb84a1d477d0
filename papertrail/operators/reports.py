"""The ten literature answers as one typed table.

Each answer is a small aggregate over the article table or the citation
graph; the report is their union, one row per ``(question, metric)`` with an
unrounded double ``value`` and a text ``detail``. Rounding happens only when
the report is written as CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.operators import bibliometrics as bib
from papertrail.operators import graph as gr
from papertrail.operators.articles import mean_co_authors
from papertrail.operators.linkage import SEEDS_SQL, SUBGRAPH_EDGES_SQL, SUBGRAPH_VERTICES_SQL
from papertrail.runtime import reliable_checkpoint

REPORT_COLUMNS = ("question", "metric", "value", "detail")


def _answer(df: DataFrame, question: int, metric: Column | str, value: str, detail: Column | None = None) -> DataFrame:
    m = F.lit(metric) if isinstance(metric, str) else metric
    return df.select(
        F.lit(question).cast("int").alias("question"),
        m.alias("metric"),
        F.col(value).cast("double").alias("value"),
        (F.lit("") if detail is None else detail).cast("string").alias("detail"),
    )


def literature_answers(articles: DataFrame, g: gr.Graph, q: float = 0.995) -> DataFrame:
    """``(question, metric, value, detail)`` for the ten literature questions.

    Question 1 reads the article rows; the others read the graph ``g``. The
    two per-author tables that several answers share are stored once.
    """
    rates = reliable_checkpoint(bib.collaborator_citation_rate(g))
    h = reliable_checkpoint(bib.author_h_index(g))
    best_h = h.agg(F.max("h_reference").alias("best"))
    tied = h.join(F.broadcast(best_h), F.col("h_reference") == F.col("best")).agg(
        F.array_join(F.array_sort(F.collect_list("author")), "; ").alias("names")
    )
    parts = [
        _answer(mean_co_authors(articles), 1, "mean_co_authors", "mean_co_authors"),
        _answer(bib.repeat_collaboration(g).agg(F.avg("pct").alias("v")), 2, "repeat_collaboration_pct", "v"),
        _answer(rates.agg(F.avg("pct").alias("v")), 3, "collaborator_citation_pct", "v"),
        _answer(bib.top_collaborator_author(rates), 3, "top_author", "edges", F.col("author")),
        _answer(
            gr.citation_time_span(g, q),
            4,
            F.concat(F.lit("span_"), F.col("tier")),
            "mean_span",
        ),
        _answer(bib.keyword_overlap(g).agg(F.avg("ratio").alias("v")), 5, "keyword_overlap", "v"),
        _answer(bib.keyword_overlap_top_cited(g, q), 6, "keyword_overlap_high", "mean_ratio"),
        _answer(bib.same_language_rate(g).agg(F.avg("pct").alias("v")), 7, "same_language_pct", "v"),
        _answer(gr.most_cited_papers(g, 1), 8, "most_cited_paper", "in_degree", F.col("vertex")),
        _answer(bib.most_cited_author(g), 9, "most_cited_author", "citations", F.col("author")),
        _answer(best_h.crossJoin(tied), 10, "top_h_reference", "best", F.coalesce(F.col("names"), F.lit(""))),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


# ---- Reference SQL (DuckDB) over the raw article_rows table ----

REPORT_BODY_SQL = """
SELECT CAST(question AS INTEGER) AS question, metric, CAST(value AS DOUBLE) AS value, detail FROM (
  SELECT 1 AS question, 'mean_co_authors' AS metric,
         (SELECT avg(coalesce(len(co_authors), 0)) FROM article_rows) AS value, '' AS detail
  UNION ALL SELECT 2, 'repeat_collaboration_pct', (SELECT avg(pct) FROM RR), ''
  UNION ALL SELECT 3, 'collaborator_citation_pct', (SELECT avg(pct) FROM CR), ''
  UNION ALL SELECT * FROM (
    SELECT 3, 'top_author', edges, author FROM CR WHERE pct > 0 ORDER BY pct DESC, author LIMIT 1)
  UNION ALL SELECT 4, 'span_' || t.tier, avg(s.span), '' FROM spans s JOIN tiers t USING (vertex)
    GROUP BY t.tier
  UNION ALL SELECT 5, 'keyword_overlap', (SELECT avg(ratio) FROM KO), ''
  UNION ALL SELECT 6, 'keyword_overlap_high',
    (SELECT avg(ratio) FROM KO WHERE vertex IN (SELECT vertex FROM tiers WHERE tier = 'high')), ''
  UNION ALL SELECT 7, 'same_language_pct', (SELECT avg(pct) FROM SL), ''
  UNION ALL SELECT * FROM (
    SELECT 8, 'most_cited_paper', in_degree, vertex FROM V ORDER BY in_degree DESC, vertex LIMIT 1)
  UNION ALL SELECT * FROM (
    SELECT 9, 'most_cited_author', citations, author FROM AC ORDER BY citations DESC, author LIMIT 1)
  UNION ALL SELECT 10, 'top_h_reference', m.best,
    coalesce((SELECT string_agg(author, '; ' ORDER BY author) FROM AH WHERE h_reference = m.best), '')
    FROM (SELECT max(h_reference) AS best FROM AH) m
) r
"""

LITERATURE_REPORT_SQL = bib.BIBLIO_CTES + REPORT_BODY_SQL
SAMPLED_LITERATURE_REPORT_SQL = (
    bib.biblio_ctes(gr.graph_ctes(SUBGRAPH_EDGES_SQL, SUBGRAPH_VERTICES_SQL, SEEDS_SQL)) + REPORT_BODY_SQL
)
CITATION_SUBGRAPH_BUILD_SQL = gr.graph_ctes(SUBGRAPH_EDGES_SQL, SUBGRAPH_VERTICES_SQL, SEEDS_SQL) + """
SELECT vertex, vertex IN (SELECT pmid FROM seeds) AS is_seed, out_degree, author, title, publish_date FROM V"""
