"""Article-table and citation-graph jobs: read ``article_rows`` from a folder, answer one question each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertrail.operators import articles as art
from papertrail.operators import graph as gr
from papertrail.operators import influence, structure, trends
from papertrail.runtime import fresh_dir, reliable_checkpoint
from papertrail.sources import graph_files
from papertrail.tables import load_table


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "article_rows")


def _graph(spark: SparkSession, folder: str) -> gr.Graph:
    return gr.build_graph(_articles(spark, folder))


def _stored_graph(spark: SparkSession, folder: str) -> gr.Graph:
    """The graph written once to the checkpoint folder, for jobs that read it several times."""
    g = _graph(spark, folder)
    return gr.Graph(reliable_checkpoint(g.vertices), reliable_checkpoint(g.edges))


def latest_article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored version of each pmid."""
    cols = ["source_file", "file_row", "author", "title", "ref_type", "ref_ids", "publish_date"]
    return art.latest_articles(_articles(spark, folder), cols).select("pmid", *cols)


def articles_by_ref_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with ``author``-style (free-text) references."""
    return art.articles_by_ref_type(_articles(spark, folder), "author").select(
        "pmid", "source_file", "file_row", "ref_type"
    )


def article_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored record: pmid, first author and normalised title, the keys for reference matching."""
    return art.article_match_keys(_articles(spark, folder))


def mean_co_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of co-authors over all stored rows."""
    return art.mean_co_authors(_articles(spark, folder))


def max_reference_count(spark: SparkSession, folder: str) -> DataFrame:
    """Longest id reference list among ``pmid``-type rows."""
    return art.max_references(_articles(spark, folder))


def citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct citing-to-cited pmid pairs."""
    return gr.citation_edges(_articles(spark, folder))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """All citation-graph vertices and whether each has an article row."""
    return gr.graph_vertices(_graph(spark, folder))


def graph_vertex_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with the attributes of its latest version."""
    return gr.vertex_attributes(_graph(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degree of every vertex, with citing and hub flags."""
    return gr.degrees(_graph(spark, folder))


def most_cited_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The most cited paper with its author and title."""
    return gr.most_cited_papers(_graph(spark, folder), k=1)


def citation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All papers of the graph ranked by how often they are cited."""
    return gr.citation_ranking(_graph(spark, folder))


def citation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Every paper's standing: citations from influential papers weigh more."""
    return influence.citation_scores(_stored_graph(spark, folder))


def co_cited_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten papers most often cited together with each cited paper."""
    return influence.co_cited_papers(reliable_checkpoint(gr.citation_edges(_articles(spark, folder))))


def citation_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """High and low citation tiers by the exact 99.5th in-degree percentile."""
    return gr.citation_tiers(_graph(spark, folder))


def citation_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """Mean citing-year span per citation tier."""
    return gr.citation_time_span(_stored_graph(spark, folder))


def citing_years(spark: SparkSession, folder: str) -> DataFrame:
    """Publication year of each paper citing the most cited paper."""
    return gr.citing_years(_stored_graph(spark, folder))


def citation_year_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Citing papers per publication year for the most cited paper."""
    return gr.citation_year_histogram(_stored_graph(spark, folder))


def time_span_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of citation spans per tier on a 200-point grid."""
    return gr.time_span_density(_stored_graph(spark, folder))


def citation_graph_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Citing papers, citations, distinct cited papers and mean references per publication year."""
    return gr.citations_by_year(_stored_graph(spark, folder))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex count, vertices with attributes and distinct languages."""
    return gr.graph_summary(_graph(spark, folder))


def primary_keyword_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's first keyword, the group it is drawn in."""
    return gr.primary_keyword(_graph(spark, folder))


def no_reference_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of articles without id references; also written as a node-list text file."""
    ids = reliable_checkpoint(art.no_reference_ids(_articles(spark, folder)))
    graph_files.write_node_list(ids, fresh_dir(spark, "node-list"))
    return ids


def adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One adjacency line per pmid-type record; also written as one text output."""
    lines = reliable_checkpoint(art.adjacency_lines(_articles(spark, folder)))
    graph_files.write_adjacency(lines, fresh_dir(spark, "adjacency"))
    return lines


def citation_core(spark: SparkSession, folder: str) -> DataFrame:
    """How deep inside the citation graph each paper lies."""
    return structure.citation_core(_stored_graph(spark, folder))


def citation_main_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The share of all citation paths through time that use each citation."""
    return structure.main_paths(_articles(spark, folder))


def keyword_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The years in which each keyword was unusually frequent."""
    return trends.keyword_bursts(_articles(spark, folder))


def journal_impact_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Every journal's two-year impact factor for each year."""
    return trends.journal_impact_factors(_articles(spark, folder))


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most cited papers of the stored article table."""
    return gr.most_cited_papers(_graph(spark, folder), k=10).orderBy("rank")

