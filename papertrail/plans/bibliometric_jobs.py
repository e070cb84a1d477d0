"""Author and neighbour jobs over the citation graph of ``article_rows`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertrail.operators import bibliometrics as bib
from papertrail.operators import graph as gr
from papertrail.operators import influence
from papertrail.runtime import reliable_checkpoint
from papertrail.tables import load_table


def _graph(spark: SparkSession, folder: str) -> gr.Graph:
    """The citation graph, written once to the checkpoint folder.

    Each measure here reads the vertex table several times (both ends of a
    citation, author groups); reading a stored copy is cheaper than
    aggregating articles and edges again for every use, and it survives the
    loss of an executor.
    """
    g = gr.build_graph(load_table(spark, folder, "article_rows"))
    return gr.Graph(reliable_checkpoint(g.vertices), reliable_checkpoint(g.edges))


def collaborator_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Each first author's circle: the author and all co-authors of their papers."""
    return bib.collaborator_circles(_graph(spark, folder))


def collaborator_edge_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Citations whose cited paper has an author in the citing first author's circle."""
    return bib.collaborator_edge_flags(_graph(spark, folder))


def collaborator_citation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per citing first author, the share of citations into their own circle."""
    return bib.collaborator_citation_rate(_graph(spark, folder))


def collaborator_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Papers at either end of a citation, marked if one of their citations stays in a circle."""
    return bib.collaborator_papers(bib.collaborator_edge_flags(_graph(spark, folder)))


def blank_author_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How far papers without a first author shift the two mean collaboration rates."""
    g = _graph(spark, folder)
    return bib.blank_author_effect(
        {
            "repeat_collaboration": bib.repeat_collaboration(g),
            "collaborator_citation": bib.collaborator_citation_rate(g),
        }
    )


def author_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Papers under one author name told apart by the co-authors they share."""
    return influence.author_identities(load_table(spark, folder, "article_rows"))


def repeat_collaboration(spark: SparkSession, folder: str) -> DataFrame:
    """Per first author with 2+ papers, the share of paper pairs sharing a co-author."""
    return bib.repeat_collaboration(_graph(spark, folder))


def author_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Papers and citations received per non-empty first author."""
    return bib.author_citations(_graph(spark, folder))


def most_cited_author(spark: SparkSession, folder: str) -> DataFrame:
    """The first author with the most citations (ties to the first name)."""
    return bib.most_cited_author(_graph(spark, folder))


def author_h_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per first author, the paper-count-based h-like score and the true h-index."""
    return bib.author_h_index(_graph(spark, folder))


def top_h_index_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Every author tied at the highest h-like score."""
    return bib.top_h_index_authors(_graph(spark, folder), by="h_reference")


def author_bibliometrics(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per first author joining the author measures."""
    return bib.author_bibliometrics(_graph(spark, folder))


def keyword_edge_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Citations whose two papers share a keyword."""
    return bib.keyword_edge_flags(_graph(spark, folder))


def keyword_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per paper, the share of keyword-bearing neighbours that share a keyword."""
    return bib.keyword_overlap(_graph(spark, folder))


def keyword_overlap_top_cited(spark: SparkSession, folder: str) -> DataFrame:
    """Mean keyword-overlap ratio over highly cited papers."""
    return bib.keyword_overlap_top_cited(_graph(spark, folder))


def cross_language_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Citations between papers in two different known languages."""
    return bib.cross_language_edges(_graph(spark, folder))


def same_language_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per citing paper, the percentage of references in its own language."""
    return bib.same_language_rate(_graph(spark, folder))


def edge_flag_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every paper-to-paper citation with its keyword, language, collaborator, tier and keyword-group flags."""
    return bib.edge_flag_table(_graph(spark, folder))
