"""Literature jobs that write outputs: graph builds, reports, exports and store round trips.

Every job reads ``article_rows`` from a folder, writes its files under a fresh
folder of the session's shared checkpoint folder, and returns the result as a
DataFrame. Results that are both written and returned are checkpointed first,
so the files and the returned rows come from one computation even if an
executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.operators import articles as art
from papertrail.operators import bibliometrics as bib
from papertrail.operators import graph as gr
from papertrail.operators import linkage as lnk
from papertrail.operators.fuzzy_references import resolve_similar_references
from papertrail.operators.reports import literature_answers
from papertrail.runtime import fresh_dir, reliable_checkpoint
from papertrail.sources import article_files, graph_files
from papertrail.sources.partitioned import write_partitioned
from papertrail.tables import load_table

SAMPLE_SIZE = 2000
SAMPLE_SEED = 0


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "article_rows")


def _stored_graph(g: gr.Graph, edges_stored: bool = False) -> gr.Graph:
    """The graph with both tables written to the checkpoint folder (lineage cut), unless its edges are stored already."""
    return gr.Graph(reliable_checkpoint(g.vertices), g.edges if edges_stored else reliable_checkpoint(g.edges))


def _with_paper_edges(g: gr.Graph) -> gr.Graph:
    """The graph plus a stored table of paper-to-paper edges with both ends' attributes.

    The report's citation measures (collaborator flags, keyword overlap,
    language rates) each read their columns of this one table, so the edges
    are joined to their two ends once instead of once per measure.
    """
    wide = reliable_checkpoint(bib.paper_edges(g, bib.PAPER_EDGE_COLUMNS, bib.CITED_PAPER_COLUMNS))
    return gr.Graph(g.vertices, g.edges, wide)


# ---- Graph build and store ----

def export_citation_graph(articles: DataFrame, out: str) -> gr.Graph:
    """Build the graph and write edges, vertices, adjacency text and the node list under ``out``."""
    g = _stored_graph(gr.build_graph(articles))
    graph_files.save_graph(g, f"{out}/graph")
    graph_files.write_adjacency(art.adjacency_lines(articles), f"{out}/adjacency")
    graph_files.write_node_list(art.no_reference_ids(articles), f"{out}/nodes")
    return g


def citation_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the citation graph (edges, vertices, adjacency text, node list); return its vertices."""
    g = export_citation_graph(_articles(spark, folder), fresh_dir(spark, "citation-graph"))
    return g.vertices.select(
        "vertex", "has_attributes", "author", "title", "language", "publish_date", "in_degree", "out_degree"
    )


def reload_summary(g: gr.Graph) -> DataFrame:
    """Per vertex: author, title and the number of stored edges leaving it."""
    out_edges = g.edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("out_edges"))
    return g.vertices.join(out_edges, "vertex", "left").select(
        "vertex", "author", "title", F.coalesce(F.col("out_edges"), F.lit(0)).cast("long").alias("out_edges")
    )


def graph_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Store the graph with attributes, reload it, and describe the reloaded vertices."""
    path = fresh_dir(spark, "graph-store")
    graph_files.save_graph(gr.build_graph(_articles(spark, folder)), path)
    return reload_summary(graph_files.load_graph(spark, path, attributes=True))


# ---- Linkage, sampling and the subgraph ----

def resolve_text_references(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved free-text references; also writes the article table with resolved id lists."""
    articles = _articles(spark, folder)
    resolved = reliable_checkpoint(lnk.resolve_references(articles))
    out = fresh_dir(spark, "resolved-articles")
    article_files.write_articles(lnk.with_resolved_ids(articles, resolved), out, "parquet")
    return resolved


def fuzzy_reference_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text references resolved exactly or by a similar title; also writes the article table with resolved id lists."""
    articles = _articles(spark, folder)
    resolved = reliable_checkpoint(resolve_similar_references(articles))
    out = fresh_dir(spark, "resolved-articles")
    article_files.write_articles(lnk.with_resolved_ids(articles, resolved), out, "parquet")
    return resolved


def sample_seed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sample of 2000 ``pmid``-type articles by seeded hash order."""
    return lnk.sample_seeds(_articles(spark, folder), SAMPLE_SIZE, SAMPLE_SEED)


def export_subgraph(g: gr.Graph, seeds: DataFrame, out: str) -> gr.Graph:
    """Write a seeds' subgraph under ``out``: edges, vertices, and adjacency text with a line per seed."""
    g = _stored_graph(g)
    lnk.subgraph_vertices(g, seeds).write.parquet(f"{out}/vertices")
    g.edges.write.parquet(f"{out}/edges")
    targets = g.edges.groupBy(F.col("src").alias("pmid")).agg(F.array_sort(F.collect_list("dst")).alias("targets"))
    lines = seeds.select("pmid").join(targets, "pmid", "left")
    graph_files.write_adjacency(
        lines.select(F.concat_ws(" ", "pmid", "targets").alias("line")), f"{out}/adjacency"
    )
    return g


def citation_subgraph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the sampled seeds' subgraph; return its vertices as written."""
    out = fresh_dir(spark, "citation-subgraph")
    export_subgraph(*lnk.citation_subgraph(_articles(spark, folder), SAMPLE_SIZE, SAMPLE_SEED), out)
    return spark.read.parquet(f"{out}/vertices").drop("in_degree")


def seed_citation_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the subgraph around the articles that users requested; return its vertices."""
    out = fresh_dir(spark, "seed-subgraph")
    seeds = reliable_checkpoint(lnk.requested_seeds(load_table(spark, folder, "harvest_requests")))
    export_subgraph(lnk.seed_subgraph(_articles(spark, folder), seeds), seeds, out)
    return spark.read.parquet(f"{out}/vertices").select(
        "vertex", "is_seed", "out_degree", "in_degree", "author", "title", "publish_date"
    )


def resolved_citation_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The citation graph with resolved free-text references as edges; writes its edges and vertices."""
    articles, out = _articles(spark, folder), fresh_dir(spark, "resolved-graph")
    lnk.resolved_edges(articles, lnk.resolve_references(articles)).write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    gr.build_graph(articles, edges.select("src", "dst")).vertices.write.parquet(f"{out}/vertices")
    return edges


# ---- Reports ----

def write_literature_report(report: DataFrame, out: str) -> DataFrame:
    """Write the typed report as Parquet and as a CSV rounded to six places; return the typed rows."""
    report.coalesce(1).write.parquet(f"{out}/table")
    typed = report.sparkSession.read.parquet(f"{out}/table")
    (
        typed.orderBy("question", "metric")
        .select("question", "metric", F.round("value", 6).alias("value"), "detail")
        .coalesce(1)
        .write.option("header", "true")
        .csv(f"{out}/csv")
    )
    return typed


def literature_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten literature answers over the full graph, written as Parquet and a rounded CSV."""
    return export_literature_report(_articles(spark, folder), fresh_dir(spark, "literature-report"))


def export_literature_report(articles: DataFrame, out: str) -> DataFrame:
    """Answer the ten questions for a stored article table and write them under ``out``.

    The citations are stored first, so the vertices count their degrees in
    the stored copy instead of collecting the distinct citations again.
    """
    edges = reliable_checkpoint(gr.citation_edges(articles))
    g = _with_paper_edges(_stored_graph(gr.build_graph(articles, edges), edges_stored=True))
    return write_literature_report(literature_answers(articles, g), out)


def sampled_literature_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten literature answers over the sampled subgraph, written as Parquet and a rounded CSV."""
    articles = _articles(spark, folder)
    out = fresh_dir(spark, "sampled-literature-report")
    g = export_subgraph(*lnk.citation_subgraph(articles, SAMPLE_SIZE, SAMPLE_SEED), f"{out}/subgraph")
    return write_literature_report(literature_answers(articles, _with_paper_edges(g)), f"{out}/report")


# ---- Exports and store round trips ----

def export_attributes(articles: DataFrame, out: str, by: str = "language") -> DataFrame:
    """Latest version per pmid with a unique ``row_id``, written as JSON partitioned by ``by``.

    An unknown column is an error before anything is written. The rows are
    checkpointed before writing, so the written and returned ``row_id`` agree.
    """
    if by not in articles.columns:
        raise ValueError(f"unknown partition column {by!r}")
    return write_partitioned(art.latest_articles(art.distinct_records(articles)), by, out)


def attribute_partition_export(spark: SparkSession, folder: str) -> DataFrame:
    """Latest article attributes written as JSON folders by language, each row with a unique id."""
    rows = export_attributes(_articles(spark, folder), fresh_dir(spark, "attributes"), "language")
    return rows.select("pmid", "language", "row_id")


def article_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the article table as Parquet and JSON (replacing any earlier copy), count copies per row.

    The counts come from the JSON copy read back, the format that could lose
    the most (nulls, empty strings, empty and nested lists).
    """
    articles = _articles(spark, folder)
    out = fresh_dir(spark, "article-table")
    for fmt in article_files.FORMATS:
        article_files.write_articles(articles, f"{out}/{fmt}", fmt, mode="overwrite")
    back = article_files.read_articles(spark, f"{out}/json", "json")
    cols = back.columns
    return back.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(
        "pmid", "source_file", "file_row", "copies"
    )
