"""Resolving free-text references, sampling seed articles, and the seeds' citation subgraph.

Reference resolution is an equi-join: each ``(first author, normalised
title)`` of a free-text reference is looked up in a key table built from all
stored rows, reduced first to one row per key (the earliest stored row,
``min_by`` on the position), so the join never multiplies rows and needs no
per-reference scan of the corpus.

Sampling orders candidates by the MD5 of ``"<seed>:<pmid>"``: reproducible
for a seed, without replacement, and the same in any engine. Only the ``n``
smallest hashes are kept, as a per-partition top-n; the seed list is at most
``n`` rows, which bounds every broadcast of it below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import normalise_title, strip_white_space
from papertrail.operators.articles import distinct_records
from papertrail.operators.graph import Graph, assemble_graph, citation_edges
from papertrail.runtime import reliable_checkpoint


def _first_author(ref_authors: str, i: F.Column) -> F.Column:
    return F.get(F.get(F.col(ref_authors), i), 0)


def reference_positions(articles: DataFrame) -> DataFrame:
    """One row per free-text reference of each ``author``-type stored row (copies once).

    Columns: ``source_file, file_row, pmid, ref_pos`` (1-based), ``ref_author``
    (first author of the reference, or null) and ``ref_title``.
    """
    rows = distinct_records(articles).filter(F.col("ref_type") == "author")
    exploded = rows.select(
        "source_file",
        "file_row",
        "pmid",
        "ref_authors",
        F.posexplode("ref_titles").alias("i", "ref_title"),
    )
    return exploded.select(
        "source_file",
        "file_row",
        "pmid",
        (F.col("i") + 1).cast("int").alias("ref_pos"),
        _first_author("ref_authors", F.col("i")).alias("ref_author"),
        "ref_title",
    )


def match_keys(articles: DataFrame) -> DataFrame:
    """``(author, norm_title) -> pmid`` of the earliest stored row with a non-empty author."""
    rows = articles.filter(F.col("author").isNotNull() & (F.col("author") != ""))
    return rows.groupBy("author", normalise_title(F.col("title")).alias("norm_title")).agg(
        F.min_by("pmid", F.struct("source_file", "file_row")).alias("match")
    )


def resolve_references(articles: DataFrame) -> DataFrame:
    """Per free-text reference: the pmid of the matching stored article, or ``""``.

    References without an author or a title match nothing. There may be very
    many of them, so they are left out of the join, where they would all meet
    in one task, and added afterwards.
    """
    position = ("source_file", "file_row", "pmid", "ref_pos")
    refs = reference_positions(articles).withColumn("norm_title", normalise_title(F.col("ref_title")))
    usable = F.coalesce((F.col("ref_author") != "") & F.col("norm_title").isNotNull(), F.lit(False))
    keys = match_keys(articles).withColumnRenamed("author", "ref_author")
    matched = refs.filter(usable).join(keys, ["ref_author", "norm_title"], "left")
    found = matched.select(*position, F.coalesce(F.col("match"), F.lit("")).alias("resolved_pmid"))
    return found.union(refs.filter(~usable).select(*position, F.lit("").alias("resolved_pmid")))


def with_resolved_ids(articles: DataFrame, resolved: DataFrame) -> DataFrame:
    """Stored rows (copies once) with ``resolved_ids``: per author-type row, resolved pmids in reference order.

    The list is gathered per stored row, so a group is one article's references.
    """
    lists = resolved.groupBy("source_file", "file_row").agg(
        F.array_sort(F.collect_list(F.struct("ref_pos", "resolved_pmid"))).alias("pairs")
    )
    return (
        distinct_records(articles)
        .join(lists, ["source_file", "file_row"], "left")
        .withColumn(
            "resolved_ids",
            F.coalesce(
                F.transform("pairs", lambda p: p.getField("resolved_pmid")),
                F.array().cast("array<string>"),
            ),
        )
        .drop("pairs")
    )


def sample_seeds(articles: DataFrame, n: int = 2000, seed: int = 0) -> DataFrame:
    """``n`` distinct ``pmid``-type articles with the smallest ``md5("<seed>:<pmid>")``, ties by pmid."""
    cands = articles.filter(F.col("ref_type") == "pmid").select("pmid").distinct()
    hashed = cands.select("pmid", F.md5(F.concat(F.lit(f"{seed}:"), F.col("pmid"))).alias("hash"))
    return hashed.orderBy("hash", "pmid").limit(n)


def citation_subgraph(articles: DataFrame, n: int = 2000, seed: int = 0) -> tuple[Graph, DataFrame]:
    """The subgraph of ``n`` sampled seeds, and the seeds (``pmid, hash``)."""
    seeds = reliable_checkpoint(sample_seeds(articles, n, seed))
    return seed_subgraph(articles, seeds), seeds


def seed_subgraph(articles: DataFrame, seeds: DataFrame) -> Graph:
    """The seeds (distinct, in a ``pmid`` column), their references and the attributes of both.

    Edges are the distinct ``(seed, dst)`` over ``ref_ids`` of every ``pmid``-type
    version of a seed; edges between non-seeds are not kept. Only articles of
    the subgraph are aggregated for their latest attributes.
    """
    edges = reliable_checkpoint(citation_edges(articles.join(seeds.select("pmid"), "pmid", "left_semi")))
    ids = seeds.select("pmid").union(edges.select("dst")).distinct()
    wanted = articles.join(ids, "pmid", "left_semi")
    return assemble_graph(wanted, edges, seeds.select(F.col("pmid").alias("vertex")))


def requested_seeds(requests: DataFrame) -> DataFrame:
    """The distinct non-empty ids that users asked for, outer white space removed."""
    return requests.select(strip_white_space(F.col("seed_pmid")).alias("pmid")).filter(F.col("pmid") != "").distinct()


def resolved_edges(articles: DataFrame, resolved: DataFrame) -> DataFrame:
    """Citations by id together with those that only a free-text reference tells of.

    ``resolved`` comes from ``resolve_references``. Returns ``src, dst, by_id, by_text``.
    """
    by_text = resolved.filter(F.col("resolved_pmid") != "").select(
        F.col("pmid").alias("src"), F.col("resolved_pmid").alias("dst"), F.lit(False).alias("by_id")
    )
    both = citation_edges(articles).withColumn("by_id", F.lit(True)).unionByName(by_text)
    return both.groupBy("src", "dst").agg(F.bool_or("by_id").alias("by_id"), F.bool_or(~F.col("by_id")).alias("by_text"))


def subgraph_vertices(g: Graph, seeds: DataFrame) -> DataFrame:
    """Subgraph vertices with ``is_seed``, both degrees and latest attributes."""
    flags = seeds.select(F.col("pmid").alias("vertex"), F.lit(True).alias("is_seed"))
    return g.vertices.join(flags, "vertex", "left").select(
        "vertex",
        F.coalesce(F.col("is_seed"), F.lit(False)).alias("is_seed"),
        "out_degree",
        "in_degree",
        "author",
        "title",
        "publish_date",
    )


# ---- Reference SQL (DuckDB) over the raw article_rows table ----

_NORM = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace({x}, '.', ''),"
    " '^,+', ''), '^\\s+', ''), ',+$', ''), '\\s+$', '')"
)

RESOLVE_TEXT_REFERENCES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM article_rows),
refs AS (
  SELECT source_file, file_row, pmid, i AS ref_pos, ref_titles[i] AS t, ref_authors[i][1] AS a
  FROM (SELECT *, unnest(generate_series(1, len(ref_titles))) AS i FROM d
        WHERE ref_type = 'author' AND len(ref_titles) > 0) x),
cands AS (
  SELECT pmid AS match, author, {_NORM.format(x="title")} AS nt, source_file AS cf, file_row AS cr
  FROM d WHERE author <> ''),
m AS (
  SELECT r.source_file, r.file_row, r.pmid, r.ref_pos, c.match,
         row_number() OVER (PARTITION BY r.source_file, r.file_row, r.ref_pos ORDER BY c.cf, c.cr) AS rn
  FROM refs r LEFT JOIN cands c ON c.author = r.a AND c.nt = {_NORM.format(x="r.t")})
SELECT source_file, file_row, pmid, CAST(ref_pos AS INTEGER) AS ref_pos, coalesce(match, '') AS resolved_pmid
FROM m WHERE rn = 1
"""

SEEDS_SQL = """seeds AS (
  SELECT pmid, md5('0:' || pmid) AS hash FROM (
    SELECT DISTINCT pmid FROM article_rows WHERE ref_type = 'pmid') c
  ORDER BY hash, pmid LIMIT 2000),
"""
SUBGRAPH_EDGES_SQL = """
  SELECT DISTINCT src, dst FROM (
    SELECT pmid AS src, unnest(ref_ids) AS dst FROM article_rows
    WHERE ref_type = 'pmid' AND pmid IN (SELECT pmid FROM seeds)) e
  WHERE dst IS NOT NULL"""
SUBGRAPH_VERTICES_SQL = "SELECT pmid AS vertex FROM seeds UNION SELECT dst FROM edges"

SAMPLE_SEED_ARTICLES_SQL = "WITH " + SEEDS_SQL.rstrip().rstrip(",") + "\nSELECT pmid, hash FROM seeds"
