"""The citation graph as two DataFrames, and the measures read off it.

Edges are the distinct ``(src, dst)`` pairs from every stored version of every
``pmid``-type article. Vertices are all edge ends plus the articles without id
references. A vertex's attributes come from the latest stored version of its
pmid (greatest ``(source_file, file_row)``); cited papers without a row keep
null attributes.

The vertex table's membership and degrees come from one hash aggregation over
the union of article ids and both edge ends, combined on the map side before
the shuffle, so a heavily cited paper costs one partial row per map task, not
one row per citation. Attributes (``max_by`` on the version key) are taken
over the article rows alone and joined on the vertex. Every measure here is at most one hop, so plain equi-joins
between ``edges`` and ``vertices`` express all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions.ranking import top_k
from papertrail.operators.articles import latest_articles
from papertrail.runtime import reliable_checkpoint

ATTRIBUTES = ("author", "co_authors", "key_words", "language", "publish_date", "title")
VERTEX_COLUMNS = ("vertex", "has_attributes", *ATTRIBUTES, "in_degree", "out_degree")


@dataclass(frozen=True)
class Graph:
    """A citation graph: ``vertices`` (VERTEX_COLUMNS) and ``edges`` (src, dst).

    ``paper_edges``, when set, is a stored table of the edges whose two ends
    are papers, with ``s_<attribute>`` and ``d_<attribute>`` columns for both
    ends; measures over citations read their columns from it instead of
    joining the edges to the vertices again.
    """

    vertices: DataFrame
    edges: DataFrame
    paper_edges: DataFrame | None = None

    def papers(self) -> DataFrame:
        """Vertices that have an article row."""
        return self.vertices.filter(F.col("has_attributes"))


def citation_edges(articles: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: each ``pmid``-type row's pmid and each of its ``ref_ids``.

    Every version of an article contributes; self-citations stay; repeated
    ids collapse; targets without an article row stay.
    """
    refs = F.filter(F.col("ref_ids"), lambda x: x.isNotNull())
    return (
        articles.filter(F.col("ref_type") == "pmid")
        .select(F.col("pmid").alias("src"), F.explode(refs).alias("dst"))
        .distinct()
    )


def assemble_graph(
    articles: DataFrame,
    edges: DataFrame,
    extra: DataFrame | None = None,
    article_is_vertex: Column | None = None,
) -> Graph:
    """Vertices with latest attributes and degrees, for the given edges.

    Vertices are the ends of ``edges``, the ids of ``extra`` (one ``vertex``
    column) and the pmids of article rows where ``article_is_vertex`` holds.
    Other article rows add attributes but no vertices.

    Membership, ``has_attributes`` and both degrees come from one hash
    aggregation over narrow rows (article ids and both edge ends), combined
    on the map side. Attributes come from the latest version of each pmid,
    an aggregation over the article rows alone, joined on the vertex; both
    sides are already partitioned by that key.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def part(vertex: Column, is_vertex: Column, has_row: Column, i: Column, o: Column) -> list[Column]:
        return [
            vertex.alias("vertex"),
            is_vertex.alias("is_vertex"),
            has_row.alias("has_row"),
            i.alias("in_e"),
            o.alias("out_e"),
        ]

    own = F.lit(False) if article_is_vertex is None else F.coalesce(article_is_vertex, F.lit(False))
    parts = [
        articles.select(*part(F.col("pmid"), own, F.lit(True), zero, zero)),
        edges.select(*part(F.col("src"), F.lit(True), F.lit(False), zero, one)),
        edges.select(*part(F.col("dst"), F.lit(True), F.lit(False), one, zero)),
    ]
    if extra is not None:
        parts.append(extra.select(*part(F.col("vertex"), F.lit(True), F.lit(False), zero, zero)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("vertex").agg(
        F.bool_or("is_vertex").alias("is_vertex"),
        F.bool_or("has_row").alias("has_attributes"),
        F.sum("in_e").alias("in_degree"),
        F.sum("out_e").alias("out_degree"),
    ).filter(F.col("is_vertex"))
    attrs = latest_articles(articles, list(ATTRIBUTES)).withColumnRenamed("pmid", "vertex")
    vertices = counts.join(attrs, "vertex", "left").select(*VERTEX_COLUMNS)
    return Graph(vertices, edges)


def build_graph(articles: DataFrame, edges: DataFrame | None = None) -> Graph:
    """The full citation graph of a stored article table, over its own citations unless ``edges`` are given."""
    no_refs = F.coalesce(F.array_size("ref_ids"), F.lit(0)) == 0
    return assemble_graph(articles, citation_edges(articles) if edges is None else edges, article_is_vertex=no_refs)


def graph_vertices(g: Graph) -> DataFrame:
    """``(vertex, known)``: every vertex and whether it has an article row."""
    return g.vertices.select("vertex", F.col("has_attributes").alias("known"))


def vertex_attributes(g: Graph) -> DataFrame:
    """Every vertex with its latest attributes (null without an article row)."""
    return g.vertices.select("vertex", "author", "co_authors", "key_words", "language", "publish_date", "title")


def degrees(g: Graph, hub_above: int = 20) -> DataFrame:
    """In- and out-degree per vertex, with ``is_citing`` and ``is_hub`` flags."""
    return g.vertices.select(
        "vertex",
        "in_degree",
        "out_degree",
        (F.col("out_degree") > 0).alias("is_citing"),
        (F.col("out_degree") > hub_above).alias("is_hub"),
    )


def citation_ranking(g: Graph) -> DataFrame:
    """Every vertex with its ``rank`` by citing papers, ties by vertex text.

    The sorted rows are stored, and each sorted part's rows are numbered from
    where the parts before it end, so no task holds the whole ranking.
    """
    columns = ["vertex", "in_degree", "author", "title"]
    ordered = g.vertices.select(*columns).orderBy(F.desc("in_degree"), "vertex")
    placed = reliable_checkpoint(ordered.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("part", part).join(starts, "part").select("vertex", rank.alias("rank"), *columns[1:])


def most_cited_papers(g: Graph, k: int = 1) -> DataFrame:
    """The ``k`` vertices with most citing papers, ties by vertex text."""
    ranked = top_k(
        g.vertices.select("vertex", "in_degree", "author", "title"),
        k,
        [F.col("in_degree").desc(), F.col("vertex").asc()],
    )
    return ranked.select(F.col("rank").cast("int"), "vertex", "in_degree", "author", "title")


def with_tiers(g: Graph, q: float = 0.995, threshold: float | None = None) -> DataFrame:
    """The vertex table with ``threshold`` and ``tier`` columns.

    ``tier`` is ``high`` if in-degree reaches the threshold, else ``low``. The
    threshold is the exact ``q``-quantile of in-degree over all vertices,
    interpolated at position ``q * (count - 1)``. Spark's ``percentile`` keeps
    a count per distinct value, so its state stays as small as the number of
    distinct degrees. Its one-row result is broadcast to every vertex, so
    attaching it moves no vertex rows.
    """
    if threshold is None:
        t = g.vertices.agg(F.percentile(F.col("in_degree").cast("double"), q).alias("threshold"))
    else:
        t = g.vertices.sparkSession.range(1).select(F.lit(float(threshold)).alias("threshold"))
    return g.vertices.crossJoin(F.broadcast(t.select(F.col("threshold").cast("double")))).withColumn(
        "tier", F.when(F.col("in_degree") >= F.col("threshold"), "high").otherwise("low")
    )


def citation_tiers(g: Graph, q: float = 0.995, threshold: float | None = None) -> DataFrame:
    """``(vertex, in_degree, threshold, tier)`` for every vertex (see ``with_tiers``)."""
    return with_tiers(g, q, threshold).select("vertex", "in_degree", "threshold", "tier")


def citation_spans(g: Graph) -> DataFrame:
    """``(vertex, span, citing)``: latest minus earliest year of its dated citing papers."""
    dated = g.papers().filter(F.col("publish_date").isNotNull()).select(
        F.col("vertex").alias("src"), F.year("publish_date").alias("year")
    )
    return (
        g.edges.join(dated, "src")
        .groupBy(F.col("dst").alias("vertex"))
        .agg((F.max("year") - F.min("year")).alias("span"), F.count(F.lit(1)).alias("citing"))
    )


def tiered_spans(g: Graph, q: float = 0.995) -> DataFrame:
    """Spans with the cited vertex's tier."""
    return citation_spans(g).join(citation_tiers(g, q).select("vertex", "tier"), "vertex")


def citation_time_span(g: Graph, q: float = 0.995) -> DataFrame:
    """Per tier: papers with a span and their mean span."""
    return tiered_spans(g, q).groupBy("tier").agg(
        F.count(F.lit(1)).alias("papers"), F.avg("span").alias("mean_span")
    )


def citing_years(g: Graph, target: DataFrame | None = None) -> DataFrame:
    """``(citing, year)`` for each paper citing the targets, by default the most cited one.

    ``target`` holds the cited papers in a ``vertex`` column. The default
    target is one row and is broadcast; a given frame is joined as it is.
    """
    if target is None:
        wanted = F.broadcast(most_cited_papers(g, 1).select(F.col("vertex").alias("dst")))
    else:
        wanted = target.select(F.col("vertex").alias("dst")).distinct()
    cites = g.edges.join(wanted, "dst").select(F.col("src").alias("citing"))
    years = g.vertices.select(F.col("vertex").alias("citing"), F.year("publish_date").alias("year"))
    return cites.distinct().join(years, "citing", "left").select("citing", F.col("year").cast("int"))


def citation_year_histogram(g: Graph, target: DataFrame | None = None) -> DataFrame:
    """Citing papers per known publication year."""
    return (
        citing_years(g, target)
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def time_span_density(g: Graph, points: int = 200, q: float = 0.995) -> DataFrame:
    """Gaussian kernel density of spans per tier on an even grid.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule). Spans are whole years, so
    they are first counted per ``(tier, span)``; the grid joins those few
    counts, never the raw spans.
    """
    spans = tiered_spans(g, q)
    stats = spans.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("span").alias("s"),
        F.min("span").alias("lo"),
        F.max("span").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    grid = stats.select(
        "tier",
        "n",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "lo",
        "hi",
    ).withColumn(
        "x",
        F.col("lo").cast("double")
        + (F.col("hi") - F.col("lo")).cast("double") * F.col("point") / F.lit(float(points - 1)),
    )
    counts = spans.groupBy("tier", "span").agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("x") - F.col("span")) / F.col("h")
    kernel = F.col("c") * F.exp(-(z * z) / F.lit(2.0))
    norm = F.col("n") * F.col("h") * F.lit((2.0 * 3.141592653589793) ** 0.5)
    return (
        grid.join(counts, "tier")
        .groupBy("tier", "point", "x", "n", "h")
        .agg(F.sum(kernel).alias("k"))
        .select("tier", F.col("point").cast("int"), "x", (F.col("k") / norm).alias("density"))
    )


def citations_by_year(g: Graph) -> DataFrame:
    """Citation activity per publication year of the citing papers.

    Per year of a citing paper's latest version: ``papers`` citing in that
    year, their ``citations`` (distinct edges), ``cited`` distinct papers,
    and ``mean_references`` per citing paper. Papers without a date are left
    out. The per-year distinct count is the only shuffle beyond the join of
    edges to their dated sources.
    """
    dated = g.papers().filter(F.col("publish_date").isNotNull() & (F.col("out_degree") > 0)).select(
        F.col("vertex").alias("src"), F.year("publish_date").alias("year"), "out_degree"
    )
    per_year = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("papers"), F.sum("out_degree").alias("citations")
    )
    cited = g.edges.join(dated.select("src", "year"), "src").groupBy("year").agg(
        F.count_distinct("dst").alias("cited")
    )
    return per_year.join(cited, "year").select(
        F.col("year").cast("int"),
        "papers",
        "citations",
        "cited",
        (F.col("citations") / F.col("papers")).alias("mean_references"),
    )


def graph_summary(g: Graph) -> DataFrame:
    """One row: vertices, vertices with attributes, sorted distinct languages."""
    return g.vertices.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("has_attributes")).alias("with_attributes"),
        F.array_sort(F.collect_set(F.when(F.col("has_attributes"), F.col("language")))).alias(
            "languages"
        ),
    )


def primary_keyword(g: Graph) -> DataFrame:
    """``(vertex, keyword)``: the first keyword of each vertex, or ``None``."""
    return g.vertices.select(
        "vertex", F.coalesce(F.get(F.col("key_words"), 0), F.lit("None")).alias("keyword")
    )


# ---- Reference SQL (DuckDB) over the raw article_rows table ----

FULL_EDGES_SQL = """
  SELECT DISTINCT src, dst FROM (
    SELECT pmid AS src, unnest(ref_ids) AS dst FROM article_rows WHERE ref_type = 'pmid') e
  WHERE dst IS NOT NULL"""
FULL_VERTICES_SQL = """
  SELECT src AS vertex FROM edges UNION SELECT dst FROM edges
  UNION SELECT pmid FROM article_rows WHERE len(ref_ids) = 0"""


def graph_ctes(edges_sql: str = FULL_EDGES_SQL, vertices_sql: str = FULL_VERTICES_SQL, prefix: str = "") -> str:
    """DuckDB ``WITH`` clause defining the graph (``edges``, ``V``) and its per-vertex measures.

    ``prefix`` holds extra common table expressions placed first.
    """
    return f"""
WITH {prefix}latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, file_row DESC) AS rn
    FROM article_rows) t WHERE rn = 1),
edges AS ({edges_sql}),
vids AS ({vertices_sql}),
indeg AS (SELECT dst AS vertex, count(*) AS n FROM edges GROUP BY dst),
outdeg AS (SELECT src AS vertex, count(*) AS n FROM edges GROUP BY src),
V AS (
  SELECT v.vertex, l.pmid IS NOT NULL AS has_attributes, l.author, l.co_authors, l.key_words,
         l.language, l.publish_date, l.title,
         coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
  FROM vids v LEFT JOIN latest l ON l.pmid = v.vertex
  LEFT JOIN indeg i ON i.vertex = v.vertex LEFT JOIN outdeg o ON o.vertex = v.vertex),
tiers AS (
  SELECT vertex, in_degree, t.threshold,
         CASE WHEN in_degree >= t.threshold THEN 'high' ELSE 'low' END AS tier
  FROM V, (SELECT quantile_cont(in_degree, 0.995) AS threshold FROM V) t),
spans AS (
  SELECT e.dst AS vertex, max(year(s.publish_date)) - min(year(s.publish_date)) AS span
  FROM edges e JOIN V s ON s.vertex = e.src AND s.has_attributes AND s.publish_date IS NOT NULL
  GROUP BY e.dst),
top1 AS (SELECT vertex FROM V ORDER BY in_degree DESC, vertex LIMIT 1),
cy AS (
  SELECT DISTINCT e.src AS citing, CAST(year(s.publish_date) AS INTEGER) AS year
  FROM edges e JOIN top1 t ON e.dst = t.vertex LEFT JOIN V s ON s.vertex = e.src)
"""


GRAPH_CTES = graph_ctes()

CITATION_EDGES_SQL = GRAPH_CTES + "SELECT src, dst FROM edges"
GRAPH_VERTICES_SQL = GRAPH_CTES + "SELECT vertex, has_attributes AS known FROM V"
GRAPH_VERTEX_ATTRIBUTES_SQL = (
    GRAPH_CTES + "SELECT vertex, author, co_authors, key_words, language, publish_date, title FROM V"
)
VERTEX_DEGREES_SQL = GRAPH_CTES + """
SELECT vertex, in_degree, out_degree, out_degree > 0 AS is_citing, out_degree > 20 AS is_hub FROM V"""
MOST_CITED_PAPERS_SQL = GRAPH_CTES + """
SELECT CAST(1 AS INTEGER) AS rank, vertex, in_degree, author, title FROM V
ORDER BY in_degree DESC, vertex LIMIT 1"""
CITATION_TIERS_SQL = GRAPH_CTES + "SELECT vertex, in_degree, threshold, tier FROM tiers"
CITATION_TIME_SPAN_SQL = GRAPH_CTES + """
SELECT t.tier, count(*) AS papers, avg(s.span) AS mean_span
FROM spans s JOIN tiers t USING (vertex) GROUP BY t.tier"""
CITING_YEARS_SQL = GRAPH_CTES + "SELECT citing, year FROM cy"
CITATION_YEAR_HISTOGRAM_SQL = GRAPH_CTES + """
SELECT year, count(*) AS papers FROM cy WHERE year IS NOT NULL GROUP BY year"""
TIME_SPAN_DENSITY_SQL = GRAPH_CTES + """,
ts AS (SELECT s.span, t.tier FROM spans s JOIN tiers t USING (vertex)),
st AS (SELECT tier, count(*) AS n, stddev_samp(span) AS s, min(span) AS lo, max(span) AS hi
       FROM ts GROUP BY tier HAVING count(*) >= 2 AND stddev_samp(span) > 0),
grid AS (SELECT tier, n, s * pow(n, -0.2) AS h, p AS point,
                lo + (hi - lo) * p / 199.0 AS x
         FROM st, range(200) r(p))
SELECT g.tier, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-((g.x - ts.span) / g.h) * ((g.x - ts.span) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi()))
         AS density
FROM grid g JOIN ts USING (tier) GROUP BY g.tier, g.point, g.x, g.n, g.h"""
GRAPH_SUMMARY_SQL = GRAPH_CTES + """
SELECT count(*) AS vertices, count(*) FILTER (WHERE has_attributes) AS with_attributes,
       list_sort(list_distinct(list(language) FILTER (WHERE has_attributes))) AS languages FROM V"""
PRIMARY_KEYWORD_GROUPS_SQL = GRAPH_CTES + """
SELECT vertex, coalesce(key_words[1], 'None') AS keyword FROM V"""
CITATION_GRAPH_BUILD_SQL = GRAPH_CTES + """
SELECT vertex, has_attributes, author, title, language, publish_date, in_degree, out_degree FROM V"""
GRAPH_STORE_RELOAD_SQL = GRAPH_CTES + "SELECT vertex, author, title, out_degree AS out_edges FROM V"
CITATION_GRAPH_BY_YEAR_SQL = GRAPH_CTES + """,
dated AS (
  SELECT vertex AS src, year(publish_date) AS year, out_degree FROM V
  WHERE has_attributes AND publish_date IS NOT NULL AND out_degree > 0)
SELECT CAST(d.year AS INTEGER) AS year, count(*) AS papers, CAST(sum(d.out_degree) AS BIGINT) AS citations,
       (SELECT count(DISTINCT e.dst) FROM edges e JOIN dated x ON x.src = e.src WHERE x.year = d.year) AS cited,
       sum(d.out_degree) / count(*) AS mean_references
FROM dated d GROUP BY d.year"""

CITATION_RANKING_SQL = """
WITH e AS (
  SELECT DISTINCT pmid AS src, dst FROM (
    SELECT pmid, unnest(ref_ids) AS dst FROM article_rows WHERE ref_type = 'pmid') x WHERE dst IS NOT NULL),
v AS (
  SELECT src AS vertex FROM e UNION SELECT dst FROM e
  UNION SELECT pmid FROM article_rows WHERE coalesce(len(ref_ids), 0) = 0),
d AS (SELECT dst AS vertex, count(*) AS n FROM e GROUP BY dst),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, file_row DESC) AS rn
    FROM article_rows) t WHERE rn = 1)
SELECT vertex, row_number() OVER (ORDER BY coalesce(n, 0) DESC, vertex) AS rank,
       coalesce(n, 0) AS in_degree, author, title
FROM v LEFT JOIN d USING (vertex) LEFT JOIN latest ON latest.pmid = vertex
"""
