"""Author and neighbour measures over a citation graph.

"Papers" are graph vertices that have an article row; a paper's first author
is its ``author`` value (the empty name is a group of its own where a measure
keeps it). Measures over citations use paper-to-paper edges: edges whose two
ends are papers, with the attributes of both ends attached by two equi-joins.

Nothing here collects an author's papers into one task to loop over them:

* collaborator circles are ``(author, member)`` rows, and an edge is flagged
  if one of the cited paper's names stands among the rows of the citing author;
* repeat collaboration marks an author's papers in one bitmap a co-author and
  counts the marks that each paper's co-authors have together, so no pair of
  papers is ever listed;
* h-indices come from per-author histograms of in-degree, whose size is
  bounded by the number of distinct degrees, not by the number of papers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions.ranking import top_k
from papertrail.functions.skew import DEFAULT_TARGET_ROWS, hot_key_splits, task_count
from papertrail.operators.graph import GRAPH_CTES, Graph, citation_tiers, with_tiers
from papertrail.runtime import reliable_checkpoint


def _clean(arr: Column) -> Column:
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda x: x.isNotNull())


#: What the measures over citations read of the citing paper, and besides of the cited one.
PAPER_EDGE_COLUMNS = ("author", "key_words", "language")
CITED_PAPER_COLUMNS = ("co_authors",)


def paper_edges(g: Graph, cols: Sequence[str], cited: Sequence[str] = ()) -> DataFrame:
    """Edges whose two ends are papers, with ``s_<c>`` and ``d_<c>`` for each column, and ``d_<c>`` for each of ``cited``.

    Read from ``g.paper_edges`` when it holds the columns; otherwise the edges
    are joined to the papers at both ends. The citing paper's columns move
    with every citation, so a column needed only of the cited one goes in ``cited``.
    """
    both = [f"s_{c}" for c in cols] + [f"d_{c}" for c in (*cols, *cited)]
    if g.paper_edges is not None and set(both) <= set(g.paper_edges.columns):
        return g.paper_edges.select("src", "dst", *both)
    papers = g.papers()
    src = papers.select(F.col("vertex").alias("src"), *[F.col(c).alias(f"s_{c}") for c in cols])
    dst = papers.select(F.col("vertex").alias("dst"), *[F.col(c).alias(f"d_{c}") for c in (*cols, *cited)])
    return g.edges.join(src, "src").join(dst, "dst").select("src", "dst", *both)


# ---- Collaborator circles ----

def circle_members(g: Graph) -> DataFrame:
    """Distinct ``(author, member)``: each first author and every co-author of their papers."""
    papers = g.papers()
    own = papers.select("author", F.col("author").alias("member"))
    co = papers.select("author", F.explode(_clean(F.col("co_authors"))).alias("member"))
    return own.unionByName(co).distinct()


def collaborator_circles(g: Graph) -> DataFrame:
    """Per first author: sorted distinct members and their number."""
    return circle_members(g).groupBy("author").agg(
        F.array_sort(F.collect_list("member")).alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


#: Citations whose names one task lists and looks up in memory.
CITATIONS_A_TASK = 100_000


def _collaborator_flags(
    g: Graph,
    target_rows: int = DEFAULT_TARGET_ROWS,
    citations_a_task: int = CITATIONS_A_TASK,
    ids: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """``(*ids, s_author, flagged)`` for every citation between two papers.

    A citation moves once, to the task that holds the citing author's circle,
    and its names are listed and looked up only there. The citations of an
    author with more than ``target_rows`` papers are dealt out to several
    tasks, each with a copy of the circle. The number of tasks follows the
    citations, so the listed names are sorted in memory. Without ``ids``, a
    citation is numbered where it arrives, and its papers' ids do not move.
    """
    tasks = task_count(g.edges.sparkSession, g.edges.count(), citations_a_task)
    pe = paper_edges(g, ["author"], ["co_authors"])
    names = F.array_distinct(
        F.filter(
            F.concat(F.array(F.col("d_author")), _clean(F.col("d_co_authors"))),
            lambda x: x.isNotNull() & (x != F.lit("")),
        )
    )
    splits = F.broadcast(hot_key_splits(g.papers().select("author"), ["author"], target_rows).withColumnRenamed("author", "s_author"))
    last = F.coalesce("__splits", F.lit(1)) - 1
    cited = pe.withColumn("names", names).join(splits, "s_author", "left")
    part = F.pmod(F.xxhash64("src", "dst"), last + 1).cast("int")
    circles = circle_members(g).withColumnRenamed("author", "s_author").join(splits, "s_author", "left")
    copies = circles.select("s_author", F.explode(F.sequence(F.lit(0), last)).alias("part"), F.array("member").alias("names"))
    met = (
        cited.select(*ids, "s_author", part.alias("part"), "names", F.lit(False).alias("in_circle"))
        .unionByName(copies.withColumn("in_circle", F.lit(True)), allowMissingColumns=True)
        .repartition(tasks, "s_author", "part")
    )
    citation = list(ids) or ["citation"]
    if not ids:
        met = met.withColumn("citation", F.monotonically_increasing_id())
    met = met.select(*citation, "s_author", "part", "in_circle", F.explode_outer("names").alias("name"))
    # The circle's own row comes first among those with its name.
    by_name = Window.partitionBy("s_author", "part", "name").orderBy(F.desc("in_circle"))
    hit = F.first("in_circle").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) & F.col("name").isNotNull()
    return (
        met.withColumn("hit", hit & F.col("s_author").isNotNull())
        .filter("not in_circle")
        .groupBy("s_author", "part", *citation)
        .agg(F.bool_or("hit").alias("flagged"))
        .select(*ids, "s_author", "flagged")
    )


def collaborator_edge_flags(g: Graph) -> DataFrame:
    """``(src, dst, flagged)``: the cited paper has an author in the citing author's circle."""
    return _collaborator_flags(g).select("src", "dst", "flagged")


def collaborator_citation_rate(g: Graph) -> DataFrame:
    """Per citing first author: edges, flagged edges and their percentage."""
    return (
        _collaborator_flags(g, ids=())
        .groupBy(F.col("s_author").alias("author"))
        .agg(F.count(F.lit(1)).alias("edges"), F.count_if("flagged").alias("flagged"))
        .withColumn("pct", F.lit(100.0) * F.col("flagged") / F.col("edges"))
    )


def top_collaborator_author(rates: DataFrame) -> DataFrame:
    """The author with the highest non-zero rate, ties by name; no row if every rate is 0."""
    return top_k(rates.filter(F.col("pct") > 0), 1, [F.col("pct").desc(), F.col("author").asc()])


def collaborator_papers(flags: DataFrame) -> DataFrame:
    """Per paper at either end of a flagged-edge row (``src, dst, flagged``): edges, flagged edges, any flagged.

    A self-citation has one end and counts once.
    """
    ends = flags.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("vertex"), "flagged")
    return ends.groupBy("vertex").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if("flagged").alias("flagged_edges"),
        F.bool_or("flagged").alias("flagged"),
    )


def blank_author_effect(rates: dict[str, DataFrame]) -> DataFrame:
    """Per named table of author rates: authors and mean ``pct``, with and without the empty author name."""
    named = ~F.col("author").eqNullSafe("")
    rows = [
        rate.agg(
            F.lit(measure).alias("measure"),
            F.count(F.lit(1)).alias("authors"),
            F.avg("pct").alias("mean_pct"),
            F.count_if(named).alias("named_authors"),
            F.avg(F.when(named, F.col("pct"))).alias("named_mean_pct"),
        )
        for measure, rate in rates.items()
    ]
    return reduce(DataFrame.unionByName, rows)


# ---- Repeat collaboration ----

#: Papers of an author up to which one 64-bit word a co-author and 64 papers is the smaller bitmap.
FEW_PAPERS = 1 << 12
#: Papers dealt to one of Spark's bitmaps, which hold 32,768; dealing by hash fills some a little more.
PAPERS_A_BITMAP = 30_000
#: Bitmaps, of 4 KB each, that one task sorts in memory.
BITMAPS_A_TASK = 20_000


def _numbered_papers(g: Graph, few_papers: int) -> DataFrame:
    """``(author, at, large, cos)``: every paper with a number among its first author's papers.

    The papers of an author with very many are numbered in several parts, so
    no task has to sort them all.
    """
    cos = F.array_sort(F.array_distinct(_clean(F.col("co_authors"))))
    papers = reliable_checkpoint(g.papers().select("author", "vertex", cos.alias("cos")))
    parts = hot_key_splits(papers, ["author"], few_papers)
    bitmaps = F.ceil(F.col("__splits") * F.lit(few_papers) / F.lit(PAPERS_A_BITMAP))
    split = papers.join(parts, "author", "left").withColumn(
        "part", F.pmod(F.xxhash64("vertex"), F.coalesce(bitmaps, F.lit(1))).cast("long")
    )
    within = F.row_number().over(Window.partitionBy("author", "part").orderBy("vertex")) - 1
    at = F.shiftleft("part", 32) + within
    return split.select("author", at.alias("at"), F.col("__splits").isNotNull().alias("large"), "cos")


def _sharing_papers(
    papers: DataFrame, block: Column, build: Column, merge: Callable, size: Callable, tasks: int | None = None
) -> DataFrame:
    """``(author, sharing)``: papers that share a co-author, summed over the author's papers; pairs count twice.

    For each co-author a bitmap marks the author's papers with that name. The
    bitmaps of a paper's co-authors together mark the papers that it shares
    one with. Papers with the same co-authors are looked up once. Large
    bitmaps need a number of ``tasks``: they take little room when compressed,
    which is what Spark sizes tasks by.
    """

    def dealt(df: DataFrame, *keys: str) -> DataFrame:
        return df if tasks is None else df.repartition(tasks, *keys)

    named = papers.select("author", "at", F.explode("cos").alias("co"))
    held = dealt(named, "author", "co").groupBy("author", "co", block.alias("block")).agg(build.alias("bits"))
    teams = papers.filter(F.size("cos") > 0).groupBy("author", "cos").agg(
        F.min("at").alias("team"), F.count(F.lit(1)).alias("papers")
    )
    asked = teams.select("author", "team", "papers", F.explode("cos").alias("co"))
    found = dealt(asked, "author", "co").join(held, ["author", "co"])
    met = dealt(found, "author", "team").groupBy("author", "team", "papers", "block").agg(merge("bits").alias("bits"))
    # Every paper is marked itself, too; that is taken off once a team.
    marked = met.groupBy("author").agg(F.sum(F.col("papers") * size("bits")).alias("marked"))
    own = teams.groupBy("author").agg(F.sum("papers").alias("own"))
    return marked.join(own, "author").select("author", (F.col("marked") - F.col("own")).alias("sharing"))


def repeat_collaboration(g: Graph, few_papers: int = FEW_PAPERS) -> DataFrame:
    """Per first author with 2+ papers: pairs of papers sharing a co-author, as a share of all pairs.

    Pairs are counted in bitmaps and never listed, so the work grows with
    papers times co-authors. Authors with more than ``few_papers`` papers use
    Spark's bitmaps of 32,768 papers each, all others words of 64.
    """
    papers = reliable_checkpoint(_numbered_papers(g, few_papers))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(63).cast("int"))
    sharing = _sharing_papers(papers.filter("not large"), F.shiftright("at", 6), F.bit_or(bit), F.bit_or, F.bit_count)
    large = papers.filter("large")
    names, parts = F.sum(F.size("cos")), F.count_distinct(F.shiftright("at", 32))
    bitmaps = large.groupBy("author").agg((names * parts).alias("n")).agg(F.sum("n")).first()[0]
    if bitmaps:
        tasks = task_count(papers.sparkSession, bitmaps, BITMAPS_A_TASK)
        marks = F.bitmap_construct_agg(F.bitmap_bit_position("at"))
        found = _sharing_papers(large, F.bitmap_bucket_number("at"), marks, F.bitmap_or_agg, F.bitmap_count, tasks)
        sharing = sharing.unionByName(found)
    n = F.col("papers")
    counts = papers.groupBy("author").agg(F.count(F.lit(1)).alias("papers")).filter(n >= 2)
    pairs = F.coalesce(F.col("sharing") / 2, F.lit(0)).cast("long")
    return (
        counts.join(sharing, "author", "left")
        .select("author", "papers", pairs.alias("sharing_pairs"))
        .withColumn("pct", F.lit(100.0) * F.col("sharing_pairs") / (n * (n - 1) / F.lit(2.0)))
    )


# ---- Citations per author and h-indices ----

def _authored(g: Graph) -> DataFrame:
    return g.papers().filter(F.col("author") != "").select("author", "vertex", "in_degree")


def author_citations(g: Graph) -> DataFrame:
    """Per non-empty first author: papers and the sum of their in-degrees."""
    return _authored(g).groupBy("author").agg(
        F.count(F.lit(1)).alias("papers"), F.sum("in_degree").alias("citations")
    )


def most_cited_author(g: Graph) -> DataFrame:
    """The author with most citations, ties to the first name in text order."""
    return top_k(
        author_citations(g), 1, [F.col("citations").desc(), F.col("author").asc()]
    ).select("author", "citations")


def author_h_index(g: Graph) -> DataFrame:
    """Per author: ``h_reference`` (papers cited at least n times, n = paper count) and ``h_index``.

    Built on ``(author, in_degree, papers)`` histogram rows: the running count
    of papers from the top degree down gives, for each degree d, how many
    papers have at least d citations, and ``h_index = max(min(d, that count))``.
    """
    hist = _authored(g).groupBy("author", "in_degree").agg(F.count(F.lit(1)).alias("c"))
    whole = Window.partitionBy("author")
    down = (
        Window.partitionBy("author")
        .orderBy(F.col("in_degree").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    h = hist.withColumn("n", F.sum("c").over(whole)).withColumn("cum", F.sum("c").over(down))
    return h.groupBy("author").agg(
        F.max("n").alias("papers"),
        F.sum(F.when(F.col("in_degree") >= F.col("n"), F.col("c")).otherwise(0)).cast("long").alias(
            "h_reference"
        ),
        F.max(F.least(F.col("in_degree"), F.col("cum"))).cast("long").alias("h_index"),
    )


def top_h_index_authors(g: Graph, by: str = "h_reference") -> DataFrame:
    """Every author tied at the highest score of ``by``."""
    h = author_h_index(g)
    best = h.agg(F.max(by).alias("__best"))
    return h.crossJoin(F.broadcast(best)).filter(F.col(by) == F.col("__best")).select(
        "author", F.col(by).alias("score")
    )


def author_bibliometrics(g: Graph) -> DataFrame:
    """One profile row per non-empty first author."""
    base = author_citations(g)
    h = author_h_index(g).select("author", "h_reference", "h_index")
    circles = collaborator_circles(g).select("author", F.col("size").alias("circle_size"))
    repeat = repeat_collaboration(g).select("author", F.col("pct").alias("repeat_pct"))
    collab = collaborator_citation_rate(g).select("author", F.col("pct").alias("collaborator_pct"))
    return (
        base.join(h, "author", "left")
        .join(circles, "author", "left")
        .join(repeat, "author", "left")
        .join(collab, "author", "left")
        .select(
            "author",
            "papers",
            "citations",
            "h_reference",
            "h_index",
            "circle_size",
            "repeat_pct",
            "collaborator_pct",
        )
    )


# ---- Keywords and languages on citations ----

def _shared(a: str, b: str) -> Column:
    return F.coalesce(F.arrays_overlap(_clean(F.col(a)), _clean(F.col(b))), F.lit(False))


def keyword_edge_flags(g: Graph) -> DataFrame:
    """``(src, dst, shared)``: the two papers have a keyword in common."""
    pe = paper_edges(g, ["key_words"])
    return pe.select("src", "dst", _shared("s_key_words", "d_key_words").alias("shared"))


def keyword_overlap(g: Graph) -> DataFrame:
    """Per paper with keywords: keyword-bearing neighbours (in and out) and how many share one."""
    pe = paper_edges(g, ["key_words"]).filter(
        (F.size(_clean(F.col("s_key_words"))) > 0) & (F.size(_clean(F.col("d_key_words"))) > 0)
    )
    flagged = pe.select("src", "dst", _shared("s_key_words", "d_key_words").alias("shared"))
    ends = flagged.select(F.col("src").alias("vertex"), "shared").unionByName(
        flagged.select(F.col("dst").alias("vertex"), "shared")
    )
    return (
        ends.groupBy("vertex")
        .agg(F.count(F.lit(1)).alias("neighbours"), F.count_if("shared").alias("sharing"))
        .withColumn("ratio", F.col("sharing") / F.col("neighbours"))
    )


def keyword_overlap_top_cited(g: Graph, q: float = 0.995) -> DataFrame:
    """Mean keyword-overlap ratio over ``high``-tier papers; null if none has a ratio."""
    high = citation_tiers(g, q).filter(F.col("tier") == "high").select("vertex")
    return keyword_overlap(g).join(high, "vertex", "left_semi").agg(F.avg("ratio").alias("mean_ratio"))


def _cross(s: str, d: str) -> Column:
    return F.coalesce((F.col(s) != "") & (F.col(d) != "") & (F.col(s) != F.col(d)), F.lit(False))


def cross_language_edges(g: Graph) -> DataFrame:
    """``(src, dst, cross)``: both languages known and different."""
    pe = paper_edges(g, ["language"])
    return pe.select("src", "dst", _cross("s_language", "d_language").alias("cross"))


def same_language_rate(g: Graph) -> DataFrame:
    """Per citing paper: edges, same-language edges and their percentage."""
    pe = paper_edges(g, ["language"])
    return (
        pe.groupBy(F.col("src").alias("vertex"))
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.count_if(F.col("s_language").eqNullSafe(F.col("d_language"))).alias("same"),
        )
        .withColumn("pct", F.lit(100.0) * F.col("same") / F.col("edges"))
    )


def edge_flag_table(g: Graph, q: float = 0.995) -> DataFrame:
    """Every paper-to-paper citation with all its flags, tiers and first keywords."""
    tiered = Graph(with_tiers(g, q), g.edges)
    pe = paper_edges(tiered, ["key_words", "language", "tier"])
    collab = collaborator_edge_flags(g)

    def first_kw(c: str) -> Column:
        return F.coalesce(F.get(F.col(c), 0), F.lit("None"))

    # Reduced to flags and first keywords before the join, so no keyword list moves again.
    flags = pe.select(
        "src",
        "dst",
        _shared("s_key_words", "d_key_words").alias("shared_keyword"),
        _cross("s_language", "d_language").alias("cross_language"),
        F.col("s_tier").alias("src_tier"),
        F.col("d_tier").alias("dst_tier"),
        first_kw("s_key_words").alias("src_keyword"),
        first_kw("d_key_words").alias("dst_keyword"),
    )
    return flags.join(collab, ["src", "dst"], "left").select(
        "src",
        "dst",
        "shared_keyword",
        "cross_language",
        F.coalesce(F.col("flagged"), F.lit(False)).alias("collaborator"),
        "src_tier",
        "dst_tier",
        "src_keyword",
        "dst_keyword",
    )


# ---- Reference SQL (DuckDB) over the raw article_rows table ----

_BIBLIO_TAIL = """,
P AS (SELECT * FROM V WHERE has_attributes),
PE AS (
  SELECT e.src, e.dst, s.author AS s_author, s.co_authors AS s_co, s.key_words AS s_kw,
         s.language AS s_lang, d.author AS d_author, d.co_authors AS d_co, d.key_words AS d_kw,
         d.language AS d_lang
  FROM edges e JOIN P s ON s.vertex = e.src JOIN P d ON d.vertex = e.dst),
CM AS (
  SELECT DISTINCT author, member FROM (
    SELECT author, author AS member FROM P
    UNION ALL SELECT author, unnest(co_authors) AS member FROM P) m
  WHERE member IS NOT NULL),
names AS (
  SELECT src, dst, s_author,
         unnest(list_distinct(list_filter(list_prepend(d_author, d_co),
                lambda x: x IS NOT NULL AND x <> ''))) AS name
  FROM PE),
hits AS (
  SELECT DISTINCT n.src, n.dst FROM names n JOIN CM c ON c.author = n.s_author AND c.member = n.name),
CF AS (
  SELECT PE.src, PE.dst, PE.s_author, h.src IS NOT NULL AS flagged
  FROM PE LEFT JOIN hits h ON h.src = PE.src AND h.dst = PE.dst),
CR AS (
  SELECT s_author AS author, count(*) AS edges, count(*) FILTER (WHERE flagged) AS flagged,
         100.0 * count(*) FILTER (WHERE flagged) / count(*) AS pct
  FROM CF GROUP BY s_author),
RC AS (SELECT author, count(*) AS papers FROM P GROUP BY author HAVING count(*) >= 2),
RP AS (
  SELECT a.author, count(*) AS sharing FROM P a JOIN P b ON a.author = b.author AND a.vertex < b.vertex
  WHERE len(list_intersect(a.co_authors, b.co_authors)) > 0 GROUP BY a.author),
RR AS (
  SELECT RC.author, RC.papers, coalesce(RP.sharing, 0) AS sharing_pairs,
         100.0 * coalesce(RP.sharing, 0) / (RC.papers * (RC.papers - 1) / 2.0) AS pct
  FROM RC LEFT JOIN RP USING (author)),
AC AS (
  SELECT author, count(*) AS papers, CAST(sum(in_degree) AS BIGINT) AS citations FROM P
  WHERE author <> '' GROUP BY author),
AH0 AS (
  SELECT author, in_degree, count(*) OVER (PARTITION BY author) AS n,
         row_number() OVER (PARTITION BY author ORDER BY in_degree DESC) AS rn
  FROM P WHERE author <> ''),
AH AS (
  SELECT author, max(n) AS papers, count(*) FILTER (WHERE in_degree >= n) AS h_reference,
         count(*) FILTER (WHERE in_degree >= rn) AS h_index
  FROM AH0 GROUP BY author),
KE AS (
  SELECT src, dst, len(list_intersect(s_kw, d_kw)) > 0 AS shared FROM PE
  WHERE len(s_kw) > 0 AND len(d_kw) > 0),
KO AS (
  SELECT vertex, count(*) AS neighbours, count(*) FILTER (WHERE shared) AS sharing,
         count(*) FILTER (WHERE shared) / count(*) AS ratio
  FROM (SELECT src AS vertex, shared FROM KE UNION ALL SELECT dst, shared FROM KE) k GROUP BY vertex),
SL AS (
  SELECT src AS vertex, count(*) AS edges,
         count(*) FILTER (WHERE s_lang IS NOT DISTINCT FROM d_lang) AS same,
         100.0 * count(*) FILTER (WHERE s_lang IS NOT DISTINCT FROM d_lang) / count(*) AS pct
  FROM PE GROUP BY src)
"""



def biblio_ctes(graph: str = GRAPH_CTES) -> str:
    """The graph's ``WITH`` clause extended with papers, paper edges and per-author measures."""
    return graph + _BIBLIO_TAIL


BIBLIO_CTES = biblio_ctes()

COLLABORATOR_CIRCLES_SQL = BIBLIO_CTES + """
SELECT author, list_sort(list(member)) AS members, count(*) AS size FROM CM GROUP BY author"""
COLLABORATOR_EDGE_FLAGS_SQL = BIBLIO_CTES + "SELECT src, dst, flagged FROM CF"
COLLABORATOR_CITATION_RATE_SQL = BIBLIO_CTES + "SELECT author, edges, flagged, pct FROM CR"
REPEAT_COLLABORATION_SQL = BIBLIO_CTES + "SELECT author, papers, sharing_pairs, pct FROM RR"
AUTHOR_CITATIONS_SQL = BIBLIO_CTES + "SELECT author, papers, citations FROM AC"
MOST_CITED_AUTHOR_SQL = BIBLIO_CTES + """
SELECT author, citations FROM AC ORDER BY citations DESC, author LIMIT 1"""
AUTHOR_H_INDEX_SQL = BIBLIO_CTES + "SELECT author, papers, h_reference, h_index FROM AH"
TOP_H_INDEX_AUTHORS_SQL = BIBLIO_CTES + """
SELECT author, h_reference AS score FROM AH WHERE h_reference = (SELECT max(h_reference) FROM AH)"""
AUTHOR_BIBLIOMETRICS_SQL = BIBLIO_CTES + """,
CC AS (SELECT author, count(*) AS size FROM CM GROUP BY author)
SELECT AC.author, AC.papers, AC.citations, AH.h_reference, AH.h_index, CC.size AS circle_size,
       RR.pct AS repeat_pct, CR.pct AS collaborator_pct
FROM AC LEFT JOIN AH USING (author) LEFT JOIN CC USING (author) LEFT JOIN RR USING (author)
LEFT JOIN CR USING (author)"""
KEYWORD_EDGE_FLAGS_SQL = BIBLIO_CTES + """
SELECT src, dst, coalesce(len(list_intersect(s_kw, d_kw)) > 0, false) AS shared FROM PE"""
KEYWORD_OVERLAP_SQL = BIBLIO_CTES + "SELECT vertex, neighbours, sharing, ratio FROM KO"
KEYWORD_OVERLAP_TOP_CITED_SQL = BIBLIO_CTES + """
SELECT avg(ratio) AS mean_ratio FROM KO WHERE vertex IN (SELECT vertex FROM tiers WHERE tier = 'high')"""
CROSS_LANGUAGE_EDGES_SQL = BIBLIO_CTES + """
SELECT src, dst, coalesce(s_lang <> '' AND d_lang <> '' AND s_lang <> d_lang, false) AS "cross" FROM PE"""
SAME_LANGUAGE_RATE_SQL = BIBLIO_CTES + "SELECT vertex, edges, same, pct FROM SL"
EDGE_FLAG_TABLE_SQL = BIBLIO_CTES + """
SELECT PE.src, PE.dst, coalesce(len(list_intersect(s_kw, d_kw)) > 0, false) AS shared_keyword,
       coalesce(s_lang <> '' AND d_lang <> '' AND s_lang <> d_lang, false) AS cross_language,
       CF.flagged AS collaborator, ts.tier AS src_tier, td.tier AS dst_tier,
       coalesce(s_kw[1], 'None') AS src_keyword, coalesce(d_kw[1], 'None') AS dst_keyword
FROM PE JOIN CF ON CF.src = PE.src AND CF.dst = PE.dst
JOIN tiers ts ON ts.vertex = PE.src JOIN tiers td ON td.vertex = PE.dst"""
