"""Measures that reach past a paper's direct citations: standing, co-citation and author identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions.components import connected_components
from papertrail.functions.skew import DEFAULT_TARGET_ROWS, hot_key_splits, task_count
from papertrail.functions.text import without_nulls
from papertrail.operators.articles import latest_articles
from papertrail.operators.graph import Graph
from papertrail.runtime import Rounds, reliable_checkpoint


def citation_scores(g: Graph, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``(vertex, score)``: PageRank over the citation graph; the scores sum to 1.

    A paper that cites nothing spreads its score over all papers evenly. That
    share is the same for every paper, so it only scales the result: it is
    enough to give each paper one unit, pass units along citations, and divide
    by the total at the end. Each round passes on only what arrived in the
    round before.

    The rounds stop when no score can still change by more than ``tolerance``,
    relative to itself. Where every paper got at most ``r`` times what it got
    the round before, the same holds for all later rounds, so ``r / (1 - r)``
    times its last units bound all that a paper still gets. Should ``r`` not fall
    below 1, all papers together get at most ``damping / (1 - damping)`` times
    what arrived last, and no paper has less than one unit.
    """
    out = g.edges.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = reliable_checkpoint(g.edges.join(out, "src"))
    one, none, rounds = F.lit(1.0), F.lit(0.0), Rounds(g.edges.sparkSession)
    state = rounds.store(g.vertices.select("vertex", none.alias("before"), one.alias("arrived"), one.alias("units")))
    left, growth, newest = F.sum("arrived"), F.max(F.col("arrived") / F.col("before")), F.max(F.col("arrived") / F.col("units"))
    while True:
        passed = state.filter("arrived > 0").select(F.col("vertex").alias("src"), "arrived").join(links, "src")
        new = passed.select(F.col("dst").alias("vertex"), none.alias("before"), (F.col("arrived") * F.col("share")).alias("arrived"), none.alias("units"))
        old = state.select("vertex", F.col("arrived").alias("before"), none.alias("arrived"), "units")
        sums = new.unionByName(old).groupBy("vertex").agg(*[F.sum(c).alias(c) for c in ("before", "arrived", "units")])
        state = rounds.store(sums.withColumn("units", F.col("units") + F.col("arrived")))
        coming, r, share = state.filter("arrived > 0").agg(left, growth, newest).first()
        if coming is None or coming * damping / (1 - damping) < tolerance or r < 1 and share * r / (1 - r) < tolerance:
            break
    total = state.agg(F.sum("units")).first()[0]
    return state.select("vertex", (F.col("units") / F.lit(total)).alias("score"))


#: Pairs of references that one task counts in memory.
PAIRS_A_TASK = 1_000_000

#: How many times as many pairs one task sends: on its way, a pair takes a fraction of the memory of a counted one.
PAIRS_SENT = 4


def co_cited_papers(
    edges: DataFrame, k: int = 10, target_rows: int = DEFAULT_TARGET_ROWS, pairs_a_task: int = PAIRS_A_TASK
) -> DataFrame:
    """Per cited paper, the ``k`` papers most often cited together with it.

    Returns ``vertex, rank, partner, together``. Every cited paper gets the
    whole reference lists that it stands in, and pairs are made, counted and
    ranked only where they have arrived. A list is sent once for each of its
    references, so the number of tasks that send them follows the pairs, too.
    Lists of more than ``target_rows`` references are sent in chunks. A paper
    with more than ``target_rows`` citations is dealt out to several tasks by
    partner. Ties go to the smaller partner id.
    """
    pairs = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    tasks = task_count(edges.sparkSession, pairs or 0, pairs_a_task)
    senders = task_count(edges.sparkSession, pairs or 0, PAIRS_SENT * pairs_a_task)
    long = F.broadcast(hot_key_splits(edges, ["src"], target_rows).withColumnRenamed("__splits", "chunks"))
    popular = F.broadcast(hot_key_splits(edges, ["dst"], target_rows).withColumnRenamed("__splits", "parts"))
    chunks, parts = F.coalesce("chunks", F.lit(1)), F.coalesce("parts", F.lit(1))
    cited = edges.join(long, "src", "left")
    dealt = cited.select("src", F.pmod(F.xxhash64("dst"), chunks).cast("int").alias("chunk"), "dst")
    lists = dealt.repartition(senders, "src", "chunk").groupBy("src", "chunk").agg(F.collect_list("dst").alias("partners"))
    asked = cited.join(popular, "dst", "left").select(
        "src", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"), F.col("dst").alias("vertex"), "parts"
    )
    sent = asked.join(lists, ["src", "chunk"]).select(
        "vertex", "partners", "parts", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    )
    own = F.filter("partners", lambda x: F.pmod(F.xxhash64(x), F.col("parts")) == F.col("part"))
    counts = (
        sent.select("vertex", "part", F.when(F.col("parts").isNull(), F.col("partners")).otherwise(own).alias("partners"))
        .repartition(tasks, "vertex", "part")
        .select("vertex", "part", F.explode("partners").alias("partner"))
        .filter(F.col("vertex") != F.col("partner"))
        .groupBy("vertex", "part", "partner")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    order = [F.desc("together"), F.col("partner")]
    within = F.row_number().over(Window.partitionBy("vertex", "part").orderBy(*order))
    best = counts.withColumn("rank", within).filter(F.col("rank") <= k)
    rank = F.row_number().over(Window.partitionBy("vertex").orderBy(*order))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("vertex", "rank", "partner", "together")


def author_identities(articles: DataFrame) -> DataFrame:
    """``(pmid, author, person, papers)``: papers under one name, told apart by their co-authors.

    Papers of one first author that share a co-author, directly or through
    other papers of that name, belong to one person, named by the smallest
    pmid. Each paper is linked to the first paper with the same author and
    co-author, which connects the group without pairing its members.
    """
    papers = reliable_checkpoint(latest_articles(articles, ["author", "co_authors"]).filter(F.col("author") != ""))
    shared = papers.select("pmid", "author", F.explode(F.array_distinct(without_nulls(F.col("co_authors")))).alias("name"))
    shared = shared.filter((F.col("name") != "") & (F.col("name") != F.col("author")))
    first = shared.groupBy("author", "name").agg(F.min("pmid").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = shared.join(first, ["author", "name"]).select(F.col("pmid").alias("a"), "b")
    people = connected_components(links).withColumnRenamed("node", "pmid")
    known = papers.join(people, "pmid", "left").select(
        "pmid", "author", F.coalesce("component", "pmid").alias("person")
    )
    sizes = known.groupBy("person").agg(F.count(F.lit(1)).alias("papers"))
    return known.join(sizes, "person").select("pmid", "author", "person", "papers")


# ---- Reference SQL (DuckDB) over the raw article_rows table ----

CO_CITED_PAPERS_SQL = """
WITH e AS (
  SELECT DISTINCT src, dst FROM (
    SELECT pmid AS src, unnest(ref_ids) AS dst FROM article_rows WHERE ref_type = 'pmid') x WHERE dst IS NOT NULL),
c AS (
  SELECT a.dst AS vertex, b.dst AS partner, count(*) AS together
  FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL)
SELECT vertex, CAST(row_number() OVER (PARTITION BY vertex ORDER BY together DESC, partner) AS INTEGER) AS rank,
       partner, together
FROM c QUALIFY rank <= 10
"""
