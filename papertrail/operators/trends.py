"""How subjects and journals do over the years: bursts of keywords and impact factors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import without_nulls
from papertrail.operators.articles import latest_articles
from papertrail.operators.graph import citation_edges


def _dated(articles: DataFrame, column: str) -> DataFrame:
    latest = latest_articles(articles, [column, "publish_date"]).filter(F.col("publish_date").isNotNull())
    return latest.select("pmid", column, F.year("publish_date").alias("year"))


def _cheapest_states(extra: Column, start: float) -> Column:
    """For each year whether a keyword bursts, at the lowest total cost.

    ``extra`` holds what each year costs more when bursting than otherwise,
    and ``start`` is the cost of starting to burst. Read from the first year
    on, only the cheapest history that ends in either state is kept.
    """

    def history(cost: Column, states: Column) -> Column:
        return F.named_struct(F.lit("cost"), cost, F.lit("states"), states)

    def ended(normal: Column, burst: Column) -> Column:
        return F.named_struct(F.lit("normal"), normal, F.lit("burst"), burst)

    def cheaper(a: Column, b: Column) -> Column:
        return F.when(b["cost"] < a["cost"], b).otherwise(a)

    def step(both: Column, more: Column) -> Column:
        normal, burst = both["normal"], both["burst"]
        calm = cheaper(normal, burst)
        busy = cheaper(burst, history(normal["cost"] + start, normal["states"]))
        return ended(
            history(calm["cost"], F.concat(calm["states"], F.array(F.lit(False)))),
            history(busy["cost"] + more, F.concat(busy["states"], F.array(F.lit(True)))),
        )

    none = F.array().cast("array<boolean>")
    first = ended(history(F.lit(0.0), none), history(F.lit(math.inf), none))
    return F.aggregate(extra, first, step, lambda both: cheaper(both["normal"], both["burst"])["states"])


def keyword_bursts(articles: DataFrame) -> DataFrame:
    """``(keyword, year, papers, all_papers, burst)`` for every year in which a keyword has papers.

    A bursting keyword is twice as frequent as over all years. Starting to
    burst has a cost that grows with the number of years, so that chance peaks
    don't count. Papers are first counted by keyword and year; what is then
    gathered for a keyword is one number a year.
    """
    papers = _dated(articles, "key_words")
    # One row a year.
    totals = dict(papers.groupBy("year").count().collect())
    years = range(min(totals, default=0), max(totals, default=-1) + 1)
    per_year = F.array(*[F.lit(totals.get(y, 0)).cast("long") for y in years]).cast("array<bigint>")
    names = F.array_distinct(without_nulls(F.col("key_words")))
    counts = papers.select(F.explode(names).alias("keyword"), "year").filter("keyword <> ''").groupBy("keyword", "year").count()
    found = counts.groupBy("keyword").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "count"))).alias("by_year"), F.sum("count").alias("total")
    )
    share = F.col("total") / F.lit(max(sum(totals.values()), 1))
    held = F.transform(F.lit(list(years)) if years else F.array().cast("array<int>"), lambda y: F.coalesce(F.try_element_at("by_year", y), F.lit(0)))
    saved = F.log((1 - 2 * share) / (1 - share))
    extra = F.zip_with(held, per_year, lambda r, d: -(r * math.log(2) + (d - r) * saved))
    states = F.when(share < 0.5, _cheapest_states(extra, math.log(max(len(years), 1))))
    rows = found.select("keyword", F.posexplode(F.arrays_zip(held.alias("papers"), per_year.alias("all_papers"))), states.alias("states"))
    return rows.filter("col.papers > 0").select(
        "keyword",
        (F.col("pos") + F.lit(years.start)).cast("int").alias("year"),
        "col.papers",
        "col.all_papers",
        F.coalesce(F.get("states", F.col("pos")), F.lit(False)).alias("burst"),
    )


def journal_impact_factors(articles: DataFrame) -> DataFrame:
    """``(journal, year, papers, citations, impact)``: citations in a year to a journal's papers of the two years before.

    One row for every year after such papers, up to the latest year of any paper.
    """
    dated = _dated(articles, "journal")
    last = dated.agg(F.max("year")).first()[0]
    later = F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("in_year")
    published = dated.filter("journal <> ''")
    papers = published.select("journal", later).groupBy("journal", "in_year").agg(F.count(F.lit(1)).alias("papers"))
    citing = dated.select(F.col("pmid").alias("src"), F.col("year").alias("in_year"))
    cited = published.select(F.col("pmid").alias("dst"), "journal", "year")
    recent = (F.col("in_year") - F.col("year")).isin(1, 2)
    cites = citation_edges(articles).join(citing, "src").join(cited, "dst").filter(recent)
    citations = cites.groupBy("journal", "in_year").agg(F.count(F.lit(1)).alias("citations"))
    counted = papers.filter(F.col("in_year") <= F.lit(last)).join(citations, ["journal", "in_year"], "left")
    return counted.select(
        "journal", F.col("in_year").alias("year"), "papers", F.coalesce("citations", F.lit(0)).alias("citations")
    ).withColumn("impact", F.col("citations") / F.col("papers"))
