"""Mixing sources to target weights, with whole-corpus word budgets hit exactly.

Every document gets a hash-random key. Within a source the keys define a
random order; the source's budget is spent along it: whole epochs first, then
a prefix of the order that ends exactly on the budget. The prefix sum over a
source is computed level by level, so no task sorts a source: key ranges and
slices of ranges are summed with map-side combining, running sums find the
slice and then the range that hold the cut, and only that range is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.llm.words import first_words, word_count
from papertrail.runtime import reliable_checkpoint
from papertrail.tables import load_table

#: Bits of the random key that number a source's key ranges.
RANGE_BITS = 16
#: Leading bits of the random key that number a source's slices. Documents meet their source's plan by slice, so
#: a source with most of the rows is spread over many tasks.
SLICE_BITS = 8


def source_targets(sources: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """Add ``target``, the words to take from each source, to ``(source, source_size)``.

    The weights repeat over the sources in code-point order, null last. All
    sizes together are shared by weight; a source stops at ``max_epochs``
    times its size and the excess goes to the others by weight. With sources
    ordered by cap per weight, that is one water level: every source before
    the level's is at its cap, every later one at weight times level.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(int(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    levelled = capped.withColumn("level", left / F.sum("weight").over(onwards))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    reached = F.first(fits, ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(F.least(reached * F.col("weight"), F.col("cap")), F.col("cap")).cast("double")
    return levelled.select("source", "source_size", target.alias("target"))


def _sized(docs: DataFrame, seed: int, *others: Column) -> DataFrame:
    """``doc_id, source, size`` and the random key of each document, with its key range."""
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"), *others)
    return sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))


def _slice_of(part: str) -> Column:
    return F.shiftright(part, RANGE_BITS - SLICE_BITS)


def _holding_cut(parts: DataFrame, number: str) -> DataFrame:
    """Of each source's parts, the one in which the ``rest`` of its budget ends; ``before`` counts the words ahead of it."""
    up_to = Window.partitionBy("source").orderBy(number).rowsBetween(Window.unboundedPreceding, 0)
    summed = parts.withColumn("before", F.col("before") + F.sum("words").over(up_to) - F.col("words"))
    return summed.filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))


def _plan(sized: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """For each source its target, its whole epochs, and where in its order the rest of the budget ends."""
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    slices = ranges.groupBy("source", _slice_of("range").alias("slice")).agg(F.sum("words").alias("words"))
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    plan = (
        source_targets(sources, weights, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "planned")
    )
    budgets = plan.select("planned", "rest", F.lit(0).cast("long").alias("before"))
    cut_slices = _holding_cut(slices.join(budgets, F.col("source").eqNullSafe(F.col("planned"))), "slice").select(
        F.col("source").alias("cut_source"), F.col("slice").alias("cut_slice"), "rest", "before"
    )
    in_slice = F.col("source").eqNullSafe(F.col("cut_source")) & (_slice_of("range") == F.col("cut_slice"))
    cuts = _holding_cut(ranges.join(cut_slices, in_slice).drop("cut_source"), "range").select(
        F.col("source").alias("cut_source"), F.col("range").alias("cut"), "before"
    )
    half = 1 << (SLICE_BITS - 1)
    slices = F.explode(F.sequence(F.lit(-half), F.lit(half - 1)))
    cut = plan.join(cuts, F.col("planned").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    return reliable_checkpoint(cut).withColumn("planned_slice", slices)


def _spend(sized: DataFrame, plan: DataFrame, *order: str) -> DataFrame:
    """Add the plan of its source to each document, and ``last``, the words it gives after the whole epochs."""
    in_slice = _slice_of("range") == F.col("planned_slice")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("planned")) & in_slice).drop("planned", "planned_slice")
    on_cut = F.col("range").eqNullSafe(F.col("cut"))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size", *order)
    summed = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    room = F.col("rest") - F.col("before") - summed + F.col("size")
    at_cut = rows.filter(on_cut).withColumn("last", F.greatest(F.lit(0), F.least("size", room)))
    past = F.when(F.col("range") < F.col("cut"), F.col("size")).otherwise(0)
    return rows.filter(~on_cut).withColumn("last", past).unionByName(at_cut)


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """How many words of each document the mix takes, one row per row of ``docs``.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id, source, size, source_size, target, taken``. ``taken``
    counts repeats: a document taken in two whole epochs counts twice, and the
    one document on a source's cut gives only its first words, so a source's
    sum is its target rounded to a word. Null or blank texts have size 0 and
    give nothing, a null source is a source of its own, and an empty table
    gives no rows. The order depends on ``doc_id`` and ``seed`` alone, so
    reruns agree; rows that repeat a ``doc_id`` are ordered by size.
    """
    sized = reliable_checkpoint(_sized(docs, seed))
    taken = (F.col("epochs") * F.col("size") + F.col("last")).cast("long").alias("taken")
    return _spend(sized, _plan(sized, weights, max_epochs)).select(
        "doc_id", "source", "size", "source_size", "target", taken
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """The mix itself: the documents that ``mix_sources`` takes words from, with the text to train on.

    Each row's ``text`` is to be used ``epochs`` times. The document on a
    source's cut has a row with its first words, used once, and another one
    with the whole text if whole epochs take it too. The columns of ``docs``
    come first, then ``epochs, size, source_size, target, taken`` as in
    ``mix_sources``, where ``taken`` is the row's own share; they replace
    columns of these names.
    """
    plan = _plan(reliable_checkpoint(_sized(docs, seed)), weights, max_epochs)
    rows = _spend(_sized(docs, seed, F.struct("*").alias("doc"), F.col("text")), plan, "text")
    whole = F.col("epochs") + F.when(F.col("last") == F.col("size"), 1).otherwise(0)
    part = F.when(F.col("last") < F.col("size"), F.col("last")).otherwise(0)
    uses = F.array(
        F.struct(whole.cast("long").alias("epochs"), F.col("size").alias("words")),
        F.struct(F.lit(1).cast("long").alias("epochs"), part.cast("long").alias("words")),
    )
    used = rows.withColumn("use", F.explode(F.filter(uses, lambda use: use["epochs"] * use["words"] > 0)))
    text = F.when(F.col("use.words") < F.col("size"), first_words(F.col("text"), F.col("use.words"))).otherwise(F.col("text"))
    added = {
        "epochs": F.col("use.epochs"),
        "size": F.col("size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": F.col("use.epochs") * F.col("use.words"),
    }
    given = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    return used.select(*given, *[column.alias(name) for name, column in added.items()])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each, sources weighing 1, 2, 3 in turn."""
    mixed = mix_sources(load_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
