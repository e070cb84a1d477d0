"""Resolving free-text references whose titles are misspelt.

Titles are compared by their runs of three characters: similarity is the
number of runs found in both titles over those found in either. Titles of one
field share most of their runs, rare ones too, so an index of runs lists nearly
every pair of an author's titles, many times. Instead, each title becomes a row
of counts, and one matrix product tells for thousands of pairs at once how many
runs they can have in common. Only pairs that can be similar enough are listed
and compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions.skew import hot_key_splits
from papertrail.functions.text import normalise_title
from papertrail.operators.linkage import reference_positions, resolve_references
from papertrail.runtime import reliable_checkpoint

RUN = 3
DEFAULT_SIMILARITY = 0.7
#: Titles of one author and side that one task compares at a time.
BLOCK_TITLES = 16_384
#: Columns that a title's runs are counted in; more of them list fewer pairs in vain.
RUN_COLUMNS = 512
POSITION = ("source_file", "file_row", "pmid", "ref_pos")


def title_runs(title: Column) -> Column:
    """The distinct runs of three successive characters; null for a shorter or null title."""
    starts = F.sequence(F.lit(1), F.length(title) - (RUN - 1))
    return F.when(F.length(title) >= RUN, F.array_distinct(F.transform(starts, lambda i: F.substr(title, i, F.lit(RUN)))))


def _run_counts(titles: list[str]) -> np.ndarray:
    """One row per title: how many of its distinct runs fall into each column.

    Frequent runs have a column of their own, so only rare ones are mixed up.
    """
    chars = np.frombuffer("".join(titles).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(titles)), [len(title) for title in titles])
    inside = owner[:-2] == owner[2:]
    runs = (chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:])[inside]
    _, run, often = np.unique(runs, return_inverse=True, return_counts=True)
    place = np.empty(len(often), np.int64)
    place[np.argsort(-often, kind="stable")] = np.arange(len(often))
    half, columns = RUN_COLUMNS // 2, min(len(often), RUN_COLUMNS)
    counts = np.zeros((len(titles), columns), np.float32)
    owner, run = np.divmod(np.unique(owner[:-2][inside] * len(often) + run), len(often))
    np.add.at(counts, (owner, np.where(place < RUN_COLUMNS, place, half + place % half)[run]), 1)
    return counts


def _possible_pairs(titles: pa.Table, similarity: float) -> pa.Table:
    """Pairs of one author's wanted and known titles that may be similar; no similar pair is missing.

    Different runs may share a column, so the product of two rows of counts is
    never below the number of runs in common.
    """
    names, side = titles["title"], titles["side"].to_numpy()
    both = len(np.unique(side)) == 2
    counts = _run_counts(names.to_pylist()) if both else np.zeros((len(side), 1), np.float32)
    sizes = counts.sum(axis=1)
    order = np.argsort(sizes, kind="stable")
    wanted, known = (order[side[order] == s] for s in (0, 1))
    a, b, a_sizes, b_sizes = counts[wanted], counts[known], sizes[wanted], sizes[known]
    rows, slack = 1024, 0.01
    pairs = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(a) if both else 0, rows):
        sizes = a_sizes[at : at + rows]
        low, high = np.searchsorted(b_sizes, (sizes[0] * similarity - slack, sizes[-1] / similarity + slack))
        needed = (sizes[:, None] + b_sizes[low:high]) * (similarity / (1 + similarity)) - slack
        pairs.append(np.array(np.nonzero(a[at : at + rows] @ b[low:high].T >= needed)) + [[at], [low]])
    i, j = np.concatenate(pairs, axis=1)
    author = pa.repeat(titles["author"][0], len(i))
    return pa.table({"author": author, "wanted": names.take(pa.array(wanted[i])), "known": names.take(pa.array(known[j]))})


def similar_titles(
    wanted: DataFrame, known: DataFrame, similarity: float = DEFAULT_SIMILARITY, block_titles: int = BLOCK_TITLES
) -> DataFrame:
    """``(author, wanted, known, similarity)`` for all similar titles of one author.

    Both tables have distinct ``(author, title)`` rows. The titles of an author
    with more than ``block_titles`` on a side are cut into blocks, and every
    pair of blocks is compared by itself.
    """
    sides = [side.filter(F.length("title") >= RUN).select("author", "title") for side in (wanted, known)]
    splits = [
        F.broadcast(hot_key_splits(side, ["author"], block_titles).withColumnRenamed("__splits", f"splits_{i}"))
        for i, side in enumerate(sides)
    ]
    blocks = []
    for i, side in enumerate(sides):
        own, other = (F.coalesce(f"splits_{s}", F.lit(1)) for s in (i, 1 - i))
        blocks.append(
            side.join(splits[0], "author", "left").join(splits[1], "author", "left").select(
                "author", "title", F.lit(i).alias("side"),
                F.pmod(F.xxhash64("title"), own).cast("int").alias(f"block_{i}"),
                F.explode(F.sequence(F.lit(0), other - 1)).alias(f"block_{1 - i}"),
            )
        )
    # A given number of tasks: Spark would merge them by their few bytes, which say little about the work.
    tasks, keys = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["author", "block_0", "block_1"]
    met = blocks[0].unionByName(blocks[1]).repartition(tasks, *keys)
    pairs = met.groupBy(*keys).applyInArrow(lambda titles: _possible_pairs(titles, similarity), "author string, wanted string, known string")
    runs = title_runs(F.col("wanted")), title_runs(F.col("known"))
    share = F.size(F.array_intersect(*runs)) / F.size(F.array_union(*runs))
    return pairs.withColumn("similarity", share).filter(F.col("similarity") >= similarity)


def resolve_similar_references(articles: DataFrame, similarity: float = DEFAULT_SIMILARITY) -> DataFrame:
    """Per free-text reference: ``resolved_pmid``, whether it matched ``exact``, and the titles' ``similarity``.

    References that match an article exactly keep it. Others take the most
    similar title by the same first author, of equal ones the earliest stored;
    case does not count. Without one, ``resolved_pmid`` is ``""`` and
    ``similarity`` null.
    """
    exact = resolve_references(articles)
    refs = reference_positions(articles).select(
        *POSITION, F.col("ref_author").alias("author"), F.lower(normalise_title(F.col("ref_title"))).alias("title")
    )
    refs = reliable_checkpoint(refs.join(exact, list(POSITION)))
    open_refs = refs.filter((F.col("resolved_pmid") == "") & (F.col("author") != ""))
    wanted = open_refs.select("author", "title").distinct()
    place = F.struct("source_file", "file_row")
    rows = articles.join(wanted.select("author").distinct(), "author", "left_semi")
    known = rows.groupBy("author", F.lower(normalise_title(F.col("title"))).alias("title")).agg(
        F.min(place).alias("place"), F.min_by("pmid", place).alias("match")
    )
    known = reliable_checkpoint(known)
    found = similar_titles(wanted, known, similarity).withColumnsRenamed({"known": "title"}).join(known, ["author", "title"])
    best = found.groupBy("author", F.col("wanted").alias("title")).agg(
        F.min_by(F.struct("match", "similarity"), F.struct(-F.col("similarity"), "place")).alias("best")
    )
    closest = open_refs.filter(F.col("title").isNotNull()).join(best, ["author", "title"]).select(*POSITION, "best")
    is_exact = F.col("resolved_pmid") != ""
    return refs.join(closest, list(POSITION), "left").select(
        *POSITION,
        F.when(is_exact, F.col("resolved_pmid")).otherwise(F.coalesce("best.match", F.lit(""))).alias("resolved_pmid"),
        is_exact.alias("exact"),
        F.when(is_exact, F.lit(1.0)).otherwise(F.col("best.similarity")).alias("similarity"),
    )
