"""The documents that match a query's words best, over a whole corpus and exactly.

A document is a sparse vector of word scores and a query a set of words, so the
best documents are those with the largest inner products. Documents are cut
down to the words that any query has and stored; each task then puts its
documents into ball trees and searches them for every query, best balls first.
A task passes on no more than the ``k`` best documents of each query.

Queries go to the tasks in blocks of bounded size; no text is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.llm.ball_tree import BallTree, BestRows, SparseRows
from papertrail.llm.words import plain_words
from papertrail.runtime import reliable_checkpoint
from papertrail.tables import load_table

#: Characters of queries that are searched for at once, which bounds what the tasks are sent.
BLOCK_CHARS = 1 << 18
#: Stands for a null document id, which comes after all others.
_NO_ID = (1 << 63) - 1


def word_weight(documents: int, holding: int) -> int:
    """What a word is worth that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def word_scores(weights: np.ndarray, times: np.ndarray, words: np.ndarray, documents: int, total_words: int) -> np.ndarray:
    """Scores of words that stand ``times`` times in documents of ``words`` words; long documents count for less."""
    length = 10 + 90 * words * documents // total_words
    return weights * (1_000_000_000 * times // (1000 * times + 8 * length))


def _query_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, words, terms, times)``: each text's length, and the words of ``vocabulary`` in it with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                counts = Counter(words := plain_words(text.as_py()))
                held = sorted((known[w], n) for w, n in counts.items() if w in known)
                sizes.append(len(words))
                terms.append([t for t, _ in held])
                times.append([n for _, n in held])
            columns = [pa.array(sizes, pa.int64()), *(pa.array(c, pa.list_(pa.int32())) for c in (terms, times))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "words", "terms", "times"])

    schema = "doc_id long, words long, terms array<int>, times array<int>"
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "text").mapInArrow(run, schema)


def _block_matches(docs: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: for every query the best ``k`` documents, as each task finds them."""
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*queries.values())))}
    vectors = reliable_checkpoint(_query_vectors(docs, vocabulary))
    size = vectors.agg(F.count_if(F.col("words") > 0).alias("documents"), F.sum("words").alias("words")).first()
    # One row a query word.
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([word_weight(size.documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    asked = [(item, np.array(sorted(vocabulary[w] for w in words))) for item, words in sorted(queries.items())]
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = [BestRows.none(k) for _ in asked]
        for batch in batches:
            ids, words = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            terms, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            sizes = batch.column(2).value_lengths().to_numpy()
            scores = word_scores(weights[terms], times, np.repeat(words, sizes), size.documents, size.words)
            tree = BallTree(ids, SparseRows(np.concatenate(([0], np.cumsum(sizes))), terms, scores), len(weights))
            for (_, query), found in zip(asked, best, strict=True):
                tree.search(query, found)
        items = np.repeat([item for item, _ in asked], [len(b.ids) for b in best])
        columns = [items, np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return vectors.filter(F.size("terms") > 0).mapInArrow(run, "item_id long, doc_id long, score long")


def best_matches(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each row of ``items`` its ``k`` best-matching documents.

    Only documents that share a word with the item's ``text`` count, so an
    item may have fewer than ``k``, and none if its text is null or has no
    words. Rows that repeat an ``item_id`` make up one query with the words of
    all of them. Every row of ``docs`` is a document of its own; equal scores
    go to the smaller ``doc_id``, null last.
    """
    spark = docs.sparkSession
    texts = items.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        queries: dict[int, set[bytes]] = {}
        for row in texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            queries.setdefault(row.item_id, set()).update(plain_words(row.text.encode()))
        if any(queries.values()):
            found = found.union(_block_matches(docs, {i: words for i, words in queries.items() if words}, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") < _NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_matches(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
