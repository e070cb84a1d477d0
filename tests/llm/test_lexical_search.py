"""Lexical search against scores worked out for every pair of a query and a document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from papertrail.llm.ball_tree import LEAF_ROWS, BallTree, BestRows, SparseRows
from papertrail.llm.lexical_search import best_matches


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[a-z0-9\u0080-\U0010FFFF]+", lowered)


def ranked(docs, items, k):
    counts = [(i, Counter(words_of(t))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(words_of(text))
    out = []
    for item, words in queries.items():
        scores = []
        for doc, c in counts:
            length = 10 + 90 * c.total() * documents // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1)))
                * (10**9 * c[w] // (1000 * c[w] + 8 * length))
                for w in words & c.keys()
            )
            scores += [(-score, doc is None, doc)] * (score > 0)
        out += [(item, n + 1, doc, -s) for n, (s, _, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return sorted(out, key=repr)


def found(spark, docs, items, k):
    docs = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, score long").repartition(3)
    items = spark.createDataFrame([(i, t, i) for i, t in items], "item_id long, text string, doc_id long")
    return sorted(map(tuple, best_matches(docs, items, k).collect()), key=repr)


def test_ranks_like_every_pair(spark):
    rng = random.Random(3)
    vocabulary = ["Der", "día", "co-op", "x1", "日本", "and", "AND", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choice(vocabulary[: rng.randint(3, 67)]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(5, docs[5][1]), (None, docs[5][1]), (9000, None), (9001, "word " * 20_000 + "x1")]
    items = [(i, text(12)) for i in range(25)] + [(50, docs[5][1]), (50, "x1"), (51, None), (52, "..."), (53, "unheard"), (None, "x1")]
    assert found(spark, docs, items, 10) == ranked(docs, items[:-1], 10)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")], 10) == []
    assert found(spark, [(1, "a"), (2, None)], [], 10) == []
    assert found(spark, [(1, None)], [(1, "a")], 10) == []


def test_balls_that_cannot_hold_a_better_row_are_passed_over():
    rng = np.random.default_rng(4)
    groups = np.repeat(np.arange(20), 200)
    columns = np.concatenate([np.sort(rng.choice(30, 5, replace=False)) + 30 * g for g in groups])
    rows = SparseRows(np.arange(0, 20_001, 5), columns, rng.integers(1, 1000, 20_000) + 10_000)
    tree = BallTree(np.arange(4000), rows, 600)
    query, best, seen = np.arange(30), BestRows.none(10), []
    add = best.add
    best.add = lambda ids, scores: (seen.append(len(ids)), add(ids, scores))
    tree.search(query, best)
    scores = np.add.reduceat(np.where(columns < 30, rows.values, 0), rows.starts[:-1])
    assert best.scores.tolist() == sorted(scores.tolist())[::-1][:10]
    assert max(seen) <= LEAF_ROWS and sum(seen) < 1000
