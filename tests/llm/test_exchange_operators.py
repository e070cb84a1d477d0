"""Scoring and both deduplications against plain Python, with many small batches and odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from papertrail.llm.exchange import answer, answer_shared, ask, deliver, store_batches
from papertrail.llm.passages import Passages, repeated_passages
from papertrail.llm.scoring import score_texts
from papertrail.llm.suffixes import Substrings, column_wise_matches, repeated_strings
from papertrail.llm.trie import EliasFano

SCHEMA = "doc_id long, text string, n_words string, score int"


def _documents():
    """Made-up texts with copies, shared passages, long runs of one word, and empty ones."""
    rng = random.Random(8)
    words = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(300)]
    shared = [" ".join(rng.choices(words, k=n)) for n in (49, 50, 51, 120)]
    texts = [None, "", " \n", "one", "same " * 400, "same " * 70, "ab" * 300, "b" + "ab" * 40]
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randrange(5, 80))) for _ in range(3)]
        texts.append("\n".join([parts[0], rng.choice(shared), parts[1], *parts[2:] * (i % 2)]))
    texts += texts[20:26]
    ids = rng.sample(range(-50, 500), len(texts))
    return [(i, t, "clash", 1) for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def documents():
    return _documents()


def _earlier(texts, size):
    """For each document, which items some window of ``size`` of an earlier document covers."""
    seen, out = {}, {}
    for i in sorted(texts):
        items = texts[i]
        gone = [False] * len(items)
        for a in range(len(items) - size + 1):
            if seen.setdefault(tuple(items[a : a + size]), i) < i:
                gone[a : a + size] = [True] * size
        out[i] = gone
    return out


def test_passages(spark, documents):
    texts = {i: (t or "").encode().split() for i, t, *_ in documents}
    gone = _earlier(texts, 50)
    for r in repeated_passages(spark.createDataFrame(documents, SCHEMA), batch_bytes=5_000).collect():
        kept = b" ".join(w for w, g in zip(texts[r.doc_id], gone[r.doc_id], strict=True) if not g)
        assert (r.n_words, r.n_removed) == (len(texts[r.doc_id]), sum(gone[r.doc_id]))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert sum(s.end - s.start for s in r.removed) == r.n_removed


def test_strings(spark, documents):
    texts = {i: (t or "").encode() for i, t, *_ in documents}
    gone = _earlier(texts, 50)
    for r in repeated_strings(spark.createDataFrame(documents, SCHEMA), batch_bytes=5_000).collect():
        flags = gone[r.doc_id]
        kept = bytes(c for c, g in zip(texts[r.doc_id], flags, strict=True) if not g)
        spans = sum(g and (not i or not flags[i - 1]) for i, g in enumerate(flags))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(flags), sum(flags), spans)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("how", [Passages(50, 4), Substrings(50, 20, 4)])
def test_earlier_answers_of_different_batches_never_meet(spark, documents, how):
    first, second = (how.ask_anchors, how.ask_windows) if isinstance(how, Passages) else (how.ask_minimizers, how.ask_segments)
    batches = store_batches(spark.createDataFrame(documents, SCHEMA), 5_000)
    asked = ask(deliver(batches, answer(ask(batches, first), answer_shared)), second).select("part", "batch").collect()
    kept = [r.part for r in asked if r.part >= how.parts]
    assert len(kept) == len(set(kept)) == batches.count() > 1


def test_scores(spark, documents):
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in documents}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    single, pairs = Counter(), Counter()
    for i, words in tokens.items():
        if not held[i]:
            single.update(words)
            pairs.update(zip([None, *words], words, strict=False))
    kinds, size = Counter(a for a, _ in pairs), sum(single.values()) + len(single) + 1
    for r in score_texts(spark.createDataFrame(documents, SCHEMA), batch_bytes=5_000).collect():
        words, base, score = tokens[r.doc_id], 0.0, 0.0
        for a, w in zip([None, *words], words, strict=False):
            p = (single[w] + 1) / size
            base += math.log10(p)
            left = 0.75 * kinds[a] / single[a] if single[a] else 1.0
            score += math.log10(max(pairs[a, w] - 0.75, 0) / max(single[a], 1) + left * p)
        assert (r.held_out, r.n_tokens, r.n_known) == (held[r.doc_id], len(words), sum(single[w] > 0 for w in words))
        assert r.train_tokens == sum(single.values())
        assert r.base_score == pytest.approx(base)
        # Quantised probabilities are rounded down by less than an eighth of a halving.
        assert score - 0.038 * len(words) <= r.score <= score + 1e-9


@pytest.mark.parametrize("operator", [repeated_passages, repeated_strings, score_texts])
def test_empty_tables_nulls_and_repeated_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None), (None, "a b", None, None), (1, "word " * 90, "", 0), (1, "word " * 90, "", 0)]
    got = operator(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4
    assert all(getattr(r, "n_removed", 0) == 0 for r in got)


def test_column_wise_construction():
    rng = np.random.default_rng(2)
    segments = rng.integers(0, 2, (40, 9)).astype(np.uint8).T.copy()
    left, right = rng.integers(0, 3, 40), rng.integers(7, 10, 40)
    docs = rng.integers(0, 30, 40)
    found = column_wise_matches(segments, left, right, docs, 5)
    for k in range(40):
        for column in range(5):
            inside = [j for j in range(40) if left[j] <= column and column + 5 <= right[j]]
            same = [j for j in inside if (segments[column : column + 5, j] == segments[column : column + 5, k]).all()]
            assert bool(int(found[k]) >> column & 1) == (k in inside and min(docs[same]) < docs[k])


def test_elias_fano_successors(tmp_path):
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000)).astype(np.uint64)
    level = EliasFano(values, 1 << 40, str(tmp_path), "level")
    assert (level.values() == values).all()
    keys = np.concatenate((values[::7], values[::5] + np.uint64(1), np.array([0, (1 << 40) - 1], np.uint64)))
    place, same = level.find(keys)
    assert (place == np.searchsorted(values, keys)).all()
    assert (same == np.isin(keys, values)).all()
