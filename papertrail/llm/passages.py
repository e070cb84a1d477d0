"""Substring deduplication: passages that an earlier document already holds are removed.

Fixed-block anchors find them. Every document is cut into blocks of half a
passage's length; any passage of full length holds a whole block of the
document it repeats. All blocks are indexed and every rolling window of the
corpus is looked up, which leaves the few places where two documents share a
block. Only there are hits extended: the full-length windows around them are
compared exactly, and neighbouring repeats join into maximal ones.

Copies are never compared pair by pair. A window is asked about once a batch,
and what comes back is whether a document with a smaller id has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from papertrail.llm.exchange import (
    BATCH_BYTES,
    Batch,
    Question,
    answer,
    answer_shared,
    answered_bits,
    ask,
    ask_shared,
    deliver,
    in_two_documents,
    keep_answers,
    kept_answers,
    key_ranges,
    packed_like,
    per_document,
    range_cuts,
    store_batches,
)
from papertrail.llm.hashing import WordHasher, mix, powers
from papertrail.tables import load_table

_U = np.uint64
_BASE = 0xC2B2AE3D27D4EB4F
_HASHER: list[WordHasher] = []

SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, removed array<struct<start:long,end:long>>"


def batch_words(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a batch's words, unchanged, and where each document's words begin (and the last end)."""
    if not _HASHER:
        _HASHER.append(WordHasher(fold_case=False))
    hashes, first, done = [np.zeros(0, _U)], [np.zeros(1, np.int64)], 0
    for words in _HASHER[0].words(batch.texts):
        hashes.append(words.hashes)
        first.append(words.first[1:] + done)
        done += len(words.hashes)
    return np.concatenate(hashes), np.concatenate(first)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window of ``size`` words fits into one document, and the hash of each."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(room >= size)
    if not len(at):
        return at, np.zeros(0, _U)
    up, down = powers(_BASE, len(hashes))
    sums = np.concatenate((np.zeros(1, _U), np.cumsum(hashes * up, dtype=_U)))
    return at, mix((sums[at + size] - sums[at]) * down[at])


@dataclass(frozen=True)
class Passages:
    """The questions and answers of both lookups, for passages of ``size`` words or more."""

    size: int
    parts: int

    def anchors(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        hashes, first = batch_words(batch)
        at, keys = window_hashes(hashes, first, self.size // 2)
        distinct, inverse = np.unique(keys, return_inverse=True)
        return hashes, first, at, distinct, inverse

    def ask_anchors(self, batch: Batch, _: list[bytes]) -> Iterator[Question]:
        """Distinct rolling windows; which are blocks of a document, and which stand in two documents here."""
        _, first, at, keys, inverse = self.anchors(batch)
        doc = np.searchsorted(first, at, "right") - 1
        block = np.zeros(len(keys), bool)
        block[inverse[(at - first[doc]) % (self.size // 2) == 0]] = True
        yield from ask_shared(keys, self.parts, block, in_two_documents(inverse, doc, len(keys)))

    def _candidates(self, batch: Batch, answers: list[bytes]) -> tuple[np.ndarray, ...]:
        """Full-length windows that hold a hit: positions, distinct keys, each window's key and each key's first window."""
        hashes, first, at, keys, inverse = self.anchors(batch)
        hit = np.zeros(len(hashes) + self.size, np.int64)
        hit[at] = answered_bits(keys, self.parts, answers)[inverse]
        before = np.concatenate(([0], np.cumsum(hit)))
        windows, full = window_hashes(hashes, first, self.size)
        near = before[windows + self.size - self.size // 2 + 1] > before[windows]
        windows, full = windows[near], full[near]
        distinct, index, which = np.unique(full, return_index=True, return_inverse=True)
        return first, windows, distinct, which, np.searchsorted(first, windows[index], "right") - 1

    def ask_windows(self, batch: Batch, answers: list[bytes]) -> Iterator[Question]:
        """Distinct candidate windows with the first document of the batch that has each."""
        _, _, keys, _, holder = self._candidates(batch, answers)
        cuts = range_cuts(keys, self.parts)
        yield keep_answers(answers)
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                yield part, keys[a:b].tobytes(), holder[a:b].astype(np.uint32).tobytes(), batch.ids.tobytes()

    @staticmethod
    def answer_windows(keys: list[bytes], holders: list[bytes], ids: list[bytes]) -> list[bytes]:
        """For each window: does a document with a smaller id than its holder have it?"""
        asked = [np.frombuffer(k, _U) for k in keys]
        if not sum(map(len, asked)):
            return ids
        held = [np.frombuffer(i, np.int64)[np.frombuffer(h, np.uint32)] for h, i in zip(holders, ids, strict=True)]
        key, doc = np.concatenate(asked), np.concatenate(held)
        order = np.lexsort((doc, key))
        opens = np.concatenate(([True], key[order][1:] != key[order][:-1]))
        smaller = np.zeros(len(key), bool)
        smaller[order] = doc[order][opens][np.cumsum(opens) - 1] < doc[order]
        return packed_like(asked, smaller)

    def finish(self, batch: Batch, answers: list[bytes]) -> pa.RecordBatch:
        """One row for each document: its removed spans, and what is left."""
        hits, answers = kept_answers(answers)
        first, windows, keys, which, holder = self._candidates(batch, hits)
        doc = np.searchsorted(first, windows, "right") - 1
        repeated = answered_bits(keys, self.parts, answers)[which] | (batch.ids[doc] > batch.ids[holder[which]])
        depth = np.zeros(int(first[-1]) + 1, np.int64)
        np.add.at(depth, windows[repeated], 1)
        np.add.at(depth, windows[repeated] + self.size, -1)
        gone = np.cumsum(depth)[:-1] > 0
        out = []
        for i, text in enumerate(batch.texts):
            words, here = text.as_py().split(), gone[first[i] : first[i + 1]]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], here.view(np.int8), [0])))).tolist()
            spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
            kept = [w for w, g in zip(words, here.tolist(), strict=True) if not g] if spans else words
            removed, digest = len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()
            out.append((int(batch.ids[i]), len(words), removed, digest, spans))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        arrays = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "kept_sha256", "removed"])


def repeated_passages(docs: DataFrame, size: int = 50, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """What each document keeps once passages of ``size`` words or more from earlier documents are removed.

    A word goes if some window of ``size`` consecutive words that covers it
    also stands in a document with a smaller ``doc_id``. Windows are judged on
    the texts as given, not on what is left. Returns ``doc_id, n_words,
    n_removed, kept_sha256`` (of the kept words joined by single spaces) and
    ``removed``, the removed spans as word positions. Null and empty texts have
    no words; rows that repeat a ``doc_id`` do not remove each other's words;
    an empty table gives no rows.
    """
    batches = store_batches(docs, batch_bytes)
    how = Passages(size, key_ranges(batches))
    hit = deliver(batches, answer(ask(batches, how.ask_anchors), answer_shared))
    extended = deliver(batches, answer(ask(hit, how.ask_windows), how.answer_windows))
    return per_document(extended, how.finish, SCHEMA)


def substring_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that an earlier document has."""
    return repeated_passages(load_table(spark, sf_dir, "documents"))
