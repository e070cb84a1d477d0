"""Asking a distributed index about every position of a corpus, in batches.

Corpus-wide lookups (how often does this word pair occur, does this passage
also stand in an earlier document) have a question for every position of every
text. Sent as rows they would be many times the corpus. Here they travel
packed:

1. ``store_batches`` packs whole documents, about 8 MB of text at a time, into
   rows of a stored table. A row is never split, so every later step sees the
   same batch.
2. ``ask`` turns each batch into its distinct keys, sorted, and cuts them into
   ranges, one row for each range.
3. ``answer`` brings the rows of one range together and answers each.
4. ``deliver`` returns the answers to their batches, in the order of the keys.

A key that is frequent anywhere is asked once a batch, so no range grows with
a key's frequency, and the number of ranges grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.runtime import reliable_checkpoint

BATCH_BYTES = 8 << 20
#: Batches for each key range: how much of the corpus one answering task holds keys of.
BATCHES_A_RANGE = 3
LAST_ID = (1 << 63) - 1
#: Part of a question that nobody else takes part in; ``ask`` gives each batch a number of its own for it, above all ranges.
ALONE = -1
_ABOVE_RANGES = 1 << 31

_BATCH = "ids binary, sizes binary, blob binary"
_ASKED = "part long, batch long, a binary, b binary, c binary"


@dataclass(frozen=True)
class Batch:
    """Whole documents, by ascending id. A null id counts as the largest one, a null text as empty."""

    ids: np.ndarray
    texts: pa.Array

    @staticmethod
    def read(ids: bytes, sizes: bytes, blob: bytes) -> Batch:
        data = zstandard.ZstdDecompressor().decompress(blob)
        offsets = np.concatenate(([0], np.cumsum(np.frombuffer(sizes, np.int64))))
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
        return Batch(np.frombuffer(ids, np.int64), pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers))


def _packed(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    rows.sort(key=lambda r: r[0])
    columns = [
        np.array([i for i, _ in rows], np.int64).tobytes(),
        np.array([len(t) for _, t in rows], np.int64).tobytes(),
        zstandard.ZstdCompressor(level=3).compress(b"".join(t for _, t in rows)),
    ]
    return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["ids", "sizes", "blob"])


def store_batches(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The whole texts of ``docs`` as stored batches ``(batch, ids, sizes, blob)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, bytes]] = []
        held = 0
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                rows.append((LAST_ID if i.as_py() is None else i.as_py(), data))
                held += len(data) + 64
                if held >= batch_bytes:
                    yield _packed(rows)
                    rows, held = [], 0
        if rows:
            yield _packed(rows)

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _BATCH)
    return reliable_checkpoint(packed.select(F.monotonically_increasing_id().alias("batch"), "*"))


def key_ranges(batches: DataFrame) -> int:
    return max(1, -(-batches.count() // BATCHES_A_RANGE), batches.sparkSession.sparkContext.defaultParallelism)


def range_cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted 64-bit keys are cut into ``parts`` ranges of equal width."""
    bounds = np.array([-(-(i << 64) // parts) for i in range(1, parts)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))


Question = tuple[int, bytes, bytes, bytes]


def in_two_documents(which: np.ndarray, doc: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` keys, whether positions of different documents have it."""
    some, shared = np.zeros(count, np.int64), np.zeros(count, bool)
    some[which] = doc
    shared[which[some[which] != doc]] = True
    return shared


def ask_shared(keys: np.ndarray, parts: int, counts: np.ndarray, shared: np.ndarray) -> Iterator[Question]:
    """Ask of each sorted key whether two documents have it, at least one of them where ``counts`` is set.

    Within its range a key is told apart by its next 32 bits; a chance match
    only adds a place to look at.
    """
    cuts, shift = range_cuts(keys, parts), np.uint64(max(0, 33 - parts.bit_length()))
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            short = ((keys[a:b] - np.uint64(-(-(part << 64) // parts))) >> shift).astype(np.uint32)
            yield part, short.tobytes(), np.packbits(counts[a:b]).tobytes(), np.packbits(shared[a:b]).tobytes()


def answer_shared(keys: list[bytes], counts: list[bytes], shared: list[bytes]) -> list[bytes]:
    """One bit for each key asked about by ``ask_shared``."""
    asked = [np.frombuffer(k, np.uint32) for k in keys]
    distinct, inverse = np.unique(np.concatenate(asked), return_inverse=True)
    found = [np.zeros(len(distinct), bool), np.bincount(inverse) > 1]
    for flags, marks in zip(found, (counts, shared), strict=True):
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x, k in zip(marks, asked, strict=True)]
        flags[inverse[np.concatenate(bits) > 0]] = True
    return packed_like(asked, (found[0] & found[1])[inverse])


def packed_like(asked: list[np.ndarray], bits: np.ndarray) -> list[bytes]:
    return [np.packbits(x).tobytes() for x in np.split(bits, np.cumsum([len(k) for k in asked])[:-1])]


def answered_bits(keys: np.ndarray, parts: int, answers: list[bytes]) -> np.ndarray:
    """The answers' bits, one for each of the sorted keys asked about."""
    sizes = [n for n in np.diff(range_cuts(keys, parts)).tolist() if n]
    bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(answers, sizes, strict=True)]
    return np.concatenate([np.zeros(0, np.uint8), *bits]) > 0


def keep_answers(answers: list[bytes]) -> Question:
    """A question that only brings earlier answers back, after all others; ``kept_answers`` reads them."""
    return ALONE, b"", b"", b"".join(len(x).to_bytes(8, "little") + x for x in answers)


def kept_answers(answers: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Earlier answers that ``keep_answers`` brought back, and the later ones."""
    earlier, at, data = [], 0, answers[-1] if answers else b""
    while at < len(data):
        size = int.from_bytes(data[at : at + 8], "little")
        earlier.append(data[at + 8 : at + 8 + size])
        at += 8 + size
    return earlier, answers[:-1]


def ask(batches: DataFrame, questions: Callable[[Batch, list[bytes]], Iterator[Question]]) -> DataFrame:
    """The questions ``(part, a, b, c)`` of every batch. ``batches`` may carry the answers to earlier ones."""
    answered = "answers" in batches.columns

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrow:
            for row in rows.to_pylist():
                for part, *values in questions(Batch.read(row["ids"], row["sizes"], row["blob"]), row.get("answers") or []):
                    part = _ABOVE_RANGES + row["batch"] if part == ALONE else part
                    arrays = [pa.array([part], pa.int64()), pa.array([row["batch"]], pa.int64())]
                    yield pa.RecordBatch.from_arrays(arrays + [pa.array([v], pa.binary()) for v in values], ["part", "batch", "a", "b", "c"])

    return batches.select("batch", "ids", "sizes", "blob", *["answers"] * answered).mapInArrow(run, _ASKED)


def answer(asked: DataFrame, reply: Callable[[list[bytes], list[bytes], list[bytes]], list[bytes]]) -> DataFrame:
    """``(batch, part, answer)``: one answer to each question, given all questions of its key range."""

    def run(table: pa.Table) -> pa.Table:
        replies = reply(*(table.column(name).to_pylist() for name in "abc"))
        return pa.table({"batch": table.column("batch"), "part": table.column("part"), "answer": pa.array(replies, pa.binary())})

    return asked.groupBy("part").applyInArrow(run, "batch long, part long, answer binary")


def deliver(batches: DataFrame, answers: DataFrame) -> DataFrame:
    """``batches`` with ``answers``, an array in the order of the key ranges (null where nothing was asked)."""
    by_part = F.sort_array(F.collect_list(F.struct("part", "answer")))
    listed = answers.groupBy("batch").agg(F.transform(by_part, lambda x: x["answer"]).alias("answers"))
    return batches.select("batch", "ids", "sizes", "blob").join(listed, "batch", "left")


def per_document(batches: DataFrame, finish: Callable[[Batch, list[bytes]], pa.RecordBatch], schema: str) -> DataFrame:
    """Rows made from each batch and the answers to its last questions."""

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrow:
            for row in rows.to_pylist():
                yield finish(Batch.read(row["ids"], row["sizes"], row["blob"]), row["answers"] or [])

    return batches.select("ids", "sizes", "blob", "answers").mapInArrow(run, schema)
