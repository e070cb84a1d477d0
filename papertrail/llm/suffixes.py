"""Byte-level deduplication: strings that an earlier document already holds are removed.

Equal strings are found by sorting suffixes, with the column-wise construction
for many documents: start at the last column, and in each round put one more
symbol before every document's suffix. The sorted order of the longer suffixes
follows from that of the shorter ones by one stable pass over the new symbols,
and their common prefixes from the minimum between neighbours, so no two
strings are ever compared.

The construction needs short documents and one place for all that could be
equal. Both come from minimizers: among the places inside a string, the one
whose next few bytes hash lowest is the same wherever the string stands. Short
segments are cut around these places, segments with the same minimizer meet in
one task, and equal strings stand in the same column of their segments. A
first exchange of the minimizers alone leaves out those that only one document
has, which is most of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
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
    per_document,
    range_cuts,
    store_batches,
)
from papertrail.llm.hashing import mix
from papertrail.tables import load_table

_U = np.uint64
_ODD = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20

SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>"


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours, by doubling; shorter by ``size - 1``."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive bytes, put together from hashes of twice as many bytes each time."""
    part, width, out, done = mix(data.astype(_U) + _U(1)), 1, None, 0
    while width <= size:
        if size & width:
            out = part if out is None else out[: len(part) - done] * _U(pow(_ODD, width, 1 << 64)) + part[done:]
            done += width
        part, width = part[:-width] * _U(pow(_ODD, width, 1 << 64)) + part[width:], 2 * width
    return mix(out[: len(data) - size + 1])


def minimizers(data: np.ndarray, offsets: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the minimizers of all strings of ``size`` bytes inside one document."""
    if len(data) < size:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    span, hashes = size - gram + 1, gram_hashes(data, gram)
    lowest = _slide(hashes, span, np.minimum)
    for end in offsets[1:-1].tolist():
        lowest[max(0, end - size + 1) : end] = 0
    edge = np.zeros(span - 1, _U)
    at = np.flatnonzero(_slide(np.concatenate((edge, lowest, edge)), span, np.maximum) == hashes)
    # Minimizers are low by choice; scrambled again, they spread over all key ranges.
    return at, mix(hashes[at] ^ _U(_ODD))


def column_wise_matches(segments: np.ndarray, left: np.ndarray, right: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """For each segment, a bit for each column: does a smaller document have the ``size`` symbols from there on?

    ``segments`` has a row for each column. Only symbols in columns ``left``
    up to ``right`` belong to a segment.
    """
    columns, count = segments.shape
    order, common = np.arange(count), np.zeros(count + 1, np.uint8)
    found = np.zeros(count, _U)
    for column in range(columns - 1, -1, -1):
        symbols = segments[column][order]
        step = np.argsort(symbols, kind="stable")
        order, symbols = order[step], symbols[step]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        longer = np.zeros(count + 1, np.uint8)
        if len(same):
            between = np.column_stack((step[same - 1] + 1, step[same] + 1)).ravel()
            longer[same] = np.minimum(np.minimum.reduceat(common, between)[::2], size - 1) + 1
        common = longer
        if column <= columns - size:
            inside = (left[order] <= column) & (column + size <= right[order])
            holder = np.where(inside, doc[order], np.iinfo(np.int64).max)
            opens = np.flatnonzero(common[:count] < size)
            first = np.repeat(np.minimum.reduceat(holder, opens), np.diff(np.append(opens, count)))
            found[order[inside & (first < holder)]] |= _U(1 << column)
    return found


@dataclass(frozen=True)
class Substrings:
    """The questions and answers of both exchanges, for strings of ``size`` bytes with minimizers of ``gram`` bytes."""

    size: int
    gram: int
    parts: int

    @property
    def reach(self) -> int:
        """How far before its minimizer a string may begin."""
        return self.size - self.gram

    def places(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A batch's bytes, where its documents begin, and the places and hashes of its minimizers."""
        offsets = np.frombuffer(batch.texts.buffers()[1], np.int64)
        data = np.frombuffer(batch.texts.buffers()[2] or b"", np.uint8)
        at, keys, row = [np.zeros(0, np.int64)], [np.zeros(0, _U)], 0
        while row < len(offsets) - 1:
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
            here = offsets[row : to + 1]
            found = minimizers(data[here[0] : here[-1]], here - here[0], self.size, self.gram)
            at.append(found[0] + here[0])
            keys.append(found[1])
            row = to
        return data, offsets, np.concatenate(at), np.concatenate(keys)

    def ask_minimizers(self, batch: Batch, _: list[bytes]) -> Iterator[Question]:
        _, offsets, at, keys = self.places(batch)
        distinct, which = np.unique(keys, return_inverse=True)
        doc = np.searchsorted(offsets, at, "right") - 1
        yield from ask_shared(distinct, self.parts, np.ones(len(distinct), bool), in_two_documents(which, doc, len(distinct)))

    def _segments(self, batch: Batch, answers: list[bytes]) -> tuple[np.ndarray, ...]:
        """Distinct segments around shared minimizers, by minimizer; and for each place its segment and document."""
        data, offsets, at, keys = self.places(batch)
        distinct, which = np.unique(keys, return_inverse=True)
        shared = answered_bits(distinct, self.parts, answers)[which]
        at, keys = at[shared], keys[shared]
        doc = np.searchsorted(offsets, at, "right") - 1
        left = np.maximum(self.reach - (at - offsets[doc]), 0).astype(np.uint8)
        right = (self.reach + np.minimum(offsets[doc + 1] - at, self.size)).astype(np.uint8)
        columns = np.zeros((self.reach + self.size, len(at)), np.uint8)
        whole = left.astype(_U) * _U(256) + right.astype(_U)
        for column in range(len(columns)):
            inside = (left <= column) & (column < right)
            columns[column, inside] = data[at[inside] + column - self.reach]
            whole = whole * _U(_ODD) + columns[column] + _U(1)
        order = np.lexsort((whole, keys))
        opens = np.concatenate(([True], (keys[order][1:] != keys[order][:-1]) | (whole[order][1:] != whole[order][:-1])))[: len(at)]
        segment = np.zeros(len(at), np.int64)
        segment[order] = np.cumsum(opens) - 1
        first = order[opens]
        return at, doc, segment, keys[first], columns[:, first], left[first], right[first], doc[first]

    def ask_segments(self, batch: Batch, answers: list[bytes]) -> Iterator[Question]:
        _, _, _, keys, columns, left, right, holder = self._segments(batch, answers)
        yield keep_answers(answers)
        cuts, packer = range_cuts(keys, self.parts), zstandard.ZstdCompressor(level=3)
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                rows = np.ascontiguousarray(columns[:, a:b].T)
                yield part, packer.compress(rows.tobytes()), left[a:b].tobytes() + right[a:b].tobytes(), packer.compress(batch.ids[holder[a:b]].tobytes())

    def answer_segments(self, segments: list[bytes], sides: list[bytes], docs: list[bytes]) -> list[bytes]:
        if not any(segments):
            return docs
        unpack, width = zstandard.ZstdDecompressor(), self.reach + self.size
        columns = np.ascontiguousarray(np.frombuffer(b"".join(map(unpack.decompress, segments)), np.uint8).reshape(-1, width).T)
        edges = [np.frombuffer(x, np.uint8).reshape(2, -1) for x in sides]
        left, right = np.concatenate(edges, axis=1).astype(np.int64)
        doc = np.frombuffer(b"".join(map(unpack.decompress, docs)), np.int64)
        found = column_wise_matches(columns, left, right, doc, self.size).astype(np.uint32 if self.reach < 32 else _U)
        return [x.tobytes() for x in np.split(found, np.cumsum([e.shape[1] for e in edges])[:-1])]

    def finish(self, batch: Batch, answers: list[bytes]) -> pa.RecordBatch:
        earlier, answers = kept_answers(answers)
        at, doc, segment, _, _, left, right, holder = self._segments(batch, earlier)
        bits = np.frombuffer(b"".join(answers), np.uint32 if self.reach < 32 else _U)[segment]
        again = batch.ids[doc] > batch.ids[holder[segment]]
        offsets, data = np.frombuffer(batch.texts.buffers()[1], np.int64), np.frombuffer(batch.texts.buffers()[2] or b"", np.uint8)
        starts = np.zeros(len(data), bool)
        for column in range(self.reach + 1):
            inside = (left[segment] <= column) & (column + self.size <= right[segment])
            hit = inside & (again | ((bits >> column) & 1 > 0))
            starts[at[hit] + column - self.reach] = True
        depth = np.zeros(len(data) + 1, np.int32)
        places = np.flatnonzero(starts)
        depth[places] += 1
        depth[places + self.size] -= 1
        gone, out = np.cumsum(depth[:-1]) > 0, []
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            here = gone[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], here.view(np.int8), [0])))).tolist()
            spans = [{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2], strict=True)]
            kept = data[a:b][~here] if spans else data[a:b]
            out.append((int(batch.ids[i]), b - a, b - a - len(kept), len(spans), hashlib.sha256(kept.tobytes()).hexdigest(), spans))
        types = (*[pa.int64()] * 4, pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        arrays = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def repeated_strings(docs: DataFrame, size: int = 50, gram: int = 20, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """What each document keeps once strings of ``size`` bytes or more from earlier documents are removed.

    A byte of the UTF-8 text goes if some ``size`` consecutive bytes that
    cover it also stand in a document with a smaller ``doc_id``. Strings are
    judged on the texts as given, not on what is left, and never reach over
    two documents. Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``
    (of the bytes kept) and ``removed``, the removed spans. Null texts are
    empty; rows that repeat a ``doc_id`` do not remove each other's bytes; an
    empty table gives no rows.
    """
    if not 0 < size - gram < 64 or size > 127:
        raise ValueError("size may be up to 127, and gram less by 1 to 63")
    batches = store_batches(docs, batch_bytes)
    how = Substrings(size, gram, key_ranges(batches))
    shared = deliver(batches, answer(ask(batches, how.ask_minimizers), answer_shared))
    matched = deliver(batches, answer(ask(shared, how.ask_segments), how.answer_segments))
    return per_document(matched, how.finish, SCHEMA)


def byte_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the strings of 50 bytes or more that an earlier document has."""
    return repeated_strings(load_table(spark, sf_dir, "documents"))
