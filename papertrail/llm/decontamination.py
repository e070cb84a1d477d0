"""Benchmark decontamination: documents that hold a benchmark item, word for word or edited.

Texts are compared as plain letters: lower case, words with one space between
them. From each word of an item, and of every document, a random walk (the CGK
embedding) reads on: at each step it emits the current character, and a random
bit of that character and step says whether to move on. Two texts a few edits
apart fall back into step, so edit distance becomes Hamming distance.
Bit-sampling LSH then compares a few sampled steps, again and again with other
walks. Where several walks of an item agree with a document, as far apart there
as in the item, an item-sized window is checked by exact edit distance, so the
result has no false matches.

The benchmark is the query set: it goes to the tasks in blocks of bounded
size, each compared with all documents, and no document is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.hashing import mix
from papertrail.tables import load_table

_U = np.uint64

#: Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 8 << 20


@dataclass(frozen=True)
class Walks:
    """How items with at least ``least`` words are looked up.

    A walk has ``steps`` steps, of which a key compares ``sampled``. A match
    needs one agreeing walk for every ``for_one`` of the item's, and two at
    least. With the given ``repeats`` that finds over nine in ten copies with
    a fifth of their characters edited.
    """

    least: int
    steps: int
    sampled: int
    for_one: int
    repeats: int


#: Longest items first. Items with too few words for any are compared with every place of every text.
WALKS = (Walks(14, 12, 7, 8, 5), Walks(8, 10, 6, 5, 8))
#: Characters of the runs that tell most unlike texts apart without working out their distance.
RUN = 4
#: Bytes by which edits may move two walks of one item against each other.
NEAR = 16
#: Bytes of text that are worked on at once; a longer text is one piece.
_CHUNK = 1 << 20
_SPACE = 0x20


def _plain_bytes() -> np.ndarray:
    """For each byte what it counts as: letters in lower case, digits and bytes beyond ASCII as they are, others as space."""
    return np.array([b if b >= 128 or chr(b).isalnum() else _SPACE for b in bytes(range(256)).lower()], np.uint8)


_PLAIN = _plain_bytes()


@dataclass(frozen=True)
class PlainTexts:
    """Texts as plain letters, one after the other: text ``i`` is ``data[first[i] : first[i + 1]]`` and ends with a space."""

    data: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(texts: list[bytes]) -> PlainTexts:
        data = _PLAIN[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
        ends = np.cumsum([len(t) + 1 for t in texts])
        keep = data != _SPACE
        # The space after a word stays, and the last one of each text.
        keep[1:] |= keep[:-1].copy()
        keep[ends - 1] = True
        return PlainTexts(data[keep], np.concatenate(([0], np.cumsum(keep)[ends - 1])))

    def starts(self) -> np.ndarray:
        """Where words start. Scripts without spaces have one at every character."""
        opens = np.ones(len(self.data), bool)
        opens[1:] = self.data[:-1] == _SPACE
        return np.flatnonzero((opens | (self.data >= 0xE3)) & (self.data != _SPACE))

    def text(self, first: int, end: int) -> str:
        return self.data[max(first, 0) : end].tobytes().decode("utf-8", "ignore").strip()


def walk_keys(data: np.ndarray, starts: np.ndarray, walks: Walks, repeat: int) -> np.ndarray:
    """One LSH key for the walk from every start. Past the end of the data there is only space."""
    rng, last = np.random.default_rng(repeat), walks.steps - 1
    compared = {0, last, *rng.choice(np.arange(1, last), walks.sampled - 2, replace=False).tolist()}
    coins = rng.integers(0, 2, (walks.steps, 256), np.int32)
    padded, at = np.append(data, np.full(walks.steps, _SPACE, np.uint8)), starts.astype(np.int32)
    key = np.zeros(len(starts), _U)
    for step in range(walks.steps):
        seen = padded[at]
        if step in compared:
            key = key * _U(257) + seen
            # No character is compared twice.
            at = at + 1
        else:
            at = at + coins[step][seen]
    return mix(key)


def edit_distance_within(item: str, text: str) -> int:
    """Fewest character edits that turn ``item`` into some part of ``text`` (bit-parallel, one step a character)."""
    size, masks = len(item), defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = full, 0, size, size
    for c in text:
        match = masks.get(c, 0)
        zero = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (full & ~(zero | plus)), plus & zero
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(zero | up)), up & zero
    return best


def runs_of(text: str) -> list[str]:
    """All runs of ``RUN`` characters."""
    return [text[i : i + RUN] for i in range(len(text) - RUN + 1)]


class ItemIndex:
    """The LSH keys of a block of benchmark items, and what is needed to check a match."""

    def __init__(self, items: list[tuple[int | None, str]], max_edit_share: float) -> None:
        self.ids = [i for i, _ in items]
        plain = PlainTexts.of([text.encode() for _, text in items])
        self.texts = [plain.text(*span) for span in zip(plain.first[:-1], plain.first[1:], strict=True)]
        self.sizes, self.runs = np.diff(plain.first), [runs_of(t) for t in self.texts]
        self.allowed = [int(max_edit_share * len(t)) for t in self.texts]
        starts = plain.starts()
        owner = np.searchsorted(plain.first, starts, "right") - 1
        words = np.bincount(owner, minlength=len(items))
        self.short = [n for n, t in enumerate(self.texts) if t and words[n] < WALKS[-1].least]
        self.agreeing, self.tables, above = np.full(len(items), 2), [], np.inf
        for walks in WALKS:
            chosen = (words >= walks.least) & (words < above)
            self.agreeing[chosen] = np.maximum(2, words[chosen] // walks.for_one)
            self.tables += [self._table(plain, starts[chosen[owner]], walks, r) for r in range(walks.repeats) if chosen.any()]
            above = walks.least

    def _table(self, plain: PlainTexts, starts: np.ndarray, walks: Walks, repeat: int) -> tuple:
        """Sorted keys, the item and the place in it of each, and which values their low bits have."""
        keys = walk_keys(plain.data, starts, walks, repeat)
        owner, order = np.searchsorted(plain.first, starts, "right") - 1, np.argsort(keys, kind="stable")
        low = np.zeros(1 << 20, bool)
        low[(keys & _U(0xFFFFF)).astype(np.int64)] = True
        return walks, repeat, keys[order], owner[order], (starts - plain.first[owner])[order], low

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(text, item, edits)`` for every text that holds an item."""
        plain = PlainTexts.of(texts)
        near = self._near(plain) if self.tables else []
        best: dict[tuple[int, int], int] = {}
        checked: dict[tuple[int, int], int] = {}
        for row, item, place in near:
            # Places come in order; one that the last window took in needs no window of its own.
            if best.get((row, item)) == 0 or place <= checked.get((row, item), -1):
                continue
            slack = self.allowed[item] + NEAR
            checked[row, item] = place + NEAR // 2
            first, end = max(place - slack, plain.first[row]), min(place + self.sizes[item] + slack, plain.first[row + 1])
            self._check(best, row, item, plain.text(first, end))
        for row in range(len(texts)) if self.short else ():
            text = plain.text(*plain.first[row : row + 2])
            for item in self.short:
                self._check(best, row, item, text)
        yield from ((row, item, edits) for (row, item), edits in best.items())

    def _check(self, best: dict[tuple[int, int], int], row: int, item: int, text: str) -> None:
        # Each edit spoils at most RUN runs of the item; the others must be in the text.
        runs, there = self.runs[item], set(runs_of(text))
        if sum(map(there.__contains__, runs)) < len(runs) - RUN * self.allowed[item]:
            return
        edits = edit_distance_within(self.texts[item], text)
        if edits <= self.allowed[item]:
            best[row, item] = min(edits, best.get((row, item), edits))

    def _near(self, plain: PlainTexts) -> list[tuple[int, int, int]]:
        """``(text, item, where the item would start)`` for all places where enough walks agree with the item's."""
        starts, hits = plain.starts(), []
        for walks, repeat, known, owner, offset, low in self.tables:
            keys = walk_keys(plain.data, starts, walks, repeat)
            maybe = np.flatnonzero(low[(keys & _U(0xFFFFF)).astype(np.int64)])
            first, end = (np.searchsorted(known, keys[maybe], side) for side in ("left", "right"))
            count = end - first
            which = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            at = np.repeat(starts[maybe], count)
            hits.append(np.stack([np.searchsorted(plain.first, at, "right") - 1, owner[which], at - offset[which], at]))
        # A walk that agrees in several repeats counts once.
        row, item, place, at = found = np.concatenate(hits, axis=1)
        row, item, place, at = found[:, np.lexsort((at, place, item, row))]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (place[1:] != place[:-1]) | (at[1:] != at[:-1])
        row, item, place = row[new], item[new], place[new]
        here = np.arange(len(row))
        last = here + self.agreeing[item] - 1
        here, last = here[last < len(row)], last[last < len(row)]
        near = here[(row[last] == row[here]) & (item[last] == item[here]) & (place[last] - place[here] <= NEAR)]
        return list(zip(row[near].tolist(), item[near].tolist(), place[near].tolist(), strict=True))


def _chunks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column in pieces of about a megabyte, each with the number of its first row. Nulls are empty."""
    first, texts, held = 0, [], 0
    for row, text in enumerate(column.cast(pa.binary())):
        texts.append(text.as_py() or b"")
        held += len(texts[-1])
        if held >= _CHUNK:
            yield first, texts
            first, texts, held = row + 1, [], 0
    if texts:
        yield first, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.2) -> DataFrame:
    """``(doc_id, item_id, edits, item_chars)``: the documents that hold a benchmark item.

    An item is held if at most ``max_edit_share`` of its characters must be
    edited to turn it into some part of the document; case, punctuation and
    white space do not count. Items of eight words or more are looked up by
    random walks (see ``Walks`` for what these find). Shorter ones are searched
    for without loss, which takes much longer; an item of a word or two is in
    most texts, so leave such items out of a benchmark. Null texts hold
    nothing; items that are null or have no letters are held by nothing. A null
    ``item_id`` or ``doc_id`` stays null. Rows that repeat a ``doc_id`` are
    searched each; the result has one row per document and item.
    """
    spark = docs.sparkSession
    texts = benchmark.filter("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS)
    schema = "doc_id long, item_id long, edits int, item_chars int"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, max_edit_share)
            for batch in batches:
                ids, hits = batch.column(0).to_pylist(), []
                for first, texts in _chunks(batch.column(1)):
                    hits += [(ids[first + row], index.ids[n], edits, len(index.texts[n])) for row, n, edits in index.matches(texts)]
                columns = list(zip(*hits, strict=True)) or [[]] * 4
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "edits", "item_chars"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("item_chars").alias("item_chars"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return find_leaks(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
