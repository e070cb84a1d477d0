"""Finds license notices in whole texts, word for word or slightly changed.

All notices lie in one suffix automaton. Each text streams through it once,
which gives its matching statistics: for every word, the longest run ending
there that stands in some notice, and where it stands. Long runs that follow
each other in the text as in a notice are chained; a chain that covers nearly
all of the notice is a span. Names, years and small changes thus don't hide a
notice. Texts are never shuffled, and the time for a text grows with its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.automaton import SuffixAutomaton
from papertrail.llm.license_texts import NOTICES, PHRASES
from papertrail.llm.words import plain_words
from papertrail.tables import load_table

#: Shortest run of words that counts towards a notice, and words of the text that may stand between two of them.
MIN_RUN, MAX_GAP = 3, 30

_FOUND = pa.struct({"label": pa.string(), "first_word": pa.int64(), "end_word": pa.int64(), "covered": pa.float64()})
_SCHEMA = "doc_id long, n_words long, phrases array<struct<{0}>>, notices array<struct<{0}>>".format(
    "label string, first_word long, end_word long, covered double"
)


@dataclass
class _Chain:
    """Runs in the same order in a text and in a notice. Ends are exclusive."""

    first: int
    end: int
    notice_end: int
    words: int


class LicenseFinder:
    """The automaton of all phrases and notices, and how their words are found in a text."""

    def __init__(self, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]], min_covered: float) -> None:
        self.min_covered = min_covered
        self.labels = [label for label, _ in notices]
        sequences = [plain_words(text.encode()) for _, text in notices]
        self.sizes = [len(s) for s in sequences]
        named = [(label, plain_words(text.encode())) for label, text in phrases]
        self.automaton = SuffixAutomaton([*sequences, *(words for _, words in named)])
        #: For each word of the notices, which notice it is in and at which place; end marks and phrases are in none.
        self.places = [(n, at) for n, size in enumerate(self.sizes) for at in range(size + 1)]
        self._list_phrases(named)

    def _list_phrases(self, named: list[tuple[str, list[bytes]]]) -> None:
        """For each state, the phrases with which its runs end."""
        own: dict[int, list[tuple[int, str]]] = {}
        for label, words in named:
            own.setdefault(self.automaton.find(words), []).append((len(words), label))
        self.ending: dict[int, list[tuple[int, str]]] = {}
        for state in sorted(range(1, len(self.automaton.longest)), key=self.automaton.longest.__getitem__):
            ends = own.get(state, []) + self.ending.get(self.automaton.shorter[state], [])
            if ends:
                self.ending[state] = ends

    def find(self, words: list[bytes]) -> tuple[list[tuple], list[tuple]]:
        """``(label, first word, end, covered share)`` of every phrase, and of every notice that is covered."""
        phrases, chains = [], [[] for _ in self.sizes]
        last = (-1, 0, 0)
        for at, length, state in self.automaton.matches(words):
            if length > 1:
                phrases += [(label, at + 1 - size, at + 1, 1.0) for size, label in self.ending.get(state, ()) if size <= length]
            if last[1] >= MIN_RUN and (at > last[0] + 1 or length <= last[1]):
                self._chain(chains, *last)
            last = at, length, state
        if last[1] >= MIN_RUN:
            self._chain(chains, *last)
        return phrases, self._best(chains)

    def _chain(self, chains: list[list[_Chain]], at: int, length: int, state: int) -> None:
        """Append a longest run, wherever it stands in a notice, to the chain that it leads furthest."""
        for place in self.automaton.places(state):
            if place >= len(self.places):
                continue
            notice, notice_at = self.places[place]
            best = _Chain(at + 1 - length, at + 1, notice_at + 1, length)
            for before in reversed(chains[notice]):
                if before.end < at + 1 - length - MAX_GAP:
                    break
                twice = max(0, before.end - (at + 1 - length), before.notice_end - (notice_at + 1 - length))
                if before.notice_end <= notice_at and twice < length and before.words + length - twice > best.words:
                    best = _Chain(before.first, at + 1, notice_at + 1, before.words + length - twice)
            chains[notice].append(best)

    def _best(self, chains: list[list[_Chain]]) -> list[tuple]:
        """Chains that cover their notice. Where some overlap in the text, the one with most words stays."""
        covered = [
            (-c.words, -c.words / self.sizes[n], c.first, c.end, self.labels[n])
            for n, found in enumerate(chains)
            for c in found
            if c.words >= self.min_covered * self.sizes[n]
        ]
        taken: set[int] = set()
        spans = []
        for _, share, first, end, label in sorted(covered):
            if taken.isdisjoint(range(first, end)):
                taken.update(range(first, end))
                spans.append((label, first, end, -share))
        return sorted(spans, key=lambda s: s[1])


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_covered: float = 0.9,
) -> DataFrame:
    """``(doc_id, n_words, phrases, notices)`` for every row of ``docs``.

    ``phrases`` are found word for word, at every place. ``notices`` are found
    if at least ``min_covered`` of their words are there in order. Both are
    ``(label, text)`` pairs and come back as arrays of ``label``,
    ``first_word``, ``end_word`` (exclusive, words counted from 0) and
    ``covered``. Null texts are empty; texts without a license have empty
    arrays. Reads ``doc_id`` and ``text`` only; an empty table gives no rows.
    """
    phrases, notices = tuple(phrases), tuple(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(phrases, notices, min_covered)
        for batch in batches:
            counts, found = [], ([], [])
            for text in batch.column(1).cast(pa.binary()):
                words = plain_words(text.as_py())
                counts.append(len(words))
                for column, hits in zip(found, finder.find(words), strict=True):
                    column.append([dict(zip(_FOUND.names, hit, strict=True)) for hit in hits])
            columns = [batch.column(0), pa.array(counts, pa.int64()), *(pa.array(c, pa.list_(_FOUND)) for c in found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "notices"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCHEMA)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the licenses it names or carries.

    ``n_base``, ``first_word`` and ``last_word`` count and place the phrases.
    ``score`` is the largest share of a phrase or notice that the text has, 0
    without any.
    """
    places = F.col("phrases.first_word")
    covered = F.concat("phrases.covered", "notices.covered")

    def listed(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(covered), F.lit(0.0)).alias("score"),
    )
