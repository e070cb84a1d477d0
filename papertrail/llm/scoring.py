"""Scoring texts with a smoothed n-gram model learned from the corpus itself.

The model is a bigram model with absolute discounting over an add-one unigram
model. It is as large as the corpus is varied, so it is never in one place:
each task builds the Elias-Fano trie of one range of context words from what
every batch of documents has counted, and answers the pairs that the batches
ask about from it. A batch gets back one byte for each distinct word pair and
the counts of each distinct word, which is all it needs to score its texts.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.exchange import (
    BATCH_BYTES,
    Batch,
    Question,
    answer,
    ask,
    deliver,
    key_ranges,
    per_document,
    range_cuts,
    store_batches,
)
from papertrail.llm.hashing import WordHasher
from papertrail.llm.trie import STEPS, BigramTrie
from papertrail.runtime import reliable_checkpoint
from papertrail.tables import load_table

_U = np.uint64
#: Stands for the end of a text, and for the beginning as a context.
END = _U(0x5851F42D4C957F2D)
DISCOUNT = 0.75
#: Word pairs looked up in one search of a trie, whichever batches ask for them.
_LOOKUPS = 1 << 21
_HASHER: list[WordHasher] = []

SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def is_held_out(ids: np.ndarray, folds: int, fold: int) -> np.ndarray:
    """Whether a document is kept from learning: the CRC-32 of its id as text, modulo ``folds``, is ``fold``."""
    return np.array([zlib.crc32(str(i).encode()) % folds == fold for i in ids.tolist()], bool)


@dataclass(frozen=True)
class Pairs:
    """A batch's tokens as distinct words and distinct (context, word) pairs, both sorted."""

    doc: np.ndarray
    words: np.ndarray
    word_of: np.ndarray
    pairs: np.ndarray
    pair_of: np.ndarray

    @staticmethod
    def of(batch: Batch) -> Pairs:
        if not _HASHER:
            _HASHER.append(WordHasher(fold_case=True))
        hashes, sizes = [], []
        for chunk in _HASHER[0].words(batch.texts):
            ends = chunk.first[1:]
            hashes.append(np.insert(chunk.hashes, ends, END))
            sizes.append(np.diff(chunk.first) + 1)
        doc = np.repeat(np.arange(len(batch.ids)), np.concatenate(sizes))
        words, word_of = np.unique(np.concatenate(hashes), return_inverse=True)
        # The token before a text's first one is the end of the text before it, or of the last text.
        pairs, pair_of = np.unique(np.roll(word_of, 1) * len(words) + word_of, return_inverse=True)
        return Pairs(doc, words, word_of, pairs, pair_of)


def _join(*arrays: np.ndarray) -> bytes:
    return b"".join(len(a).to_bytes(8, "little") + a.tobytes() for a in arrays)


def _split(data: bytes, *types: type) -> list[np.ndarray]:
    out, at = [], 0
    for kind in types:
        count = int.from_bytes(data[at : at + 8], "little")
        out.append(np.frombuffer(data, kind, count, at + 8))
        at += 8 + out[-1].nbytes
    return out


@dataclass(frozen=True)
class BigramModel:
    parts: int
    folds: int
    fold: int
    tokens: int = 0
    vocabulary: int = 0

    def ask_pairs(self, batch: Batch, _: list[bytes]) -> Iterator[Question]:
        """By range of context words: the contexts, the words after each, and the counts of the learning texts."""
        found = Pairs.of(batch)
        learned = ~is_held_out(batch.ids, self.folds, self.fold)
        counts = np.bincount(found.pair_of, learned[found.doc], len(found.pairs)).astype(np.uint32)
        cuts = range_cuts(found.words, self.parts)
        at = np.searchsorted(found.pairs, np.arange(len(found.words) + 1) * len(found.words))
        # Five bytes tell a word apart from the others after its context.
        short = (found.words >> _U(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                pairs = slice(at[a], at[b])
                after = np.ascontiguousarray(short[found.pairs[pairs] % len(found.words)])
                yield part, _join(found.words[a:b], np.diff(at[a : b + 1]).astype(np.uint32)), after.tobytes(), counts[pairs].tobytes()

    @staticmethod
    def answer_pairs(contexts: list[bytes], words: list[bytes], counts: list[bytes]) -> list[bytes]:
        """Build the trie of this range and look up every batch's contexts and pairs in it.

        Each answer begins with the range's number of learned tokens and of
        distinct learned words.
        """
        asked = [_split(c, _U, np.uint32) for c in contexts]
        after = []
        for data in words:
            wide = np.zeros((len(data) // 5, 8), np.uint8)
            wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
            after.append(wide.view("<u8").ravel())
        context, fan = (np.concatenate(x) for x in zip(*asked, strict=True))
        before, after = np.repeat(context, fan), np.concatenate(after)
        seen = np.concatenate([np.frombuffer(c, np.uint32) for c in counts])
        owner, word, seen = before[seen > 0], after[seen > 0], seen[seen > 0]
        order = np.lexsort((word, owner))
        owner, word, seen = owner[order], word[order], seen[order]
        opens = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])))[: len(owner)])
        seen = np.add.reduceat(seen.astype(np.int64), opens) if len(opens) else np.zeros(0, np.int64)
        known, number = np.unique(owner[opens], return_inverse=True)
        with tempfile.TemporaryDirectory() as folder:
            trie = BigramTrie(known, number, word[opens], seen, DISCOUNT, folder)
            head = np.array([seen.sum(), len(known)], ">i8").tobytes()
            blocks = [slice(i, i + _LOOKUPS) for i in range(0, len(after), _LOOKUPS)]
            codes = np.concatenate([trie.probability_codes(before[b], after[b]) for b in blocks])
            totals, kinds = trie.context_counts(context)
        contexts_to = np.cumsum([len(c) for c, _ in asked])[:-1]
        pairs_to = np.cumsum([int(n.sum()) for _, n in asked])[:-1]
        split = zip(np.split(totals, contexts_to), np.split(kinds, contexts_to), np.split(codes, pairs_to), strict=True)
        return [head + _join(*answers) for answers in split]

    def finish(self, batch: Batch, answers: list[bytes]) -> pa.RecordBatch:
        found = Pairs.of(batch)
        parts = [_split(a[16:], np.uint64, np.uint32, np.uint8) for a in answers]
        total, kinds, codes = (np.concatenate(c) for c in zip(*parts, strict=True))
        single = (total + 1.0) / (self.tokens + self.vocabulary + 1.0)
        context, word = np.divmod(found.pairs, len(found.words))
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        direct = np.where(codes > 0, 2.0 ** (-(codes - 1.0) / STEPS), 0.0)
        pair = np.log10(direct + left[context] * single[word])

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(found.doc, values, len(batch.ids))

        columns = [
            pa.array(batch.ids),
            pa.array(is_held_out(batch.ids, self.folds, self.fold)),
            pa.array(np.bincount(found.doc, minlength=len(batch.ids)), pa.int64()),
            pa.array(summed(total[found.word_of] > 0).astype(np.int64)),
            pa.array(np.full(len(batch.ids), self.tokens, np.int64)),
            pa.array(summed(np.log10(single)[found.word_of])),
            pa.array(summed(pair[found.pair_of])),
        ]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])


def score_texts(docs: DataFrame, folds: int = 7, fold: int = 2, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The log10 probability of each whole text under a bigram model of the corpus.

    One fold of the documents, chosen by id, is held out from learning.
    Tokens are words with A to Z in lower case, and an end after each text, so
    a null or empty text has one token. Returns, for each row of ``docs``,
    ``doc_id, held_out, n_tokens, n_known`` (tokens that the learning texts
    have), ``train_tokens, base_score`` (the add-one unigram model alone) and
    ``score``. Reads ``doc_id`` and ``text`` only. Rows that repeat a
    ``doc_id`` count and are scored each; an empty table gives no rows.
    """
    batches = store_batches(docs, batch_bytes)
    parts = key_ranges(batches)
    answers = reliable_checkpoint(answer(ask(batches, BigramModel(parts, folds, fold).ask_pairs), BigramModel.answer_pairs))

    def number(at: int) -> Column:
        return F.conv(F.hex(F.substring("answer", at, 8)), 16, 10).cast("long")

    heads = answers.select("part", number(1).alias("tokens"), number(9).alias("words")).distinct()
    sums = heads.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    return per_document(deliver(batches, answers), BigramModel(parts, folds, fold, *sums).finish, SCHEMA)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from six sevenths of them."""
    return score_texts(load_table(spark, sf_dir, "documents"))
