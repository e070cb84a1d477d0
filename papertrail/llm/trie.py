"""A bigram trie in Elias-Fano levels, mapped from disk and searched by whole arrays of keys."""

from __future__ import annotations

import os

import numpy as np

_U = np.uint64

#: Steps of the quantised probabilities to each halving. Code 0 means that the n-gram is not there.
STEPS = 8


def _mapped(folder: str, name: str, data: np.ndarray) -> np.ndarray:
    """Write an array into ``folder`` and map it from there."""
    path = os.path.join(folder, f"{name}.npy")
    np.save(path, data)
    return np.load(path, mmap_mode="r" if data.size else None)


class EliasFano:
    """A rising sequence of distinct integers under ``limit``: high parts in unary, low parts as whole bytes."""

    def __init__(self, values: np.ndarray, limit: int, folder: str, name: str) -> None:
        self.size, self.low_bytes = len(values), 0
        while limit >> (8 * self.low_bytes) > 8 * self.size + 1024:
            self.low_bytes += 1
        self.shift = _U(8 * self.low_bytes)
        unary = np.zeros((limit >> (8 * self.low_bytes)) + self.size + 2, np.uint8)
        unary[(values >> self.shift).astype(np.int64) + np.arange(self.size)] = 1
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]
        self.bits, self.high = len(unary), _mapped(folder, f"{name}-high", np.packbits(unary))
        self.low = _mapped(folder, f"{name}-low", np.ascontiguousarray(low))

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.bits))
        return ((ones - np.arange(self.size)).astype(_U) << self.shift) | self._lows()

    def _lows(self) -> np.ndarray:
        padded = np.zeros((self.size, 8), np.uint8)
        padded[:, : self.low_bytes] = self.low
        return padded.view("<u8").ravel()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key's successor (the first value not below it), and whether that is the key itself."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.bits) == 0)
        starts = np.concatenate(([0], zeros - np.arange(len(zeros))))
        high, low, lows = (keys >> self.shift).astype(np.int64), keys & ((_U(1) << self.shift) - _U(1)), self._lows()
        a, b = starts[high], starts[high + 1]
        end, left = b.copy(), np.flatnonzero(a < b)
        while len(left):
            middle = (a[left] + b[left]) // 2
            below = lows[middle] < low[left]
            a[left[below]], b[left[~below]] = middle[below] + 1, middle[~below]
            left = left[a[left] < b[left]]
        same = a < end
        same[same] = lows[a[same]] == low[same]
        return a, same


class BigramTrie:
    """Two levels: context words, and under each the words that follow it, with quantised probabilities.

    Followers are numbered within this trie and stored relative to their
    context (context number times vocabulary, plus word number), so the whole
    level is one rising sequence and a follower is found by one successor
    search. The rising pointers of the contexts say where their followers begin.

    ``contexts`` are sorted hashes; ``owner``, ``words`` and ``counts`` are the
    distinct pairs by context number, then word, and how often each was seen.
    """

    def __init__(
        self, contexts: np.ndarray, owner: np.ndarray, words: np.ndarray, counts: np.ndarray, discount: float, folder: str
    ) -> None:
        self.contexts = EliasFano(contexts, 1 << 64, folder, "contexts")
        vocabulary, number = np.unique(words, return_inverse=True)
        self.words = EliasFano(vocabulary, 1 << 64, folder, "words")
        self.span = len(vocabulary) + 1
        self.followers = EliasFano(owner.astype(_U) * _U(self.span) + number.astype(_U), (len(contexts) + 1) * self.span, folder, "followers")
        starts = np.searchsorted(owner, np.arange(len(contexts) + 1)) + np.arange(len(contexts) + 1)
        self.pointers = EliasFano(starts.astype(_U), int(starts[-1]) + 1, folder, "pointers")
        totals = np.bincount(owner, counts, len(contexts))
        self.totals = _mapped(folder, "totals", totals.astype(np.uint64))
        # Rounded down, so that a context's probabilities never add up to more than one.
        codes = 1 + np.ceil(-np.log2((counts - discount) / totals[owner]) * STEPS)
        self.codes = _mapped(folder, "codes", np.minimum(codes, 255).astype(np.uint8))

    def context_counts(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each context was seen, and with how many different followers; 0 if never."""
        place, known = self.contexts.find(contexts)
        kinds = np.diff(self.pointers.values().astype(np.int64)) - 1
        totals, fans = np.zeros(len(contexts), np.uint64), np.zeros(len(contexts), np.uint32)
        totals[known], fans[known] = self.totals[place[known]], kinds[place[known]]
        return totals, fans

    def probability_codes(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The quantised probability of each word after its context; 0 if the pair was never seen."""
        (owner, known), (number, spoken) = self.contexts.find(contexts), self.words.find(words)
        out, asked = np.zeros(len(words), np.uint8), np.flatnonzero(known & spoken)
        place, found = self.followers.find(owner[asked].astype(_U) * _U(self.span) + number[asked].astype(_U))
        out[asked[found]] = self.codes[place[found]]
        return out
