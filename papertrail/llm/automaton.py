"""A suffix automaton of several word sequences: every run of words that stands in any of them."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

import numpy as np


class SuffixAutomaton:
    """States stand for runs of words that end at the same places; state 0 is the empty run.

    All sequences lie in one text, each followed by an end mark that equals no
    word, so no run reaches from one sequence into the next. ``longest`` is
    the length of a state's longest run and ``shorter`` the state of its
    longest suffix that ends at more places.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.longest, self.shorter, self._end = [0], [-1], [-1]
        last, at = 0, 0
        for sequence in sequences:
            for word in (*sequence, object()):
                last = self._extended(last, word, at)
                at += 1
        self._list_places()

    def _state(self, moves: dict[Hashable, int], longest: int, shorter: int, end: int) -> int:
        for column, value in zip((self.moves, self.longest, self.shorter, self._end), (moves, longest, shorter, end), strict=True):
            column.append(value)
        return len(self.moves) - 1

    def _extended(self, last: int, word: Hashable, end: int) -> int:
        """The state of the whole text so far after one more word."""
        new = self._state({}, self.longest[last] + 1, 0, end)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            self.shorter[new] = self._ending_here(last, word)
        return new

    def _ending_here(self, start: int, word: Hashable) -> int:
        """The state of just ``start``'s runs and ``word``, split off from longer runs if need be."""
        known = self.moves[start][word]
        if self.longest[known] == self.longest[start] + 1:
            return known
        split = self._state(dict(self.moves[known]), self.longest[start] + 1, self.shorter[known], -1)
        self.shorter[known] = split
        while start >= 0 and self.moves[start].get(word) == known:
            self.moves[start][word] = split
            start = self.shorter[start]
        return split

    def _list_places(self) -> None:
        """Put all end places into one array in which every state's places are a slice."""
        by_length = np.argsort(self.longest, kind="stable")[1:].tolist()
        count = [int(end >= 0) for end in self._end]
        for state in reversed(by_length):
            count[self.shorter[state]] += count[state]
        self._first, free = [0] * len(count), [0] * len(count)
        self._count, self._places = count, np.zeros(count[0], np.int64)
        for state in by_length:
            above = self.shorter[state]
            self._first[state] = free[state] = free[above]
            free[above] += count[state]
            if self._end[state] >= 0:
                self._places[free[state]] = self._end[state]
                free[state] += 1

    def places(self, state: int) -> list[int]:
        """Where the state's runs end, counting words and end marks over all sequences."""
        return self._places[self._first[state] : self._first[state] + self._count[state]].tolist()

    def find(self, run: Iterable[Hashable]) -> int:
        """The state of a run that stands in some sequence."""
        state = 0
        for word in run:
            state = self.moves[state][word]
        return state

    def matches(self, words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
        """``(position, length, state)`` of the longest known run ending at each word, where there is one."""
        moves, longest, shorter = self.moves, self.longest, self.shorter
        start, state, length = moves[0], 0, 0
        for at, word in enumerate(words):
            if not state:
                if word in start:
                    state, length = start[word], 1
                    yield at, 1, state
                continue
            while state and word not in moves[state]:
                state = shorter[state]
                length = longest[state]
            if word in moves[state]:
                state, length = moves[state][word], length + 1
                yield at, length, state
