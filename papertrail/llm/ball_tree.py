"""A ball tree over sparse vectors without negative entries, searched exactly for the largest inner products."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 64
#: How often the two halves of a ball are drawn anew, each time by which half's mean a row is nearer to.
HALVING_ROUNDS = 5
#: More than the share that rounding can take from a sum of up to a million products of doubles.
ROUNDING = 1e-9


@dataclass(frozen=True)
class SparseRows:
    """Row ``i`` has the entries ``starts[i]`` to ``starts[i + 1]`` of ``columns`` and ``values``, and at least one."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        entries = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return SparseRows(starts, self.columns[entries], self.values[entries])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Every row's inner product with a dense vector."""
        return np.add.reduceat(self.values * dense[self.columns], self.starts[:-1])

    def total(self, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values, width)


@dataclass
class BestRows:
    """The ``k`` rows with the highest scores so far; equal scores go to the smaller id."""

    k: int
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls, k: int) -> BestRows:
        return cls(k, np.zeros(0, np.int64), np.zeros(0, np.int64))

    def least(self) -> int:
        """What a row has to score at least to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        new = scores >= self.least()
        if new.any():
            ids, scores = np.concatenate((self.ids, ids[new])), np.concatenate((self.scores, scores[new]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


class BallTree:
    """Rows with whole-number values, halved again and again into balls around their means.

    No row of a ball has a larger inner product with a query than the ball's
    centre has, plus the ball's radius times the query's length. Of the query,
    only columns that some row of the ball has count for that. The bound is
    worked out in doubles and raised by more than their rounding error, so a
    ball that is passed over cannot hold a better row. Rows themselves are
    scored in whole numbers.
    """

    def __init__(self, ids: np.ndarray, rows: SparseRows, width: int) -> None:
        self.width = width
        order, self.balls, centres, radii = np.arange(len(ids)), [], [], []
        lengths = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts[:-1])
        as_doubles = SparseRows(rows.starts, rows.columns, rows.values.astype(float))
        waiting = [(0, len(ids))]
        # Balls are numbered as they are made; both halves of one are made together.
        for first, end in waiting:
            inside, squares = as_doubles.take(order[first:end]), lengths[order[first:end]]
            centre = inside.total(width) / (end - first)
            away = self._distances(inside, squares, centre, float(centre @ centre))
            centres.append(centre)
            radii.append(float(np.sqrt(away.max())))
            if end - first <= LEAF_ROWS:
                self.balls.append((first, end, 0))
                continue
            self.balls.append((first, end, len(waiting)))
            middle = (first + end) // 2
            order[first:end] = order[first:end][self._halved(inside, int(away.argmax()), middle - first)]
            waiting += [(first, middle), (middle, end)]
        self.centres, self.radii = np.array(centres).T.copy(), np.array(radii)
        self.ids, self.rows = ids[order], rows.take(order)

    def _distances(self, rows: SparseRows, squares: np.ndarray, point: np.ndarray, square: float) -> np.ndarray:
        """Squared distances from a point, rounded up."""
        return np.maximum(squares + square - 2 * rows.dot(point), 0) + ROUNDING * (squares + square)

    def _halved(self, rows: SparseRows, far: int, middle: int) -> np.ndarray:
        """Row numbers, the first ``middle`` of them more alike than a random half; ``far`` is an outlying row to start from."""
        towards = rows.take(np.array([far])).total(self.width)
        for _ in range(HALVING_ROUNDS):
            split = np.argpartition(-rows.dot(towards), middle)
            near, other = (rows.take(half).total(self.width) / len(half) for half in (split[:middle], split[middle:]))
            towards = near - other
        return split

    def search(self, query: np.ndarray, best: BestRows) -> None:
        """Add to ``best`` the rows with the largest sums over the columns that ``query`` lists, most promising ball first."""
        centres = self.centres[query]
        bounds = (centres.sum(axis=0) + self.radii * np.sqrt((centres > 0).sum(axis=0))) * (1 + ROUNDING)
        wanted = np.zeros(self.width, np.int64)
        wanted[query] = 1
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= best.least():
            first, end, halves = self.balls[heapq.heappop(waiting)[1]]
            if halves:
                for half in (halves, halves + 1):
                    heapq.heappush(waiting, (-bounds[half], half))
                continue
            entries = slice(self.rows.starts[first], self.rows.starts[end])
            hits = self.rows.values[entries] * wanted[self.rows.columns[entries]]
            best.add(self.ids[first:end], np.add.reduceat(hits, self.rows.starts[first:end] - self.rows.starts[first]))
