"""Words of many texts at once, as 64-bit hashes, computed with numpy on an Arrow batch's bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C13
_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all of them."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts. Text ``i`` has the words ``first[i]`` up to ``first[i + 1]``."""

    rows: range
    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, _U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


_KEPT: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of an odd base and of its inverse, modulo 2 to the 64th; kept for later calls."""
    if base not in _KEPT or len(_KEPT[base][0]) < count:
        _KEPT[base] = _powers(base, count), _powers(pow(base, -1, 1 << 64), count)
    up, down = _KEPT[base]
    return up[:count], down


class WordHasher:
    """Splits UTF-8 texts into words and hashes each one; equal words have equal hashes in every process.

    Words are runs of bytes other than ASCII white space. With
    ``letters_only`` all ASCII characters but letters and digits separate
    words too. With ``fold_case`` the letters A to Z count as a to z.
    """

    def __init__(self, fold_case: bool, letters_only: bool = False) -> None:
        self.values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.inside = np.ones(256, bool)
        self.inside[list(_SPACE)] = False
        if letters_only:
            self.inside[[b for b in range(128) if not chr(b).isalnum()]] = False

    def words(self, column: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[Words]:
        """The words of a string column, in chunks of whole texts of about ``chunk_bytes``. Nulls are empty."""
        column = pa.concat_arrays([column.cast(pa.large_binary()).fill_null(b"")])
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(column):
            to = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
            to = min(max(to, row + 1), len(column))
            yield self._chunk(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row], range(row, to))
            row = to

    def _chunk(self, data: np.ndarray, offsets: np.ndarray, rows: range) -> Words:
        size = len(data)
        up, down = powers(_BASE, max(size, 1))
        inside = self.inside[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = np.unique(offsets[(offsets > 0) & (offsets < size)])
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(size + 1, _U)
        np.cumsum(self.values[data] * up[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))
        return Words(rows, data, np.searchsorted(starts, offsets), starts, ends, hashes)
