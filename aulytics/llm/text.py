"""Vectorised word and hash kernels over Arrow string columns.

The functions work on the UTF-8 bytes of many documents at once, so a task
spends its time in numpy rather than in per-document Python.  Words are runs
of anything but ASCII white space (space, tab, newline, vertical tab, form
feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Documents are processed in slices of about this many bytes.
SLICE_BYTES = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INV = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that all bits depend on all input bits."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_powers = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["n"] < n:
        up, down = np.full(n, _BASE, _U), np.full(n, _BASE_INV, _U)
        up[0] = down[0] = 1
        _powers.update(n=n, up=np.multiply.accumulate(up), down=np.multiply.accumulate(down))
    return _powers["up"], _powers["down"]


@dataclass
class TextSlice:
    """Some documents' bytes: document i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hash(self, lower: bool) -> np.ndarray:
        """Running polynomial sums; see :meth:`span_hash`."""
        data = LOWER[self.data] if lower else self.data
        up, _ = _power_tables(len(data) + 1)
        out = np.zeros(len(data) + 1, _U)
        np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=out[1:])
        return out

    @staticmethod
    def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans, equal for equal contents wherever they stand."""
        _, down = _power_tables(len(sums))
        return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(_U))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end (exclusive) and document of every word, in text order."""
        n = len(self.data)
        if not n:
            none = np.zeros(0, np.int64)
            return none, none, none
        solid = ~SPACE[self.data]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.empty(n, bool)
        before[0], before[1:] = False, solid[:-1]
        start = np.flatnonzero(solid & (~before | edge[:n]))
        after = np.empty(n, bool)
        after[-1], after[:-1] = False, solid[1:]
        end = np.flatnonzero(solid & (~after | edge[1:])) + 1
        return start, end, self.doc_of(start)

    def doc_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, position, side="right") - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole documents; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, body = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield TextSlice(i, data[offsets[i] : offsets[j]], (offsets[i : j + 1] - offsets[i]).astype(np.int64))
        i = j


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = np.zeros(n, _U)
    for k in range(size):
        out = (out ^ values[k : k + n]) * _U(0xD6E8FEB86659FD93)
        out ^= out >> _U(29)
    return mix(out)
