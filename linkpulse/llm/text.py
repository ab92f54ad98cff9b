"""Vectorised word handling over Arrow string columns.

A word is a maximal run of characters other than space and the ASCII controls
9 to 13. All functions work on the UTF-8 bytes of a whole Arrow batch at once,
so that a batch of a thousand short texts costs as little as one long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def pieces(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `most_bytes` bytes each; a longer text is a range of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield first, last
        first = last


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 << 20:
            _powers[name] = have
    return have[:n]


def run_hashes(data: np.ndarray, starts: np.ndarray, keep: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of the bytes from each start to the next; bytes outside `keep` count as absent at the end."""
    if not len(starts):
        return np.empty(0, np.uint64)
    value = _BYTE_VALUES[data]
    if keep is not None:
        value *= keep
    value *= _power("up", _BASE, len(data))
    return mix(np.add.reduceat(value, starts) * _power("down", _BASE_INVERSE, len(data))[starts])


def word_starts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and which bytes belong to words."""
    solid = ~SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = starts[:-1][starts[:-1] < len(data)]
    first[heads] = solid[heads]
    return np.flatnonzero(first), solid


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the index of each text's first word.

    `lower` maps A to Z to lower case first; other letters stay as they are.
    """
    data, starts = flat(column)
    if lower:
        data = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    at, solid = word_starts(data, starts)
    return run_hashes(data, at, solid), np.searchsorted(at, starts)


def gather(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indexes first[0], first[0] + 1, ... (count[0] of them), then those of the next run, and so on."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(first - (ends - count), count) + np.arange(total)
