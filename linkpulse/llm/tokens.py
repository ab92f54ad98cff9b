"""Token ids of whole texts, with the cost of encoding paid once per distinct word.

Both vocabularies cut a text before white space that follows other text, and
encode the parts independently. So a text's ids are those of its parts (a run
of white space and the word after it) put together. Each Python worker keeps
the parts it has met; only new ones go through the `tokenizers` library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linkpulse.llm.text import SPACE, flat, gather, pieces, run_hashes

#: White space beyond ASCII. Byte-level vocabularies join it with ASCII white space after it.
_WIDE_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
#: Texts that stand between parts when many are encoded in one call.
_SEPARATORS = ("\n", " \x01 ")
_PARTS_A_CALL = 24


class TextEncoder:
    """Encodes Arrow string columns with one tokenizer file; strings of special tokens are ordinary text."""

    def __init__(self, path: str, most_parts: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.most_parts = most_parts
        self.drops_space = not self.ids(" ")
        self.separator = _SEPARATORS[self.drops_space]
        self.separator_id, = self.ids(self.separator)
        self._forget()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of parts without inner white space, many parts to a call."""
        out: list[np.ndarray] = []
        groups = [parts[i:i + _PARTS_A_CALL] for i in range(0, len(parts), _PARTS_A_CALL)]
        for group, ids in zip(groups, self._each([self.separator.join(g) for g in groups]), strict=True):
            cuts = np.flatnonzero(ids == self.separator_id)
            if len(cuts) != len(group) - 1:
                out += self._each(group)
                continue
            edges = [-1, *cuts.tolist(), len(ids)]
            out += [ids[a + 1:b] for a, b in zip(edges, edges[1:], strict=False)]
        return out

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        parts = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        lead = SPACE[data[starts]]
        second = data[np.minimum(starts + 1, len(data) - 1)]
        plain = ~lead | ((data[starts] == 32) & (ends - starts > 1) & ~SPACE[second])
        ids: list[np.ndarray] = [np.empty(0, np.uint32)] * len(parts)
        for some, encode in ((np.flatnonzero(plain), self._joined), (np.flatnonzero(~plain), self._each)):
            for i, got in zip(some.tolist(), encode([parts[i] for i in some.tolist()]), strict=True):
                ids[i] = got
        count = np.array([len(x) for x in ids], np.int64)
        first = len(self.pool) + np.cumsum(count) - count
        self.pool = np.concatenate([self.pool, *ids])
        keys, first, count = (np.concatenate(x) for x in ((self.keys, keys), (self.first, first), (self.count, count)))
        order = np.argsort(keys)
        self.keys, self.first, self.count = keys[order], first[order], count[order]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return at, (self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool))

    def _encode_parts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, texts = flat(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        space = SPACE[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[texts[:-1][texts[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        codes, keys = pd.factorize(run_hashes(data, starts))
        at, known = self._find(keys)
        if not known.all():
            if len(self.keys) > self.most_parts:
                self._forget()
                known[:] = False
            seen = np.empty(len(keys), np.int64)
            seen[codes[::-1]] = np.arange(len(codes))[::-1]
            new = seen[~known]
            self._learn(keys[~known], data, starts[new], np.append(starts, len(data))[new + 1])
            at, _ = self._find(keys)
        count = self.count[at][codes]
        ids = self.pool[gather(self.first[at][codes], count)]
        return ids, np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, texts)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) of the texts in order, and where each text's ids start; null counts as empty."""
        column = pc.fill_null(column, "")
        wide = np.zeros(len(column), bool)
        if not self.drops_space:
            wide = np.asarray(pc.match_substring_regex(column, _WIDE_SPACE))
        if not wide.any():
            return self._encode_parts(column)
        ids, edges = self._encode_parts(pc.if_else(pa.array(wide), "", column))
        runs = [ids[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        some = np.flatnonzero(wide)
        for i, got in zip(some.tolist(), self._each(column.take(pa.array(some)).to_pylist()), strict=True):
            runs[i] = got
        return np.concatenate(runs), np.concatenate([[0], np.cumsum([len(x) for x in runs])])

    def batches(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids, starts) for row ranges of a few megabytes, in order."""
        for a, b in pieces(column):
            yield a, b, *self.encode(column.slice(a, b - a))


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This Python worker's encoder for a tokenizer file, made on first use."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with `end_id` after each text."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose rows are the little-endian bytes of runs of `values`."""
    width = values.dtype.itemsize
    offsets = pa.py_buffer(np.ascontiguousarray(starts, np.int64) * width)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, offsets, data]).cast(pa.binary())
