"""Longest common extensions in a sequence, by a suffix tree and lowest common ancestors.

Ukkonen's method builds the tree in one pass. An Euler tour of it with a table of
range minima then answers any number of queries at once, each in constant time.
"""

from __future__ import annotations

import numpy as np

_OPEN = 1 << 60


class SuffixTree:
    """Suffix tree of a list of symbols from 1 up. An end symbol, smaller than all others, follows them.

    Needs some hundred bytes per symbol while it is built, and less afterwards.
    """

    def __init__(self, symbols: list[int]):
        self.n = len(symbols)
        self._build([*symbols, 0])
        self._tour()

    def _build(self, word: list[int]) -> None:
        # The edge into node v is word[start[v]:end[v]]; children are found by parent and first symbol.
        width = self._width = max(word) + 1
        start, end, link, child = [0], [0], [0], {}
        node, edge, length, left = 0, 0, 0, 0
        for i, symbol in enumerate(word):
            left += 1
            inner = 0
            while left:
                if not length:
                    edge = i
                key = node * width + word[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i)
                    end.append(_OPEN)
                    link.append(0)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    size = min(end[below], i + 1) - start[below]
                    if length >= size:
                        edge += size
                        length -= size
                        node = below
                        continue
                    at = start[below] + length
                    if word[at] == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(start)
                    child[key] = split
                    start += [start[below], i]
                    end += [at, _OPEN]
                    link += [0, 0]
                    start[below] = at
                    child[split * width + word[at]] = below
                    child[split * width + symbol] = split + 1
                    if inner:
                        link[inner] = split
                    inner = split
                left -= 1
                if not node and length:
                    length -= 1
                    edge = i - left + 1
                elif node:
                    node = link[node]
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self._parent, self._first = np.divmod(keys, width)
        self._node = np.fromiter(child.values(), np.int64, len(child))
        self._length = np.minimum(np.array(end), len(word)) - np.array(start)

    def _children(self, last_first: np.ndarray) -> tuple[list[int], list[int]]:
        """Children of all nodes by parent, then by the given order, and where each parent's begin."""
        order = np.lexsort((last_first, self._parent))
        return self._node[order].tolist(), np.searchsorted(self._parent[order], np.arange(len(self._length) + 1)).tolist()

    def _tour(self) -> None:
        """Visits nodes with their depth in symbols; notes where each suffix comes first."""
        nodes, bounds = self._children(-self._first)
        length, total = self._length.tolist(), self.n + 1
        depths, at, suffix = [], [0] * total, [-1] * len(length)
        # A node to enter with its parent's depth, or (-1) a return to a parent of that depth.
        todo = [(0, 0)]
        while todo:
            node, depth = todo.pop()
            if node < 0:
                depths.append(depth)
                continue
            depth += length[node]
            a, b = bounds[node], bounds[node + 1]
            if a == b:
                suffix[node] = total - depth
                at[total - depth] = len(depths)
            depths.append(depth)
            for k in range(a, b):
                todo.append((-1, depth))
                todo.append((nodes[k], depth))
        table = [np.array(depths, np.int32)]
        while 2 << len(table) - 1 <= len(depths):
            last, step = table[-1], 1 << len(table) - 1
            table.append(np.minimum(last[:-step], last[step:]))
        self._minima, self._at, self._suffix = table, np.array(at), suffix

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from i and from j (another place, up to n) share at their start."""
        a, b = self._at[i], self._at[j]
        low, high = np.minimum(a, b), np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            some = level == k
            row = self._minima[k]
            out[some] = np.minimum(row[low[some]], row[high[some] - (1 << k)])
        return out

    def ranks(self, opposite: bool = False) -> list[int]:
        """Place of each suffix, and at last of the end symbol, in lexicographic order.

        With `opposite`, larger symbols come first; the end symbol stays before all others.
        """
        first = np.where(self._first == 0, self._width, self._first if opposite else -self._first)
        nodes, bounds = self._children(first)
        suffix, out, todo, rank = self._suffix, [0] * (self.n + 1), [0], 0
        while todo:
            node = todo.pop()
            a, b = bounds[node], bounds[node + 1]
            if a == b:
                out[suffix[node]] = rank
                rank += 1
            else:
                todo += nodes[a:b]
        return out
