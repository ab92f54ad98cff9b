"""Runs of words against a brute-force search."""

import re

import numpy as np
import pytest

from linkpulse.llm.repetition import find_runs, repetitions, stretches
from linkpulse.llm.suffix_tree import SuffixTree
from linkpulse.llm.text import mix

RNG = np.random.default_rng(5)


def brute(words, least):
    n, found = len(words), []
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            end = i + period
            inside = any(q < period and s <= start and end <= s + length for s, length, q in found)
            if end - start >= max(2 * period, least) and not inside:
                found.append((start, end - start, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic(n, symbols):
    words = RNG.integers(0, symbols, n)
    a, period = RNG.integers(0, n // 2), RNG.integers(1, 1 + n // 3)
    return np.append(words[:a], words[a + np.arange(n - a) % period])


@pytest.mark.parametrize("least", [2, 5, 12])
@pytest.mark.parametrize("symbols", [1, 2, 3, 30])
def test_runs(least, symbols):
    for n in range(70):
        for words in [RNG.integers(0, symbols, n)] + [periodic(n + 6, symbols)]:
            assert [tuple(r) for r in find_runs(words, least).tolist()] == brute(words.tolist(), least)


def test_stretches_hold_all_runs():
    texts = [periodic(60, 40) for _ in range(50)] + [np.empty(0, np.int64), np.arange(80)]
    starts = np.cumsum([0, *map(len, texts)])
    words = mix(np.concatenate(texts).astype(np.uint64))
    found = [(int(s) + a, int(n), int(p)) for a, b in stretches(words, starts).tolist() for s, n, p in find_runs(words[a:b])]
    assert sorted(found) == sorted((s + int(at), n, p) for at, t in zip(starts, texts) for s, n, p in brute(t.tolist(), 12))


def test_common_extensions():
    words = RNG.integers(1, 3, 80)
    i, j = (x[x_ne] for x_ne in [~np.eye(81, dtype=bool)] for x in np.indices((81, 81)))
    plain = [next((k for k in range(80) if max(a, b) + k == 80 or words[a + k] != words[b + k]), 80) for a, b in zip(i, j)]
    assert SuffixTree(words.tolist()).common(i, j).tolist() == plain


def test_texts(spark):
    line = "one two three four five six seven"
    texts = [None, "", " \n", "a b", f"start {line}\n{line}\t{line} end", "tick " * 5000, "tick " * 11, " ".join(map(str, range(3000)))]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs int").repartition(3)
    got = repetitions(rows).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = {4: [(1, 21, 7)], 5: [(0, 5000, 1)]}.get(r.doc_id, [])
        kept = {4: f"start {line} end", 5: "tick"}.get(r.doc_id, " ".join(words))
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), runs, kept)
    assert repetitions(rows.limit(0)).isEmpty()
