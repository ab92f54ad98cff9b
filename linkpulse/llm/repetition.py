"""Periodic runs of words in texts, and texts without their repetitions.

A run is a stretch of words that repeats with a smallest period, at least twice, and
that no neighbouring word extends. Every run holds a Lyndon word of its period's length
that is the longest one at its place, under one of two opposite orders of words. So two
candidates per word, extended to both sides by suffix tree queries on the text and on
its reversal, give all runs.

Most words lie in no run. A run of n words shares at least half of n words with
itself one period later, so only stretches covered by word sequences of that length
which recur inside the stretch are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.suffix_tree import SuffixTree
from linkpulse.llm.text import mix, pieces, word_hashes
from linkpulse.llm.work import map_batches

LEAST = 12


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller rank. The last place has the smallest of all."""
    out = [0] * (len(ranks) - 1)
    waiting: list[int] = []
    for j, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            out[waiting.pop()] = j
        waiting.append(j)
    return np.array(out, np.int64)


def find_runs(words: np.ndarray, least: int = LEAST) -> np.ndarray:
    """start, length and period of each run of at least `least` words, by start, then period."""
    n = len(words)
    if n < max(least, 2):
        return np.empty((0, 3), np.int64)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    ahead, i = SuffixTree(symbols.tolist()), np.arange(n)
    back = SuffixTree(symbols[::-1].tolist())
    found = []
    for opposite in (False, True):
        after = _next_smaller(ahead.ranks(opposite))
        period = after - i
        end = after + np.where(after < n, ahead.common(i, np.minimum(after, n)), 0)
        # Words before i that equal those before `after`: suffixes of the reversal.
        start = i - np.where(i > 0, back.common(n - i, n - after), 0)
        good = end - start >= np.maximum(2 * period, least)
        found.append(np.stack([start, end - start, period], 1)[good])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def stretches(words: np.ndarray, starts: np.ndarray, least: int = LEAST) -> np.ndarray:
    """First and end word of the stretches of texts that can hold runs; text k has the words from starts[k]."""
    size = -(-least // 2)
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.arange(max(0, len(words) - size + 1))
    at = at[group[at] == group[at + size - 1]] if len(at) else at
    sequences = np.zeros(len(at), np.uint64)
    for k in range(size):
        sequences = sequences * np.uint64(0x9E3779B97F4A7C15) + words[at + k]
    while len(at):
        # Those that recur in their group: first texts, then the stretches found before.
        key = mix(sequences + group[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        if again.all():
            break
        at, sequences = at[again], sequences[again]
        if len(at):
            # Sequences that touch or overlap in one group make a stretch.
            new = np.append(True, (np.diff(at) > size) | (np.diff(group[at]) != 0))
            group = np.zeros(len(words), np.int64)
            group[at] = np.cumsum(new)
    if not len(at):
        return np.empty((0, 2), np.int64)
    first = np.flatnonzero(np.append(True, np.diff(group[at]) != 0))
    found = np.stack([at[first], at[np.append(first[1:], len(at)) - 1] + size], 1)
    return found[found[:, 1] - found[:, 0] >= least]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repetitions(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in pieces(whole.column(1)):
                batch = whole.slice(a, b - a)
                words, starts = word_hashes(batch.column(1))
                runs: dict[int, list[np.ndarray]] = {}
                for first, end in stretches(words, starts, least).tolist():
                    found = find_runs(words[first:end], least)
                    if len(found):
                        text = int(np.searchsorted(starts, first, side="right")) - 1
                        runs.setdefault(text, []).append(found + [first - int(starts[text]), 0, 0])
                texts, counts, all_runs = [], np.zeros(batch.num_rows, np.int64), []
                for i, text in enumerate(batch.column(1).cast(pa.large_binary()).to_pylist()):
                    kept = (text or b"").split()
                    if i in runs:
                        own = np.concatenate(runs[i])
                        change = np.zeros(len(kept) + 1, np.int64)
                        np.add.at(change, own[:, 0] + own[:, 2], 1)
                        np.add.at(change, own[:, 0] + own[:, 1], -1)
                        kept = [kept[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                        counts[i] = len(own)
                        all_runs.append(own)
                    texts.append(b" ".join(kept))
                flat = np.concatenate(all_runs) if all_runs else np.empty((0, 3), np.int64)
                items = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(starts)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), items),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return run


def repetitions(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; by start, then period) and collapsed, for every document.

    Reads `doc_id` and `text`; other columns are ignored. Words are numbered from 0 and
    separated by spaces, tabs and line ends. `collapsed` has the words outside runs and
    the first period of each run, joined by one space; a word that any run repeats is
    left out. Runs have at least `least` words. A null, empty or short text has no runs,
    and repeated rows are kept. Texts are read whole and nothing is shuffled.
    """
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), _repetitions(least),
                       "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
