"""The language model against one that keeps every restaurant in dictionaries."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.llm import pitman_yor as model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for the test: skewed random words, copies and odd texts.
DRAWS = np.random.default_rng(3)
TEXTS = [None, "", " \t\n", "One", "one ONE one " * 40, "new words in held out text", "a b " * 30, "a b " * 30,
         *(" ".join(f"w{int(x)}" for x in DRAWS.zipf(1.2, 300) % 1500) for _ in range(30))]


def held_out(i):
    return i % 5 == 0


def tokens(text):
    return [*WORD.findall((text or "").lower()), None]


def seats(customers, pull, table):
    """Mean tables of the class that these customers and this pull fall in."""
    kind = round(customers) if customers <= model.EXACT else model.EXACT + 1 + math.floor(4 * math.log2(customers / model.EXACT))
    level = min(max(math.floor(2 * math.log2(pull) + 0.5) - model.LOWEST, 0), model.PULLS - 1)
    return min(table[kind][level], customers)


def brute_force(texts):
    """The chance of a word after another, from plain counts."""
    pairs, counts = collections.Counter(), collections.Counter()
    for t in texts:
        counts.update(t)
        pairs.update(zip([None, *t[:-1]], t, strict=True))
    ones, twos = (sum(n == k for n in pairs.values()) for k in (1, 2))
    d, s, v = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.95), model.STRENGTH, len(counts)
    table, tables = model.mean_tables(d), dict.fromkeys(pairs, 1.0)
    for sweep in range(model.SWEEPS + 1):
        if sweep:
            tables = {p: seats(n, (s + d * opened[p[0]]) * chance[p[1]], table) if n > 1 else 1.0 for p, n in pairs.items()}
        opened, sent = collections.Counter(), collections.Counter()
        for (u, w), t in tables.items():
            opened[u] += t
            sent[w] += t
        top = {w: seats(n, (s + d * v) / (v + 1), table) for w, n in sent.items()}
        new = (s + d * sum(top.values())) / (v + 1) / (s + sum(sent.values()))
        chance = {w: (n - d * top[w]) / (s + sum(sent.values())) + new for w, n in sent.items()}

    def probability(u, w):
        own = pairs[u, w] - d * tables.get((u, w), 0)
        return (own + (s + d * opened[u]) * chance.get(w, new)) / (s + counts[u])

    return counts, probability


@pytest.mark.parametrize("known", [1 << 18, 600])
def test_scores_equal_those_of_plain_dictionaries(spark, monkeypatch, known):
    monkeypatch.setattr(model, "KNOWN", known)
    rows = [(i, t, -1) for i, t in enumerate(TEXTS)] + [(None, "one a b", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int").repartition(3)
    train = [tokens(t) for i, t, _ in rows if i is None or not held_out(i)]
    counts, probability = brute_force(train)
    total = sum(counts.values())
    assert len(counts) > known or len(counts) > model.FREQUENT
    for u in [None, "one", "w1", "never seen"]:
        assert sum(probability(u, w) for w in [*counts, "any new word"]) == pytest.approx(1)
    got = {r.doc_id: r for r in model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        t, r = tokens(text), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            i is not None and held_out(i), len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
        # Where a pull lies on the border of two classes, rounding may choose either.
        assert r.score == pytest.approx(sum(math.log10(probability(u, w)) for u, w in zip([None, *t], t, strict=False)), rel=2e-3)


def test_sampled_tables_have_their_exact_mean():
    """All ways to seat c customers at t tables, by recursion, weighted with pull to the power of t."""
    d, sampled = 0.7, model.mean_tables(0.7)
    ways = {(1, 1): 1.0}
    for c in range(1, 9):
        for t in range(1, c + 2):
            ways[c + 1, t] = ways.get((c, t - 1), 0) + (c - d * t) * ways.get((c, t), 0)
        for level in range(40, 75, 5):
            pull = 2.0 ** ((level + model.LOWEST) / 2)
            weights = np.array([ways[c + 1, t] * pull ** t for t in range(1, c + 2)])
            assert sampled[c + 1][level] == pytest.approx(weights @ np.arange(1, c + 2) / weights.sum(), abs=0.35)


def test_held_out_text_is_likelier_with_its_contexts(spark):
    """Made up for the test: each word is followed by one of two others."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(60):
        word, text = int(rng.integers(100)), []
        for _ in range(200):
            text.append(f"w{word}")
            word = (word * 7 + int(rng.integers(2)) + 1) % 100
        rows.append((i, " ".join(text)))
    docs = model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0)
    left = docs.where("held_out").agg(F.avg("perplexity")).first()[0]
    assert left < 3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in model.score_texts(docs, F.lit(True)).collect()}
    assert (rows[1].n_tokens, rows[1].n_known, rows[1].train_tokens, rows[2].n_tokens) == (3, 0, 0, 1)
    assert rows[1].score == rows[1].base_score == 0
