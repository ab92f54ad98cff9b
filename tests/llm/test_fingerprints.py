"""Fingerprints: equality, adding and deleting paragraphs, and estimated against true likeness."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.llm.fingerprints import as_text, combined, likeness, with_fingerprint, without

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefgh"), 6)) for _ in range(3000)]


def paragraphs(n, seed):
    """Made-up paragraphs of 8 to 72 words, whole parts each."""
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, 8 * rng.integers(1, 10))) for _ in range(n)]


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    return dict(with_fingerprint(rows).select("i", as_text(F.col("fingerprint"))).collect())


def test_equal_texts_and_order(spark):
    a, b = paragraphs(5, 0), paragraphs(5, 1)
    texts = ["\n".join(a), "\n".join(a), "\n".join(reversed(a)), "\n".join(b), "\n".join(a) + "\n", None, "", "\n", " ", "x" * 100_000]
    got = prints(spark, texts)
    assert got[0] == got[1] == got[2] and got[5] == got[6]
    assert len(set(got.values())) == len(texts) - 3


def test_insert_and_delete(spark):
    a, b = "\n".join(paragraphs(6, 2)), "\n".join(paragraphs(3, 3))
    rows = spark.createDataFrame([(a, b, f"{a}\n{b}")], "a string, b string, both string")
    for name in rows.columns:
        rows = with_fingerprint(rows, name, f"of_{name}")
    assert rows.select(combined(F.col("of_a"), F.col("of_b")) == F.col("of_both"),
                       without(F.col("of_both"), F.col("of_b")) == F.col("of_a")).first() == (True, True)


@pytest.mark.parametrize("shared", [0, 10, 20, 30, 40])
def test_likeness_is_close_to_the_true_share(spark, shared):
    pairs = []
    for seed in range(10):
        common, a, b = (paragraphs(n, 10 * seed + i) for i, n in enumerate((shared, 40 - shared, 40 - shared)))
        pairs.append(("\n".join(common + a), "\n".join(b + common)))
    parts = lambda text: Counter(tuple(p.split()[i:i + 8]) for p in text.split("\n") for i in range(0, len(p.split()), 8))
    true = [2 * sum((parts(a) & parts(b)).values()) / (sum(parts(a).values()) + sum(parts(b).values())) for a, b in pairs]
    rows = with_fingerprint(with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "fa"), "b", "fb")
    got = [r[0] for r in rows.select(likeness(F.col("fa"), F.col("fb"))).collect()]
    assert all(0 <= x <= 1 for x in got) and abs(np.mean(got) - np.mean(true)) < 0.1
    assert np.abs(np.subtract(got, true)).max() < 0.35
    assert shared < 40 or got == [1.0] * 10


def test_no_rows(spark):
    assert with_fingerprint(spark.createDataFrame([], "text string")).isEmpty()
