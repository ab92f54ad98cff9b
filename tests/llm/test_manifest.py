"""Manifest leaves, roots and proofs against a plain recomputation."""

import hashlib

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, `size` string, `tree` int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grow(leaves):
    """Root of a list of digests, and each one's siblings before and after it, level by level."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i:i + 16] for i in range(0, len(leaves), 16)]
    root, above = grow([digest("".join(run)) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:])), *above[k]] for k, run in enumerate(runs) for i in range(len(run))]


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = [leaf(r) for r in sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
        trees.append((leaves, *grow(leaves)))
    root, above = grow([t[1] for t in trees])
    return sorted((a, subroot, root, path + above[i]) for i, (leaves, subroot, paths) in enumerate(trees)
                  for a, path in zip(leaves, paths, strict=True))


# Made-up rows: one source with most rows, lone ones, a null source, null and repeated ids, equal rows.
ROWS = [(i, "large", "en", i, f"text {i}", "clash", 0) for i in range(300)]
ROWS += [(i, f"s{i}", None, None, "Ünï 𝔘" * i, "clash", 0) for i in range(20)]
ROWS += [(7, None, "en", 0, None, "clash", 0), (None, None, "en", 0, "", "clash", 0), (7, None, "en", 0, None, "clash", 0)]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:17], ROWS[300:302]], ids=len)
def test_proofs(spark, rows):
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).withColumns({
        "folded": manifest.folded_root(F.col("path"), F.col("leaf")), "proof": manifest.proof_digest(F.col("path"))}).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found) == expected(rows)
    assert all(r.folded == r.root and r.proof == digest("".join(a + b for a, b in r.path)) for r in found)


def test_another_leaf_leads_elsewhere(spark):
    found = manifest.manifest(spark.createDataFrame(ROWS, SCHEMA), extra=F.lit("0" * 64))
    assert found.where(manifest.folded_root(F.col("path"), F.col("extra")) == F.col("root")).isEmpty()


def test_no_rows(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).isEmpty()
