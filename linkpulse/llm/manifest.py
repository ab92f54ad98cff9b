"""Hash tree over a dataset, with a proof for every row.

Rows are leaves of their source's tree; the sources' roots are leaves of one tree
above. A node has up to 16 children. Conditional aggregates spread each parent's
children over 16 slot columns: concatenated, they hash to the parent, and without
a child's own column they are its siblings. Proofs are handed down from the root,
so each level is shuffled once going up and once going down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.ranks import numbered
from linkpulse.llm.work import stored

FANOUT = 16
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column | str) -> Column:
    """Lowercase hex sha256 of the values, each written as its byte count, a colon and itself (null: -)."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def proof_digest(path: Column) -> Column:
    """sha256 of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded_root(path: Column, leaf: Column) -> Column:
    """The root that a leaf digest leads to by the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))


def _joined(slots: list[int]) -> Column:
    return F.concat_ws("", *(F.col(f"slot{i}.digest") for i in slots))


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the leaves (children in slot columns), and each tree's root: tree, digest.

    `leaves` has tree, position, size (leaves in the tree) and node, a struct with the digest.
    """
    nodes, levels = leaves, []
    roots = leaves.where("size = 1").select("tree", "node.digest")
    most = leaves.agg(F.max("size")).first()[0] or 0
    slot = F.col("position") % FANOUT
    while most > 1:
        children = [F.max(F.when(slot == i, F.col("node"))).alias(f"slot{i}") for i in range(FANOUT)]
        level = stored(nodes.where("size > 1")
                       .groupBy("tree", F.expr(f"position div {FANOUT}").alias("position"),
                                F.ceil(F.col("size") / FANOUT).alias("size")).agg(*children), "level")
        levels.append(level)
        nodes = level.select("tree", "position", "size", F.struct(F.sha2(_joined(range(FANOUT)), 256).alias("digest")).alias("node"))
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "node.digest"))
        most = -(-most // FANOUT)
    return levels, stored(roots, "roots")


def _children(parents: DataFrame, above: list[str]) -> DataFrame:
    """One row per child of each parent, its siblings put before the parent's path."""
    slots = [F.struct(F.lit(i).alias("slot"), F.col(f"slot{i}").alias("node"), F.struct(
        _joined(range(i)).alias("before"), _joined(range(i + 1, FANOUT)).alias("after")).alias("step")) for i in range(FANOUT)]
    return (parents.select("tree", "position", "path", *above, F.inline(F.filter(F.array(*slots), lambda s: s["node"].isNotNull())))
            .select("tree", (F.col("position") * FANOUT + F.col("slot")).alias("position"), "node", *above,
                    F.concat(F.array("step"), "path").alias("path")))


def _descend(leaves: DataFrame, levels: list[DataFrame], trees: DataFrame) -> DataFrame:
    """Every leaf's node and path. `trees` has the path above each tree's root, and columns that its leaves get."""
    above = [c for c in trees.columns if c not in ("tree", "path")]
    nodes = None
    for level in reversed(levels):
        parents = level.where("size = 1").join(trees, "tree")
        if nodes is not None:
            parents = parents.unionByName(level.where("size > 1").join(nodes.drop("node"), ["tree", "position"]))
        nodes = _children(parents, above)
    lone = leaves.where("size = 1").join(trees, "tree").select("tree", "position", "node", *above, "path")
    return lone if nodes is None else nodes.unionByName(lone)


def manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
             key: str = "doc_id", source: str = "source", extra: Column | None = None) -> DataFrame:
    """One row per row of `docs`: key, leaf, subroot (of its source), root, path and extra.

    A leaf is the digest of `columns`; others are ignored. Leaves ascend by `key`
    inside their source, and sources by their UTF-8 bytes; null comes first in both.
    Repeated rows are leaves of their own, and an empty table has no rows. Texts of any
    length are hashed where they are read; only digests are shuffled. `path` holds,
    from the leaf up, the digests before and after the node among its parent's
    children, for `proof_digest` and `folded_root`. `extra` is any value of the row
    to be kept beside the leaf.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col(source).cast("string")), F.lit(""))
    rows = stored(docs.select(
        tree.alias("tree"), F.col(key).alias("key"), leaf_digest(*columns).alias("digest"),
        (F.lit(None).cast("string") if extra is None else extra).alias("extra")), "leaves")
    leaves = (numbered(rows, ["tree"], ["key", "digest"])
              .select("tree", "position", "size", F.struct("digest", "key", "extra").alias("node")))
    levels, subroots = _climb(leaves)
    top = (numbered(subroots, [], ["tree"])
           .select(F.lit("").alias("tree"), "position", "size", F.struct("digest", F.col("tree").alias("name")).alias("node")))
    top_levels, root = _climb(top)
    root = root.select("tree", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    trees = stored(_descend(top, top_levels, root).select(
        F.col("node.name").alias("tree"), F.col("node.digest").alias("subroot"), "root", "path"), "trees")
    return _descend(leaves, levels, trees).select(
        F.col("node.key").alias(key), F.col("node.digest").alias("leaf"), "subroot", "root", "path", F.col("node.extra").alias("extra"))
