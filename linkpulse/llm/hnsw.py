"""Approximate nearest neighbours with one navigable small-world graph per shard.

Each shard of vectors gets a hierarchical graph (HNSW), kept as flat neighbour
arrays. Queries search every shard, and the best results of all shards are
merged. Equal vectors are indexed once: groups of copies would otherwise link only
to each other and cut the graph apart.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.work import map_batches, stored

#: Links per node on upper layers (twice as many on the lowest), and candidates kept while building and searching.
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 16, 80, 128
SHARD = 5_000


class Graph:
    """HNSW over unit vectors; nearness is the dot product. `links[layer]` is a flat (nodes x links) array, -1 if free."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 3) -> Graph:
        n = len(vectors)
        draws = np.random.default_rng(seed).random(n)
        layer_of = np.minimum(-np.log(1 - draws) / np.log(LINKS), 12).astype(int)
        top = int(layer_of.max(initial=0))
        graph = cls(vectors, [np.full((n, LINKS * (2 if layer == 0 else 1)), -1, np.int32) for layer in range(top + 1)], 0)
        height = int(layer_of[0]) if n else 0
        for node in range(1, n):
            near = [(float(vectors[node] @ vectors[graph.entry]), graph.entry)]
            for layer in range(height, -1, -1):
                wide = layer <= layer_of[node]
                near = graph._search(vectors[node], near, layer, BUILD_WIDTH if wide else 1)
                if wide:
                    chosen = graph._diverse(near, LINKS)
                    graph.links[layer][node, :len(chosen)] = chosen
                    for other in chosen:
                        graph._link(other, node, layer)
            if layer_of[node] > height:
                height, graph.entry = int(layer_of[node]), node
        return graph

    def _diverse(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Nearest first, without nodes that are nearer to one already chosen; free places go to the next nearest."""
        ids = np.array([i for _, i in near])
        between = self.vectors[ids] @ self.vectors[ids].T
        chosen: list[int] = []
        closest = np.full(len(ids), -np.inf)
        for k, (score, _) in enumerate(near):
            if closest[k] < score:
                chosen.append(k)
                closest = np.maximum(closest, between[k])
                if len(chosen) == most:
                    break
        taken = set(chosen)
        chosen += [k for k in range(len(ids)) if k not in taken][:most - len(chosen)]
        return ids[chosen].tolist()

    def _link(self, node: int, new: int, layer: int) -> None:
        row = self.links[layer][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        ids = np.append(row, new)
        scores = self.vectors[ids] @ self.vectors[node]
        order = np.argsort(-scores, kind="stable")
        # A quarter of the places stays free, so that pruning is rare.
        kept = self._diverse([(float(scores[i]), int(ids[i])) for i in order], len(row) * 3 // 4)
        row[:] = -1
        row[:len(kept)] = kept

    def _search(self, query: np.ndarray, start: list[tuple[float, int]], layer: int, width: int) -> list[tuple[float, int]]:
        """The nearest `width` nodes that a best-first walk from `start` finds, nearest first."""
        links, vectors = self.links[layer], self.vectors
        seen = np.zeros(len(vectors), bool)
        seen[[i for _, i in start]] = True
        open_nodes = [(-s, i) for s, i in start]
        best = list(start)
        heapq.heapify(open_nodes)
        heapq.heapify(best)
        while open_nodes:
            score, node = heapq.heappop(open_nodes)
            if len(best) >= width and -score < best[0][0]:
                break
            around = links[node]
            around = around[around >= 0]
            around = around[~seen[around]]
            if not len(around):
                continue
            seen[around] = True
            scores = vectors[around] @ query
            if len(best) >= width:
                good = scores > best[0][0]
                around, scores = around[good], scores[good]
            for s, i in zip(scores.tolist(), around.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (s, i))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, i))
                else:
                    continue
                heapq.heappush(open_nodes, (-s, i))
        return sorted(best, reverse=True)

    def nearest(self, query: np.ndarray, k: int) -> list[int]:
        near = [(float(query @ self.vectors[self.entry]), self.entry)]
        for layer in range(len(self.links) - 1, 0, -1):
            near = self._search(query, near, layer, 1)
        return [i for _, i in self._search(query, near, 0, max(k, SEARCH_WIDTH))[:k]]


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _doubles(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its vectors' numbers and the graph."""
    def shard(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        vectors = _doubles(table.column("vector").combine_chunks(), len(table.column("vector")[0]))
        graph = Graph.build(unit(vectors))
        return pa.RecordBatch.from_arrays(
            [table.column("shard")[:1].combine_chunks(), pa.array([np.asarray(table.column("vector_no"))]),
             pa.array([vectors.tobytes()], pa.binary()), pa.array([[x.tobytes() for x in graph.links]], pa.list_(pa.binary())),
             pa.array([graph.entry], pa.int32())], ["shard", "vector_nos", "vectors", "links", "entry"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        shards = np.asarray(batch.column("shard"))
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(edges, edges[1:], strict=False):
            if a == b:
                continue
            if waiting and waiting[0].column("shard")[0].as_py() != shards[a]:
                yield shard(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield shard(waiting)


def _search(k: int):
    """For rows sorted by shard: each shard's graph, followed by its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, numbers, exact = None, None, None
        for batch in batches:
            starts = np.flatnonzero(batch.column("links").is_valid().to_numpy(zero_copy_only=False))
            edges = [0, *starts.tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:], strict=False):
                if a in starts and a < b:
                    numbers = np.asarray(batch.column("vector_nos")[a].values)
                    exact = np.frombuffer(batch.column("vectors")[a].as_py(), np.float64).reshape(len(numbers), -1)
                    links = [np.frombuffer(x, np.int32).reshape(len(numbers), -1) for x in batch.column("links")[a].as_py()]
                    graph, a = Graph(unit(exact), links, batch.column("entry")[a].as_py()), a + 1
                if a >= b:
                    continue
                ids, vectors = np.asarray(batch.column("query_no")[a:b]), _doubles(batch.column("vector")[a:b], exact.shape[1])
                found = [graph.nearest(q, k) for q in unit(vectors)]
                counts = np.array([len(f) for f in found])
                at, of = np.concatenate(found).astype(int), np.repeat(np.arange(len(ids)), counts)
                # Scores are cosines of the original vectors in double precision.
                score = np.einsum("ij,ij->i", exact[at], vectors[of])
                score /= np.linalg.norm(exact[at], axis=1) * np.linalg.norm(vectors[of], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[of].astype(np.int64)), pa.array(numbers[at]), pa.array(score)],
                                                 ["query_no", "vector_no", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The `k` nearest other rows of each query row, by cosine: query_id, rank, vec_id, score.

    Reads `vec_id`, `embedding` and what `is_query` needs. Rows whose embedding is
    null, empty, zero, or holds nulls or non-finite numbers take no part, nor do rows
    whose length differs from the most common one. Ties go to the smaller vec_id; a
    repeated vec_id counts once. With fewer than `k` candidates, all are returned;
    an empty table gives no rows.

    Shards hold about 5,000 distinct vectors, so a task's memory doesn't grow with
    the table, and a query costs one graph walk per shard.
    """
    clean = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("is_query"))
             .where((F.size("vector") > 0) & F.exists("vector", lambda x: x != 0)
                    & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))))
    widths = clean.groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").first()
    clean = clean.where(F.size("vector") == (widths["w"] if widths else 0))
    # Of each group of copies, the smallest k + 1 ids can be among a query's nearest k others.
    no = F.xxhash64("vector")
    members = stored(clean.groupBy(no.alias("vector_no"), "vec_id").agg(
        F.first("vector").alias("vector"), F.max("is_query").alias("is_query")), "vectors")
    ranked = members.select("vector_no", "vec_id", F.row_number().over(
        Window.partitionBy("vector_no").orderBy("vec_id")).alias("copy")).where(F.col("copy") <= k + 1)
    distinct = members.groupBy("vector_no").agg(F.first("vector").alias("vector"), F.max("is_query").alias("is_query"))
    distinct = stored(distinct, "distinct-vectors")
    n = distinct.count()
    shards = max(1, -(-n // SHARD))
    spread = distinct.withColumn("shard", F.pmod(F.xxhash64("vector_no"), F.lit(shards)).cast("int"))
    graphs = stored(map_batches(
        spread.repartition(shards, "shard").sortWithinPartitions("shard", "vector_no").select("shard", "vector_no", "vector"),
        _build, "shard int, vector_nos array<long>, vectors binary, links array<binary>, entry int"), "graphs")

    # A graph is one large row, sent once; queries are small rows after it, so batches of rows stay small.
    asked = distinct.where("is_query").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("vector_no").alias("query_no"), "vector")
    both = graphs.unionByName(asked, allowMissingColumns=True).repartition(shards, "shard")
    found = map_batches(both.sortWithinPartitions("shard", F.col("links").isNull()), _search(k + 1),
                        "query_no long, vector_no long, score double")
    # Merge the shards: the best k + 1 distinct vectors of each distinct query.
    by_score = Window.partitionBy("query_no").orderBy(F.desc("score"), "vector_no")
    found = found.withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= k + 1).drop("nth")
    queries = members.where("is_query").select(F.col("vector_no").alias("query_no"), F.col("vec_id").alias("query_id"))
    near = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(found, "query_no").join(ranked, "vector_no").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
