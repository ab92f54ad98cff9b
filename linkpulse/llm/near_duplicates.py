"""Groups of near-duplicate documents by ProbMinHash signatures, banding and an exact check.

A document is the set of its shingles (runs of five words). Each shingle sends
arrivals of a Poisson process, at the same rate for all, to random places of the
signature; the earliest arrival at a place wins it. Two signatures
agree at a place with the probability Jaccard similarity of their documents.
Arrivals later than every winner can't matter, so the process ends early.

Documents whose signatures agree in a whole band are candidates. Links are
checked on the full shingle sets. A band's bucket isn't expanded into all pairs:
its members are compared with a leader, and only those that stay outside the
leader's component are compared with the rest, in blocks. So no link that joins
two components inside a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.components import connected_components
from linkpulse.llm.text import gather, mix, pieces, word_hashes
from linkpulse.llm.work import map_batches, stored

WORDS, SIMILARITY = 5, 0.8
#: Two documents at 0.8 share one of the bands with probability 0.9998; at 0.5 with 0.25.
BANDS, ROWS = 36, 7
_TEXTS_AT_ONCE = 4_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, where each text's begin, and a hash of each text's words.

    A text of one to four words is one shingle; a text without words has none.
    """
    words, starts = word_hashes(column)
    count = np.diff(starts)
    runs = np.where(count > 0, np.maximum(count - WORDS + 1, 1), 0)
    first = gather(starts[:-1], runs)
    end = np.repeat(starts[1:], runs)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    value = np.zeros(len(first), np.uint64)
    for j in range(WORDS):
        value = mix(value * _STEP + np.where(first + j < end, padded[first + j], np.uint64(j + 1)))
    # The sum of words, each mixed with its place, tells texts apart.
    placed = mix(words + (np.arange(len(words)) - np.repeat(starts[:-1], count)).astype(np.uint64) * _STEP)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed, dtype=np.uint64)])
    return value, np.concatenate([[0], np.cumsum(runs)]), mix(total[starts[1:]] - total[starts[:-1]] + count.astype(np.uint64))


def signatures(value: np.ndarray, starts: np.ndarray, places: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash of each text: the winning shingle of each place; all zero for a text without shingles.

    A shingle counts once however often it is repeated, as in the exact check.
    """
    n = len(starts) - 1
    text = np.repeat(np.arange(n), np.diff(starts))
    new = ~pd.Series(mix(value ^ mix(text.astype(np.uint64)))).duplicated().to_numpy()
    value, text = value[new], text[new]
    earliest = np.full(n * places, np.inf)
    winner = np.zeros(n * places, np.uint64)
    time, step = np.zeros(len(value)), 0
    while len(value):
        step += 1
        draw = mix(value + np.uint64(step * int(_STEP) % 2**64))
        time = time - np.log(((draw >> np.uint64(20)).astype(np.float64) + 0.5) / 2.0 ** 44)
        at = text * places + ((draw & np.uint64(0xFFFFF)) % np.uint64(places)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        winner[at[won]] = value[won]
        on = time < earliest.reshape(n, places).max(axis=1)[text]
        value, text, time = value[on], text[on], time[on]
    return winner.reshape(n, places)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature."""
    bands = signature.reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for r in range(ROWS):
        key = mix(key * _STEP + bands[:, :, r])
    return key


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in pieces(batch.column(1)):
            for c in range(a, b, _TEXTS_AT_ONCE):
                n = min(b - c, _TEXTS_AT_ONCE)
                value, starts, text_no = shingles(batch.column(1).slice(c, n))
                keys = band_keys(signatures(value, starts)).view(np.int64)
                empty = np.diff(starts) == 0
                bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(c, n), pa.array(text_no.view(np.int64), mask=empty), bands],
                    ["row", "text_no", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in pieces(batch.column(1)):
            value, starts, _ = shingles(batch.column(1).slice(a, b - a))
            sets = [np.unique((value[i:j] >> np.uint64(32)).astype(np.uint32)).tobytes()
                    for i, j in zip(starts, starts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(sets, pa.binary())],
                                             ["text_no", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose shingle sets have a Jaccard similarity of at least 0.8."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
            small, large = sorted((len(x), len(y)))
            if small < SIMILARITY * large:
                keep.append(False)
                continue
            both = np.sort(np.concatenate([x, y]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            keep.append(common >= SIMILARITY * (small + large - common) - 1e-9)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _checked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a, b of text numbers whose texts are similar."""
    x = sets.select(F.col("text_no").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("text_no").alias("b"), F.col("shingles").alias("y"))
    return stored(map_batches(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y"), _similar, "a long, b long"), "links")


def _blocks_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the texts of two blocks, from one product of their shingle incidence matrices."""
    for batch in batches:
        for row in range(batch.num_rows):
            sides = []
            for name in ("asking", "texts"):
                texts = batch.column(name)[row].values
                sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in texts.field("shingles")]
                sizes = np.array([len(x) for x in sets])
                sides.append((np.asarray(texts.field("text_no")), sizes, np.repeat(np.arange(len(sets)), sizes),
                              np.concatenate(sets)))
            (a, size_a, row_a, value_a), (b, size_b, row_b, value_b) = sides
            shared = np.intersect1d(value_a, value_b)
            common = np.zeros((len(a), len(b)), np.float32)
            for first in range(0, len(shared), 4096):
                some = shared[first:first + 4096]
                dense = []
                for n, rows, values in ((len(a), row_a, value_a), (len(b), row_b, value_b)):
                    at = np.minimum(np.searchsorted(some, values), len(some) - 1)
                    hit = some[at] == values
                    dense.append(np.zeros((n, len(some)), np.float32))
                    dense[-1][rows[hit], at[hit]] = 1
                common += dense[0] @ dense[1].T
            total = size_a[:, None] + size_b[None, :] - common
            i, j = np.nonzero((common >= SIMILARITY * total - 1e-6) & (a[:, None] != b[None, :]))
            yield pa.RecordBatch.from_arrays([pa.array(a[i]), pa.array(b[j])], ["a", "b"])


def _links_across(circles: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of the texts outside a circle's component (own != circle) to all others in the circle.

    A circle is everyone who shares a bucket with a component. It is cut into blocks
    of about 256 texts, and blocks are compared as a whole, so no table of pairs is made.
    """
    outside = F.col("own") != F.col("circle")
    # With two texts, one led the other, and they have been compared.
    sizes = (circles.groupBy("circle").agg(F.count("*").alias("n"), F.count_if(outside).alias("outside"))
             .where("n > 2 and outside > 0"))
    block = F.pmod(F.xxhash64("text_no"), F.ceil(F.col("n") / 256)).alias("block")
    blocks = stored(circles.join(sizes, "circle").join(sets, "text_no").groupBy("circle", block).agg(
        F.collect_list(F.struct("text_no", "shingles")).alias("texts"),
        F.collect_list(F.when(outside, F.struct("text_no", "shingles"))).alias("asking")), "blocks")
    pairs = blocks.where(F.size("asking") > 0).select("circle", "asking").join(blocks.select("circle", "texts"), "circle")
    return stored(map_batches(pairs.select("asking", "texts"), _blocks_similar, "a long, b long"), "links")


def _with_groups(rows: DataFrame) -> DataFrame:
    """row, doc_id and group of every row in the stored table `rows` (row, doc_id, text).

    Rows are told apart by `row` alone: ids may be missing, or shared by different texts.
    A text without words has no group.
    """
    signed = stored(map_batches(rows.select("row", "text"), _sign, "row long, text_no long, bands array<long>"), "signatures")
    texts = signed.where("text_no is not null").groupBy("text_no").agg(F.min("row").alias("row"), F.first("bands").alias("bands"))
    banded = stored(texts.select("text_no", "row", F.explode("bands").alias("band")), "bands")
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(sizes, "band"), "buckets")

    # The leader of a bucket is the text with the most company over all its bands: the centre of its group.
    company = members.groupBy("text_no").agg(F.sum("n").alias("company"))
    leaders = members.join(company, "text_no").groupBy("band").agg(
        F.max_by("text_no", F.struct("company", "text_no")).alias("leader"))
    led = stored(members.join(leaders, "band").select("band", "text_no", "leader"), "led")
    involved = members.select("row", "text_no").distinct()
    sets = stored(map_batches(rows.select("row", "text").join(involved, "row").select("text_no", "text"),
                              _shingle_sets, "text_no long, shingles binary"), "shingles")
    links = _checked(led.where("text_no != leader").select(F.col("text_no").alias("a"), F.col("leader").alias("b")).distinct(), sets)
    groups = stored(connected_components(links), "groups")

    # Whoever isn't in its leader's component yet meets everyone who shares a bucket with that component.
    group_of = lambda node: groups.select(F.col("node").alias(node), F.col("component").alias(f"{node}_group"))
    circles = stored(led.join(group_of("text_no"), "text_no", "left").join(group_of("leader"), "leader", "left")
                     .select(F.coalesce("leader_group", "leader").alias("circle"), "text_no",
                             F.coalesce("text_no_group", "text_no").alias("own")).distinct(), "circles")
    more = _links_across(circles, sets)
    if not more.isEmpty():
        groups = stored(connected_components(links.union(more)), "groups")

    grouped = (signed.select("row", "text_no").join(groups.withColumnRenamed("node", "text_no"), "text_no", "left")
               .select("row", F.coalesce("component", "text_no").alias("group")))
    return stored(rows.select("row", "doc_id").join(grouped, "row"), "classes")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id and class_id (the smallest doc_id of its group) for every document.

    Reads `doc_id` and `text`; other columns are ignored. Documents are linked if the
    Jaccard similarity of their sets of five-word shingles is at least 0.8; groups are
    the connected components. Texts with the same words in the same order are copies.
    A null or empty text, or one of white space alone, is a group of its own.
    Repeated rows are returned as often as they occur.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                              F.col("text").cast("string")), "rows")
    classes = _with_groups(rows)
    first = classes.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return classes.join(first, "group", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group: the one with the smallest doc_id, or any if none has an id.

    Different texts under one doc_id all stay, and so do texts without words.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    classes = _with_groups(rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"),
                                       F.col("doc.text").cast("string").alias("text")))
    first = classes.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))["row"].alias("row"))
    kept = first.select("row").union(classes.where("group is null").select("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
