"""Hierarchical Pitman-Yor language model, learned from a corpus and used to score its texts.

Restaurants form a tree. One restaurant per previous word seats the words that
follow it; all share a parent, which shares its own parent (a uniform choice). A
new table in a context sends one customer to the parent, so a word is likely in
new places if it follows many different words.

All word pairs are counted, in one shuffle that also keeps where each pair
occurs, so that texts are scored from the same table. Pairs travel and are kept
in packed columns, dealt to buckets by hash. How many tables a word has
in a restaurant depends on its customers there and on its pull (the weight of a
new table). Words alike in both are seated alike, so Gibbs sampling runs once for
each class of customers and pull, and pairs look their mean tables up. Each sweep
seats all pairs by the pulls that the last one left.

Frequent words are numbered, and their few values travel to all tasks; those of
all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.text import gather, mix, pieces, word_hashes
from linkpulse.llm.work import map_batches, stored

#: Words whose values travel to all tasks; of these, pairs of the first FREQUENT are counted in PARTS parts.
KNOWN, FREQUENT, PARTS = 1 << 18, 512, 64
#: Bytes of text whose pairs share a bucket, on average.
BUCKET_BYTES = 4 << 20
#: Sweeps over all pairs, and the weight of a new table in an empty restaurant.
SWEEPS, STRENGTH = 3, 1.0
#: Up to so many customers each number is a class of its own; beyond, four classes for each doubling.
EXACT, CLASSES = 24, 24 + 4 * 42
#: Classes of pull: half powers of two, from 2 ** -30 to 2 ** 20.
LOWEST, PULLS = -60, 101
#: Stands for the end of a text, as a word. It is also what precedes a text's first word.
END = np.int64(-1)


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A to Z in lower case) with END after each text, and where each text starts."""
    words, starts = word_hashes(column, lower=True)
    return np.insert(words.view(np.int64), starts[1:], END), starts + np.arange(len(starts))


def count_words(texts: DataFrame) -> DataFrame:
    """word (hash) and n of every token in the column `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(0)):
                codes, words = pd.factorize(text_tokens(batch.column(0).slice(a, b - a))[0])
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bincount(codes))], ["word", "n"])

    return map_batches(texts.select("text"), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Menu:
    """Keys of words: the frequent ones are numbered by falling count, all others keep their hash."""

    def __init__(self, words: np.ndarray):
        order = np.argsort(words)
        self.words, self.numbers = words[order], order

    def keys(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return words
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.numbers[at], words)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: all lowest bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def _frequent(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context >= 0) & (context < FREQUENT) & (word >= 0) & (word < FREQUENT)


def _pair_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context.view(np.uint64)) + word.view(np.uint64))


_DOCUMENTS = "documents array<struct<row: long, doc_id: long, held_out: boolean>>"
_SENT = f"bucket int, n int, context binary, word binary, row binary, times binary, {_DOCUMENTS}"
_KEPT = f"pairs int, n int, context binary, word binary, learned binary, places binary, row binary, times binary, {_DOCUMENTS}"


def _batch(schema: str, columns: dict) -> pa.RecordBatch:
    """One row; columns left out are null."""
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    documents = pa.list_(pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_())]))
    names = [c.split()[:2] for c in schema.removesuffix(_DOCUMENTS).rstrip(", ").split(", ")]
    fields = [(name, kinds[kind]) for name, kind in names] + [("documents", documents)]
    return pa.RecordBatch.from_arrays([pa.array([columns.get(name)], kind) for name, kind in fields],
                                      [name for name, _ in fields])


def _sent_pairs(menu, buckets: int):
    """Each document's distinct pairs of a word and the one before it, packed by bucket; times are negative if held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                rows, held_out = np.asarray(part.column("row")), part.column("held_out").to_numpy(zero_copy_only=False)
                documents = part.select(["row", "doc_id", "held_out"]).to_pylist()
                yield _batch(_SENT, {"bucket": int(rows[0] % buckets), "documents": documents})
                tokens, starts = text_tokens(part.column("text"))
                word, distinct = pd.factorize(tokens)
                keys, place = np.unique(menu.value.keys(distinct), return_inverse=True)
                word, n, m = place[word], len(keys), b - a
                before = np.roll(word, 1)
                before[starts[:-1]] = word[-1]
                code, times = np.unique((before * n + word) * m + np.repeat(np.arange(m), np.diff(starts)), return_counts=True)
                context, word, text = keys[code // m // n], keys[code // m % n], code % m
                share = np.where(_frequent(context, word), rows[text] % PARTS, 0).astype(np.uint64)
                bucket = (mix(_pair_hash(context, word) + share) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
                times = np.where(held_out[text], -times, times)
                for x, y in zip(edges, edges[1:], strict=False):
                    at = order[x:y]
                    yield _batch(_SENT, {"bucket": int(bucket[at[0]]), "n": y - x, "context": pack(context[at]),
                                         "word": pack(word[at]), "row": pack(rows[text[at]]), "times": pack(times[at])})

    return run


def _counted(parts: list[dict]) -> pa.RecordBatch:
    """One bucket: its distinct pairs, how often each was learned, in how many places it occurs, and those places."""
    context, word, row, times = (np.concatenate([unpack(p[c], p["n"]) for p in parts]) for c in ("context", "word", "row", "times"))
    pair, _ = pd.factorize(_pair_hash(context, word))
    order = np.argsort(pair, kind="stable")
    places = np.bincount(pair)
    first = order[np.cumsum(places) - places]
    learned = np.bincount(pair, np.maximum(times, 0)).astype(np.int64)
    # Sorted by context, pairs take less room.
    by = np.lexsort((word[first], context[first]))
    order = order[gather((np.cumsum(places) - places)[by], places[by])]
    return _batch(_KEPT, {"pairs": len(by), "n": len(row), "context": pack(context[first[by]]), "word": pack(word[first[by]]),
                          "learned": pack(learned[by]), "places": pack(places[by]), "row": pack(row[order]), "times": pack(times[order])})


def _kept_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, parts = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1).to_pylist()[0]
            if one["documents"] is not None:
                yield _batch(_KEPT, {"documents": one["documents"]})
                continue
            if parts and one["bucket"] != last:
                yield _counted(parts)
                parts = []
            last = one["bucket"]
            parts.append(one)
    if parts:
        yield _counted(parts)


def count_pairs(rows: DataFrame, menu, buckets: int) -> DataFrame:
    """All pairs of the texts with their counts and places, a row for each bucket, and the documents' ids."""
    sent = map_batches(rows.select("row", "doc_id", "held_out", "text"), _sent_pairs(menu, buckets), _SENT)
    return map_batches(sent.repartition(buckets, "bucket").sortWithinPartitions("bucket"), _kept_pairs, _KEPT)


def _pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each bucket's row, and its pairs' contexts, words and learned counts."""
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1).to_pylist()[0]
            yield one, *(unpack(one[c], one["pairs"]) for c in ("context", "word", "learned"))


def learned_pairs(found: DataFrame, frequent: bool, least: int) -> DataFrame:
    """context, word and learned, at least `least`, of either the frequent pairs (in parts) or all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, context, word, learned in _pairs_of(batches):
            keep = (_frequent(context, word) == frequent) & (learned >= least)
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (context, word, learned)], ["context", "word", "learned"])

    return map_batches(found.select("pairs", "context", "word", "learned"), run, "context long, word long, learned long")


def least_tables(found: DataFrame) -> DataFrame:
    """key, opened and sent if each learned pair off the frequent ones has one table; and how many pairs were learned once and twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, context, word, learned in _pairs_of(batches):
            keep = ~_frequent(context, word) & (learned > 0)
            context, word, learned = context[keep], word[keep], learned[keep]
            at, keys = pd.factorize(np.concatenate([context, word]))
            sums = [np.bincount(x, minlength=len(keys)).astype(float) for x in (at[:len(word)], at[len(word):])]
            few = [np.bincount(at[len(word):], learned == k, len(keys)).astype(np.int64) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, *sums, *few)], ["key", "opened", "sent", "once", "twice"])

    sums = map_batches(found.select("pairs", "context", "word", "learned"), run,
                       "key long, opened double, sent double, once long, twice long")
    return sums.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("opened", "sent", "once", "twice")))


def mean_tables(discount: float, sweeps: int = 12, burn_in: int = 3, copies: int = 6, seed: int = 5) -> np.ndarray:
    """Mean tables of one dish, by class of customers and class of pull.

    Gibbs sampling: a customer leaves their table and sits down again, given where
    all others sit, at a table with weight (its customers - discount), or at a new
    one with weight pull. Beyond EXACT customers, further ones add the tables that
    they are expected to open.
    """
    rng = np.random.default_rng(seed)
    pulls = 2.0 ** ((np.arange(PULLS) + LOWEST) / 2)
    customers = np.repeat(np.arange(2, EXACT + 1), PULLS * copies)
    pull = np.tile(np.repeat(pulls, copies), EXACT - 1)
    seats = np.zeros((len(customers), EXACT))
    seats[:, 0] = customers
    every, total = np.arange(len(customers)), np.zeros(len(customers))
    for step in range(sweeps * EXACT):
        leaves = (np.cumsum(seats, axis=1) <= (rng.random(len(every)) * customers)[:, None]).sum(axis=1)
        seats[every, leaves] -= 1
        weights = np.cumsum(np.where(seats > 0, seats - discount, 0), axis=1)
        at = (weights <= (rng.random(len(every)) * (weights[:, -1] + pull))[:, None]).sum(axis=1)
        at = np.where(at == EXACT, np.argmin(seats > 0, axis=1), at)
        seats[every, at] += 1
        if step >= burn_in * EXACT:
            total += (seats > 0).sum(axis=1)
    mean = np.zeros((CLASSES + 1, PULLS))
    mean[1] = 1
    mean[2:EXACT + 1] = (total / ((sweeps - burn_in) * EXACT)).reshape(EXACT - 1, PULLS, copies).mean(axis=2)
    tables, seated = mean[EXACT].copy(), float(EXACT)
    steps = 16
    for k in range(CLASSES - EXACT):
        for step in range(steps):
            more = seated * (2 ** (1 / (4 * steps)) - 1)
            tables += more * pulls / (pulls + seated - discount * tables)
            seated += more
            if step == steps // 2 - 1:
                mean[EXACT + 1 + k] = tables
    return mean


def seat(customers: np.ndarray, pull: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Mean tables of dishes with these customers and pulls, by the classes of `mean_tables`."""
    many = EXACT + 1 + np.floor(4 * np.log2(np.maximum(customers, EXACT) / EXACT))
    kind = np.where(customers <= EXACT, np.round(customers), np.minimum(many, CLASSES)).astype(int)
    level = np.clip(np.round(2 * np.log2(pull)) - LOWEST, 0, PULLS - 1).astype(int)
    return np.minimum(table[kind, level], customers)


def pull_of(opened, chance, discount: float):
    """Weight of a new table for a dish, from the restaurant's tables and the dish's chance in the parent."""
    return (STRENGTH + discount * opened) * chance


def probability(learned, tables, opened, chance, n, discount: float):
    """Of a word after a context, from its customers and tables there; for numbers, arrays or columns."""
    return (learned - discount * tables + (STRENGTH + discount * opened) * chance) / (STRENGTH + n)


def _valued(rows: DataFrame, side: str, values: DataFrame) -> DataFrame:
    """Adds the values of the word in column `side`, named after it. Rare words have few rows each, so their join is even."""
    values = values.select(*(F.col(c).alias(side if c == "key" else f"{side}_{c}") for c in values.columns))
    near = F.col(side).between(0, KNOWN - 1)
    return (rows.where(near).join(F.broadcast(values.where(near)), side, "left")
            .unionByName(rows.where(~near).join(values.where(~near), side, "left")))


class Restaurants:
    """The state of all restaurants between sweeps: for each word, the tables after it and its chance in the parent."""

    def __init__(self, words: DataFrame, n_words: int, found: DataFrame, frequent: DataFrame):
        self.n_words = n_words
        # One table for each pair to begin with; sweeps then add the further ones.
        both = self._sums(frequent.withColumn("tables", F.lit(1.0)))
        least = words.join(least_tables(found), "key", "left").join(
            both.select("key", F.col("opened").alias("_opened"), F.col("sent").alias("_sent")), "key", "left").fillna(0)
        self.least = stored(least.withColumn("opened", F.col("opened") + F.col("_opened"))
                            .withColumn("sent", F.col("sent") + F.col("_sent")).drop("_opened", "_sent"), "least-tables")
        self.several = stored(learned_pairs(found, False, 2).unionByName(frequent.where("learned > 1")), "repeated-pairs")
        few = [F.count_if(F.col("learned") == k) for k in (1, 2)]
        ones, twos = (x + (y or 0) for x, y in zip(
            frequent.agg(*few).first(), self.least.agg(F.sum("once"), F.sum("twice")).first(), strict=True))
        self.discount = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.95)
        self.table = table = mean_tables(self.discount)

        @F.pandas_udf("double")
        def tables(customers: pd.Series, pull: pd.Series) -> pd.Series:
            return pd.Series(seat(customers.to_numpy(float), pull.to_numpy(float), table))

        self.seated = tables
        self._close(self.least.select("key", "n", F.col("opened").alias("least_opened"), F.col("sent").alias("least_sent"),
                                      "opened", "sent", F.lit(0.0).alias("was_opened"), F.lit(1.0).alias("was_chance")))

    def _sums(self, seated: DataFrame) -> DataFrame:
        """key, opened (tables after this word) and sent (tables that serve it, each a customer of the parent)."""
        none = F.lit(0.0)
        both = F.array(F.struct(F.col("context").alias("key"), F.col("tables").alias("opened"), none.alias("sent")),
                       F.struct(F.col("word").alias("key"), none.alias("opened"), F.col("tables").alias("sent")))
        return (seated.select(F.inline(both)).groupBy("key")
                .agg(F.sum("opened").alias("opened"), F.sum("sent").alias("sent")))

    def _close(self, words: DataFrame) -> None:
        """Seats the parent's customers and works out each word's chance there."""
        pull = F.lit((STRENGTH + self.discount * self.n_words) / (self.n_words + 1))
        seated = stored(words.withColumn("tables", self.seated("sent", pull)), "restaurants")
        sent, tables = (x or 0.0 for x in seated.agg(F.sum("sent"), F.sum("tables")).first())
        self.new_word = (STRENGTH + self.discount * tables) / (self.n_words + 1) / (STRENGTH + sent)
        chance = (F.col("sent") - self.discount * F.col("tables")) / (STRENGTH + sent) + self.new_word
        self.words = seated.withColumn("chance", chance).drop("sent", "tables")

    def sweep(self) -> None:
        several = _valued(self.several, "context", self.words.select("key", "opened"))
        several = _valued(several, "word", self.words.select("key", "chance"))
        tables = self.seated("learned", pull_of(F.col("context_opened"), F.col("word_chance"), self.discount))
        more = self._sums(several.withColumn("tables", tables - 1))
        more = more.select("key", F.col("opened").alias("more_opened"), F.col("sent").alias("more_sent"))
        self._close(self.words.join(more, "key", "left").select(
            "key", "n", "least_opened", "least_sent",
            (F.col("least_opened") + F.coalesce("more_opened", F.lit(0.0))).alias("opened"),
            (F.col("least_sent") + F.coalesce("more_sent", F.lit(0.0))).alias("sent"),
            F.col("opened").alias("was_opened"), F.col("chance").alias("was_chance")))

    def score(self, found: DataFrame, frequent: DataFrame, log_base) -> DataFrame:
        """row, n_tokens, n_known, base_score and score, in parts to be summed.

        Tables are those of the last sweep, so that the probabilities of all words after a context sum to 1.
        Pairs of known words are scored where they are; those with a rare word join its values.
        """
        spark, discount, table = found.sparkSession, self.discount, self.table
        near = self.words.where(F.col("key").between(0, KNOWN - 1)).drop("least_opened", "least_sent").orderBy("key").toPandas()
        whole = np.zeros((FREQUENT, FREQUENT), np.int64)
        for context, word, learned in frequent.select("context", "word", "learned").toPandas().itertuples(index=False):
            whole[context, word] = learned
        shared = spark.sparkContext.broadcast(({c: near[c].to_numpy() for c in near.columns}, whole))
        names = ["row", "n_tokens", "n_known", "base_score", "score", "context", "word", "learned"]
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.int64()] * 3
        schema = ", ".join(f"{n} {'double' if k == pa.float64() else 'long'}" for n, k in zip(names, kinds, strict=True))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, whole = shared.value
            size = len(known["key"])
            for one, context, word, learned in _pairs_of(batches):
                often = _frequent(context, word)
                learned[often] = whole[context[often], word[often]]
                places, row, times = (unpack(one[c], n) for c, n in (("places", one["pairs"]), ("row", one["n"]), ("times", one["n"])))
                times = np.abs(times)
                here = (context >= 0) & (context < size) & (word >= 0) & (word < size)
                u, w, c = context[here], word[here], learned[here]
                tables = np.minimum(c, 1).astype(float)
                more = c > 1
                tables[more] = seat(c[more], pull_of(known["was_opened"][u[more]], known["was_chance"][w[more]], discount), table)
                score, base = np.zeros(len(word)), np.zeros(len(word))
                score[here] = np.log10(probability(c, tables, known["opened"][u], known["chance"][w], known["n"][u], discount))
                base[here] = log_base(known["n"][w])
                inside = np.repeat(here, places)
                at, rows = pd.factorize(row[inside])
                n = times[inside]
                sums = [np.bincount(at, x, len(rows)) for x in (n, n * np.repeat(base, places)[inside], n * np.repeat(score, places)[inside])]
                none = [None] * 3
                tokens = sums[0].astype(np.int64)
                left = ~inside
                yield from (pa.RecordBatch.from_arrays(
                    [pa.nulls(size_, k) if x is None else pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)
                    for size_, columns in (
                        (len(rows), [rows, tokens, tokens, sums[1], sums[2], *none]),
                        (int(left.sum()), [row[left], times[left], *none, *(np.repeat(x, places)[left] for x in (context, word, learned))])))

        parts = stored(map_batches(found.drop("documents"), run, schema), "scores")
        rare = parts.where("word is not null").select("row", "n_tokens", "context", "word", "learned")
        rare = _valued(rare, "context", self.words.select("key", "n", "opened", "was_opened"))
        rare = _valued(rare, "word", self.words.select("key", "n", "chance", "was_chance"))
        tables = F.when(F.col("learned") > 1, self.seated(
            F.greatest("learned", F.lit(1)), F.coalesce(pull_of(F.col("context_was_opened"), F.col("word_was_chance"), discount), F.lit(1.0))))
        none, n, times = F.lit(0.0), F.coalesce("word_n", F.lit(0)), F.col("n_tokens")
        chance = probability(F.col("learned"), F.coalesce(tables, F.col("learned")), F.coalesce("context_opened", none),
                             F.coalesce("word_chance", F.lit(self.new_word)), F.coalesce("context_n", F.lit(0)), discount)
        rare = rare.select("row", "n_tokens", F.when(n > 0, times).otherwise(0).alias("n_known"),
                           (times * log_base(n, F)).alias("base_score"), (times * F.log10(chance)).alias("score"))
        return parts.where("word is null").select(rare.columns).unionByName(rare)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learns from the documents where the column `held_out` is false, and scores all of them.

    Reads `doc_id`, `text` and what `held_out` needs. Tokens are words and one end
    per text; a null or empty text is its end alone. Columns: doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score and score
    (log10 probabilities of the text under add-one smoothed word frequencies and
    under the model), and perplexity (per token, under the model). Both give an
    unseen word the probability of one extra word. Repeated rows count one by one.
    Very long texts are read whole. If nothing is left to learn from, every word is
    unseen. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = stored(count_words(docs.where(~F.col("held_out"))), "word-counts")
    n_words, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).select("word").toPandas()
    menu = spark.sparkContext.broadcast(Menu(top["word"].to_numpy(np.int64)))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = menu.value.keys(np.asarray(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(1)], ["key", "n"])

    words = map_batches(counts.select("word", "n"), keyed, "key long, n long")
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    kept = stored(count_pairs(docs, menu, size // BUCKET_BYTES + 1), "pairs")
    found = kept.where("pairs is not null")
    # Pairs of frequent words are counted in parts, so that no task gets all of their rows.
    frequent = stored(learned_pairs(found, True, 1).groupBy("context", "word").agg(F.sum("learned").alias("learned")), "frequent-pairs")
    model = Restaurants(words, n_words, found, frequent)
    for _ in range(SWEEPS):
        model.sweep()

    def log_base(n, functions=np):
        return functions.log10((n + 1) / (total + n_words + 1))

    sums = model.score(found, frequent, log_base).groupBy("row").agg(
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return (kept.select(F.inline("documents")).join(sums, "row")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
