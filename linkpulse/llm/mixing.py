"""Mixes sources to target weights by giving out blocks of equal word counts.

The mix is cut into shards of equal-sized blocks. Sainte-Laguë apportionment
(seats go to the highest quotients target / (2 k + 1)) says how many blocks of
each shard belong to each source. A source fills its blocks from its documents
in a seeded order, and starts again from the first when it runs out. Its last
block ends at its target, so that small sources also give what they should.
Blocks stay small however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.work import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights go round over the sources in code point order.
WEIGHTS = (5, 2, 1)
#: No source gives more than so many times its own words.
MOST_REPEATS = 3
#: Fewest blocks in the whole mix, most words in a block, and blocks in a shard.
BLOCKS, BLOCK_WORDS, SHARD = 1 << 19, 256, 1 << 12
#: Each source's documents are dealt to so many groups by seeded hash, then ordered inside them.
_GROUPS = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: source, source_no, source_size, target.

    The targets share all words by weight. One that would exceed `most` times its
    source's size stops there, and the others share the excess by weight. The
    common level is the largest found when sources are capped in the order in
    which they reach their limit, so no loop is needed.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    left = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    no = F.row_number().over(by_name)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", no)
            .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * most)
            .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                        / F.sum("weight").over(left))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(every)))
            .select("source", "source_no", "source_size", "target"))


def block_count(words: int) -> int:
    """Blocks in a mix of so many words."""
    return max(BLOCKS, -(-words // BLOCK_WORDS))


def shard_quotas(targets: DataFrame, blocks: int = BLOCKS, shard: int = SHARD) -> DataFrame:
    """Blocks that each source fills in each shard: shard, source_no, quota.

    Seats are ranked by quotient. Their expected rank is known from the quotient,
    so they are sorted in groups of about one shard each.
    """
    share = F.col("target") / F.sum("target").over(Window.partitionBy())
    # A large source's seats are listed in runs, so that no row holds them all.
    seats = (targets.withColumn("share", share).where("share > 0")
             .withColumn("last", F.ceil(F.col("share") * blocks).cast("long"))
             .withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), "last", F.lit(shard).cast("long"))))
             .select("source_no", "share", F.explode(F.sequence("from", F.least("last", F.col("from") + shard - 1))).alias("k"))
             .withColumn("order", (2 * F.col("k") + 1) / F.col("share"))  # ascending: highest quotient first
             .withColumn("group", F.floor(F.col("order") / (2 * shard))))
    groups = seats.groupBy("group").agg(F.count("*").alias("n"))
    groups = groups.select("group", (F.sum("n").over(Window.orderBy("group")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("group").orderBy("order", "source_no")) - 1
    return (seats.join(groups, "group").withColumn("rank", rank).where(F.col("rank") < blocks)
            .groupBy(F.floor(F.col("rank") / shard).alias("shard"), "source_no").agg(F.count("*").alias("quota")))


def _taken(rows: DataFrame, weights: tuple[int, ...], seed: int, blocks: int | None) -> DataFrame:
    """The columns of `mix`, and `row`, for every row of a table with row, doc_id, source and text."""
    # Rows without an id are spread by their number.
    order = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), -1 - F.col("row")))
    sized = stored(rows.select(
        "row", F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"), F.pmod(order, F.lit(_GROUPS)).cast("int").alias("group")), "sized")
    targets = stored(source_targets(sized, weights), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    blocks = blocks or block_count(total)
    quotas = shard_quotas(targets, blocks).groupBy("source_no").agg(F.sum("quota").alias("quota"))
    block = total / blocks
    # A source fills all blocks but its last, which ends at the target: at most one block more or less.
    quota = F.coalesce("quota", F.lit(0))
    words = F.round(F.greatest((quota - 1) * block, F.least((quota + 1) * block, F.col("target"))))
    words = F.least(words, F.col("source_size") * MOST_REPEATS)
    parts = stored(targets.join(quotas, "source_no", "left").withColumn("words", words.cast("long")), "parts")

    groups = sized.groupBy("source", "group").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("group")) - F.col("n")
    groups = groups.select(F.col("source").alias("_source"), F.col("group").alias("_group"), before.alias("before"))
    inside = Window.partitionBy("source", "group").orderBy("order", "doc_id", "size", "row")
    start = F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (sized.join(groups, F.col("source").eqNullSafe(F.col("_source")) & (F.col("group") == F.col("_group")))
              .withColumn("start", start).select("row", "doc_id", "source", "size", "start"))
    parts = parts.withColumnRenamed("source", "_source")
    whole = F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0)
    rest = F.col("words") - whole * F.col("source_size")
    once_more = F.least(F.greatest(rest - F.col("start"), F.lit(0)), F.col("size"))
    return (placed.join(parts, F.col("source").eqNullSafe(F.col("_source")))
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    (whole * F.col("size") + once_more).cast("long").alias("taken")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 11, blocks: int | None = None) -> DataFrame:
    """Words of each document that the mix takes: doc_id, source, size, source_size, target, taken.

    Reads `doc_id`, `source` and `text`; other columns are ignored. `size` is the
    number of words; a null or empty text has none. Null is a source of its own,
    last in order. `taken` counts repeats and is at most three times the size.
    Repeated rows count one by one. The same seed gives the same mix. Only ids and
    sizes are shuffled, and a large source is spread over many groups.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text")
    return _taken(rows, weights, seed, blocks).drop("row")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """The mix as documents, with the columns of `docs`.

    A document taken twice is there twice. Texts stay whole: where a source's part
    ends inside a document, all of it is given. Documents without words, or not
    taken, are left out. Rows count one by one, also where they share a doc_id or
    have none.
    """
    names = docs.columns
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    taken = (_taken(docs.select(F.col("_row").alias("row"), "doc_id", "source", "text"), weights, seed, None)
             .where("taken > 0").select(F.col("row").alias("_row"), F.col("taken").alias("_taken"), F.col("size").alias("_size")))
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))
    return docs.join(taken, "_row").withColumn("_copy", F.explode(copies)).select(names)
