"""Exact histogram of encoded document lengths, and what follows from it for any context limit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.tokens import encoder
from linkpulse.llm.work import map_batches


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every document; a null or empty text has none."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, _, starts in encoder(tokenizer).batches(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(starts))], ["doc_id", "n_tokens"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                       "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per occurring length, with sums over all shorter and longer documents.

    Columns: n_tokens; n_docs and tokens of that length; docs_longer and
    tokens_longer (sums over greater lengths); truncated_total, the tokens left
    when every document is cut at this length; docs_up_to; and quantile, the
    share of documents that fit. An empty table gives no rows. The histogram has
    a row per distinct length, not per document, so it stays small.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (counts.withColumns({
                "tokens": tokens,
                "docs_longer": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)),
                "tokens_longer": F.coalesce(F.sum(tokens).over(longer), F.lit(0)),
                "all_docs": F.sum("n_docs").over(whole), "all_tokens": F.sum(tokens).over(whole)})
            .withColumn("truncated_total", F.col("all_tokens") - F.col("tokens_longer")
                        + F.col("n_tokens") * F.col("docs_longer"))
            .withColumn("docs_up_to", F.col("all_docs") - F.col("docs_longer"))
            .withColumn("quantile", F.col("docs_up_to") / F.col("all_docs"))
            .drop("all_docs", "all_tokens"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: documents that fit, documents cut, and tokens left after cutting."""
    fits = lambda limit: F.col("n_tokens") <= limit
    parts = [F.struct(
        F.lit(limit).cast("long").alias("limit"),
        F.coalesce(F.sum(F.when(fits(limit), F.col("n_docs"))), F.lit(0)).alias("docs_fit"),
        F.coalesce(F.sum(F.when(~fits(limit), F.col("n_docs"))), F.lit(0)).alias("docs_cut"),
        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias("tokens_left"))
        for limit in limits]
    return histogram.agg(F.array(*parts).alias("rows")).select(F.inline("rows"))


def quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least `share` of the documents don't exceed (null for an empty table)."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))
