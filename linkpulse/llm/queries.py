"""The corpus operators applied to the tables of a folder.

Every function takes a session and the folder that holds documents.parquet,
embeddings.parquet and pages.parquet, and works on the whole table. Checksums
stand in for long outputs, so that results can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import (
    hnsw,
    lengths,
    mixing,
    near_duplicates,
    packing,
    pages,
    pitman_yor,
    quality,
    token_files,
)
from linkpulse.session import job_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 ids, with a checksum of its ids."""
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' ids to token files, reads them back, and lists where each document lies."""
    path = f"{job_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in a mix of the sources by weight."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    checked = quality.check_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return checked.select("doc_id", *(f"measures.{c}" for c in counts), "base_failed", "kept", "broken")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of encoded document lengths with totals for every context limit."""
    return lengths.length_histogram(lengths.encoded_lengths(_table(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model that learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return pitman_yor.score_texts(_table(spark, folder, "documents"), held_out)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return hnsw.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))
