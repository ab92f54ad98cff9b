"""Prepares a training corpus: quality rules, near-duplicate removal, source mixing, packing.

`run(spark, folder)` takes documents.parquet in the folder through all stages and
returns the packed sequences. Each stage works on everything the one before it
kept; its result is written to the shared folder, so a stage lost with an
executor starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkpulse.llm import mixing, near_duplicates, packing, quality
from linkpulse.llm.work import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.check_quality(docs).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mixed to the sources' target weights; repeated where a source gives more than it has."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of documents.parquet in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
