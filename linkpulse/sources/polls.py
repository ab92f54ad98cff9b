"""Raw poll results: read, deduplicate and split into usable and rejected polls.

Rows with the same poll_id are one poll. A poll is usable when poll_ts is not
null and status is exactly "UP" or "DOWN".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from linkpulse import schemas

# Ordered scans over a link's polls slice its history by minutes of poll time.
POLL_SLICE_US = 60_000_000


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.POLLS).parquet(path)


def distinct_polls(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["poll_id"])


def _reason():
    return (F.when(F.col("poll_ts").isNull(), F.lit("null_time"))
             .when(~F.coalesce(F.col("status").isin("UP", "DOWN"), F.lit(False)), F.lit("bad_status")))


def usable(polls: DataFrame) -> DataFrame:
    """The polls that the report rule can use; repeated ones stay."""
    return polls.where(_reason().isNull())


def usable_polls(raw: DataFrame) -> DataFrame:
    return usable(distinct_polls(raw))


def poll_rejects(raw: DataFrame) -> DataFrame:
    """Polls the report rule cannot use, with the first reason that applies."""
    return (distinct_polls(raw).withColumn("reason", _reason()).where(F.col("reason").isNotNull())
            .select("poll_id", "link_name", "poll_ts", "status", "reason"))


def as_poll_events(usable: DataFrame) -> DataFrame:
    """Usable polls with the ordering columns of operators.ordered."""
    return (usable.withColumn("ord", F.struct("poll_ts", "poll_id"))
                  .withColumn("slice", F.floor(F.unix_micros("poll_ts") / F.lit(POLL_SLICE_US)).cast("long")))
