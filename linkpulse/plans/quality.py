"""Data-quality reports over the report topic: delivery counts, producer
retries, key spelling variants and out-of-order arrival."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Observation, functions as F, types as T

from linkpulse.operators.ordered import with_running
from linkpulse.sources import reports as R


def observe_ingest(records: DataFrame, name: str = "ingest") -> tuple[DataFrame, Observation]:
    """Pass-through tap: attaches delivery metrics without changing the rows.

    The returned Observation is filled when an action runs on the frame, e.g.
    the write of the decoded table.
    """
    obs = Observation(name)
    tapped = records.observe(obs, F.count(F.lit(1)).alias("records"),
                             F.count_if(F.col("reason").isNull()).alias("valid"),
                             F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                             F.max(F.when(F.col("reason").isNull(), F.col("event_ts"))).alias("max_event_ts"))
    return tapped, obs


def ingest(raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decodes the topic in one pass and writes it to `folder`/records, refused records apart.

    Returns the decoded table, the quarantine and the delivery metrics, a table of one
    row that is written to `folder`/metrics.
    """
    tapped, metrics = observe_ingest(R.split_records(R.distinct_records(raw)))
    tapped = tapped.withColumn("refused", F.col("reason").isNotNull())
    spark = raw.sparkSession
    tapped.write.partitionBy("refused").parquet(f"{folder}/records")
    records = spark.read.schema(tapped.schema).parquet(f"{folder}/records")
    counts = "records long, valid long, rejected long, max_event_ts timestamp"
    spark.createDataFrame([tuple(metrics.get.values())], counts).write.parquet(f"{folder}/metrics")
    return (R.decoded_columns(records.where(~F.col("refused"))), R.reject_columns(records.where("refused")),
            spark.read.schema(counts).parquet(f"{folder}/metrics"))


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Refused records per UTC hour of ingest and first reason that applies."""
    hour = F.timestamp_millis(F.floor(F.unix_millis("ingest_ts") / 3_600_000) * 3_600_000)
    return (R.split_records(R.distinct_records(raw)).where(F.col("reason").isNotNull())
             .groupBy(hour.alias("hour_start"), "reason").agg(F.count("*").alias("records")))


def ingest_metrics(raw: DataFrame) -> DataFrame:
    """Per log partition: rows read, distinct records, repeats, valid and rejected
    records, offset and ingest-time ranges and the largest valid event time."""
    rows = raw.groupBy("log_partition").agg(F.count("*").alias("row_count"))
    recs = R.split_records(R.distinct_records(raw))
    valid = F.col("reason").isNull()
    per = recs.groupBy("log_partition").agg(
        F.count("*").alias("records"), F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("rejected"),
        F.min("log_offset").alias("min_offset"), F.max("log_offset").alias("max_offset"),
        F.min("ingest_ts").alias("first_ingest"), F.max("ingest_ts").alias("last_ingest"),
        F.max(F.when(valid, F.col("event_ts"))).alias("max_event_ts"))
    return (rows.join(per, "log_partition")
                .select("log_partition", "row_count", "records",
                        (F.col("row_count") - F.col("records")).alias("repeated_rows"),
                        "valid", "rejected", "min_offset", "max_offset", "first_ingest",
                        "last_ingest", "max_event_ts"))


def retry_duplicates(raw: DataFrame) -> DataFrame:
    """Valid records sent more than once: equal key, ts and payload text."""
    recs = R.split_records(R.distinct_records(raw)).where(F.col("reason").isNull())
    return (recs.groupBy(F.col("msg_key").alias("key"), F.col("event_ts").alias("ts"), "payload")
                .agg(F.count("*").alias("copies"),
                     F.min(F.struct("ingest_ts", "log_partition", "log_offset")).alias("_first"),
                     F.max("ingest_ts").alias("last_ingest_ts"))
                .where(F.col("copies") >= 2)
                .select("key", "ts", "payload", "copies",
                        F.col("_first.log_partition").alias("first_log_partition"),
                        F.col("_first.log_offset").alias("first_log_offset"), "last_ingest_ts"))


@F.pandas_udf(T.StringType())
def normalise_key(keys: pd.Series) -> pd.Series:
    """NFC, then strip surrounding white space, then Unicode lower case."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k).strip().lower())


def key_variants(decoded: DataFrame) -> DataFrame:
    """Normalised keys reached by two or more distinct raw keys.

    Counting happens per raw key first, so the Python normaliser only sees
    one row per distinct key.
    """
    per_key = decoded.groupBy("key").agg(F.count("*").alias("_n"))
    normed = per_key.withColumn("norm_key", normalise_key("key"))
    return (normed.groupBy("norm_key")
                  .agg(F.count("*").alias("variants"), F.sort_array(F.collect_list("key")).alias("raw_keys"),
                       F.sum("_n").cast("long").alias("records"))
                  .where(F.col("variants") >= 2))


def partition_disorder(ev: DataFrame, offset_slice: int = 1 << 16) -> DataFrame:
    """Per log partition in offset order: records behind the partition's running
    largest ts, their largest and total lag in ms."""
    ev = ev.withColumn("_oslice", F.floor(F.col("log_offset") / F.lit(offset_slice)).cast("long"))
    run = with_running(ev, ["log_partition"], "log_offset", "_oslice", F.col("t_ms"), "_m", "max")
    lag = F.col("_m") - F.col("t_ms")
    return (run.groupBy("log_partition").agg(
        F.count("*").alias("records"), F.count_if(lag > 0).alias("out_of_order"),
        F.max(lag).cast("long").alias("max_lag_ms"), F.sum(lag).cast("long").alias("total_lag_ms")))
