"""The report topic (link.status): read, deduplicate, decode and quarantine.

A record is one (log_partition, log_offset); repeated rows of a record are
identical, so they are dropped with a hash dedup on those two columns. Decoding
parses each payload once into a VARIANT and checks field types there, so no
Python runs per row.

Arrival order, used by every order-aware job, is ascending
(ingest_ts, log_partition, log_offset) and is carried as the `ord` struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from linkpulse import schemas
from linkpulse.functions import jsonfields as J
from linkpulse.operators.windows import once

EPOCH = "1970-01-01 00:00:00"

# Width of an arrival slice: order-aware jobs split each key's history into
# slices of this many microseconds of ingest time, so a hot link never lands
# in one task. See operators.ordered.
DEFAULT_SLICE_US = 60_000_000


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read a report topic dump (parquet) with its explicit schema."""
    return spark.read.schema(schemas.REPORTS).parquet(path)


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (log_partition, log_offset).

    Repeated rows of a record are identical in every column, so a distinct
    over all columns removes them; it plans as a hash aggregate with a
    map-side pre-aggregation, where a dedup on two of the columns would have
    to carry the string columns through a sort-based aggregate.
    """
    return raw.distinct()


def _checked(df: DataFrame) -> DataFrame:
    """Adds typed payload fields and `_reason`, the first reject reason (null when valid)."""
    payload = F.col("payload")
    df = J.with_parsed(df, payload, "_v")
    v = F.col("_v")
    df = once(df, *[J.field_type(v, f).alias(f"_t_{f}") for f in ("name", "ip", "code", "status", "bias")],
               J.get_string(v, "name").alias("_name"), J.get_string(v, "ip").alias("_ip"),
               J.get_string(v, "code").alias("_code"), J.get_string(v, "status").alias("_status"),
               J.get_double(v, "bias").alias("_bias"),
               J.is_object(payload, v).alias("_obj")).drop("_v")
    t = {f: F.col(f"_t_{f}") for f in ("name", "ip", "code", "status", "bias")}
    bad_json = (~F.col("_obj") | ~J.is_string_or_null(t["name"]) | ~J.is_string_or_null(t["ip"])
                | ~J.is_string_or_null(t["code"]) | ~J.is_number_or_null(t["bias"]))
    reason = (F.when(payload.isNull(), "null_payload")
              .when(bad_json, "bad_json")
              .when(~J.status_ok(t["status"], F.col("_status")), "bad_status")
              .when(F.col("msg_key").isNull(), "null_key")
              .when(F.col("event_ts").isNull() | (F.col("event_ts") < F.lit(EPOCH).cast("timestamp")),
                    "bad_time"))
    return df.withColumn("_reason", reason)


def _decoded_cols() -> list[Column]:
    return [F.col("_name").alias("name"), F.col("_ip").alias("ip"), F.col("_code").alias("code"),
            F.when(F.col("_t_status").isNull(), F.lit("UP")).otherwise(F.col("_status")).alias("status"),
            F.coalesce(F.col("_bias"), F.lit(0.0)).alias("bias")]


def decode_records(records: DataFrame) -> DataFrame:
    """Decoded link records (schemas.DECODED) from deduplicated raw records."""
    return (_checked(records).where(F.col("_reason").isNull())
            .select(F.col("msg_key").alias("key"), F.col("event_ts").alias("ts"),
                    "ingest_ts", "log_partition", "log_offset", *_decoded_cols()))


def reject_records(records: DataFrame) -> DataFrame:
    """Every refused record with the first reason that applies."""
    return (_checked(records).where(F.col("_reason").isNotNull())
            .select("log_partition", "log_offset", "msg_key", "event_ts", "payload",
                    F.col("_reason").alias("reason")))


def split_records(records: DataFrame) -> DataFrame:
    """Raw records with `reason` (null for valid ones) and decoded columns.

    Useful when one pass must produce both the decoded table and the
    quarantine, as the ingest job does.
    """
    return (_checked(records)
            .select("topic", "log_partition", "log_offset", "event_ts", "ingest_ts", "msg_key",
                    "payload", F.col("_reason").alias("reason"), *_decoded_cols()))


def decoded_columns(valid: DataFrame) -> DataFrame:
    """Valid rows of split_records as decoded link records."""
    return valid.select(F.col("msg_key").alias("key"), F.col("event_ts").alias("ts"), "ingest_ts", "log_partition",
                        "log_offset", "name", "ip", "code", "status", "bias")


def reject_columns(refused: DataFrame) -> DataFrame:
    """Refused rows of split_records as quarantine records."""
    return refused.select("log_partition", "log_offset", "msg_key", "event_ts", "payload", "reason")


def decode(raw: DataFrame) -> DataFrame:
    """link_decode: valid, deduplicated, typed link records."""
    return decode_records(distinct_records(raw))


def rejects(raw: DataFrame) -> DataFrame:
    """link_rejects: the quarantine of refused records."""
    return reject_records(distinct_records(raw))


def arrival_order() -> Column:
    return F.struct("ingest_ts", "log_partition", "log_offset")


def as_link_events(decoded: DataFrame, slice_us: int = DEFAULT_SLICE_US) -> DataFrame:
    """The canonical frame order-aware jobs consume.

    Adds t_ms (event time in epoch ms), ord (arrival order) and slice (the
    arrival slice, monotone in ord).
    """
    return (decoded
            .withColumn("t_ms", F.unix_millis("ts"))
            .withColumn("ord", arrival_order())
            .withColumn("slice", F.floor(F.unix_micros("ingest_ts") / F.lit(slice_us)).cast("long")))


def link_events(spark: SparkSession, path: str, slice_us: int = DEFAULT_SLICE_US) -> DataFrame:
    """Read, decode and adapt a report topic dump in one call."""
    return as_link_events(decode(read_reports(spark, path)), slice_us)
