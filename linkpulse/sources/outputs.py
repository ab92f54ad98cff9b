"""The result topics (link.tumbling, link.hopping, link.sliding) read back into rows.

Rows equal in (topic, log_partition, log_offset) are one message. Payloads are
parsed once into a VARIANT and checked field by field; bad messages go to a
quarantine with their coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from linkpulse import schemas
from linkpulse.functions import jsonfields as J

SUMMARY_TOPICS = ["link.tumbling", "link.hopping"]
ALERT_TOPICS = ["link.sliding"]


def read_outputs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WINDOW_OUTPUTS).parquet(path)


def distinct_messages(raw: DataFrame, topics: list[str]) -> DataFrame:
    return raw.where(F.col("topic").isin(topics)).dropDuplicates(["topic", "log_partition", "log_offset"])


def _count(v: Column, field: str) -> Column:
    """absent gives 0, null stays null, else the integer."""
    t = J.field_type(v, field)
    return F.when(t.isNull(), F.lit(0).cast("long")).otherwise(J.get_long(v, field))


def _checked(msgs: DataFrame, strings: list[str], counts: list[str]) -> DataFrame:
    payload = F.col("payload")
    df = J.with_parsed(msgs, payload, "_v")
    v = F.col("_v")
    ok = J.is_object(payload, v) & J.status_ok(J.field_type(v, "status"), J.get_string(v, "status"))
    for f in strings:
        ok = ok & J.is_string_or_null(J.field_type(v, f))
    for f in counts:
        ok = ok & J.is_integer_or_null(J.field_type(v, f)) & (
            J.absent_or_null(J.field_type(v, f)) | J.get_long(v, f).isNotNull())
    reason = F.when(payload.isNull(), F.lit("null_payload")).when(~F.coalesce(ok, F.lit(False)), F.lit("bad_payload"))
    return df.withColumn("_reason", reason)


def _coords() -> list[Column]:
    return [F.col("topic"), F.col("log_partition"), F.col("log_offset"), F.col("event_ts"),
            F.col("msg_key").alias("key")]


def summary_messages(raw: DataFrame) -> DataFrame:
    """Valid summary messages of the tumbling and hopping topics as typed rows."""
    c = _checked(distinct_messages(raw, SUMMARY_TOPICS), ["name", "codes"],
                 ["upCount", "downCount", "toggleCount"])
    v = F.col("_v")
    return c.where(F.col("_reason").isNull()).select(
        *_coords(), J.get_string(v, "name").alias("name"), J.get_string(v, "codes").alias("codes"),
        J.get_string(v, "status").alias("status"), _count(v, "upCount").alias("up_count"),
        _count(v, "downCount").alias("down_count"), _count(v, "toggleCount").alias("toggle_count"))


def alert_messages(raw: DataFrame) -> DataFrame:
    """Valid alert messages of the sliding topic as typed rows."""
    c = _checked(distinct_messages(raw, ALERT_TOPICS), ["name", "ip", "codes"], ["downCount"])
    v = F.col("_v")
    return c.where(F.col("_reason").isNull()).select(
        *_coords(), J.get_string(v, "name").alias("name"), J.get_string(v, "ip").alias("ip"),
        _count(v, "downCount").alias("down_count"), J.get_string(v, "codes").alias("codes"),
        J.get_string(v, "status").alias("status"))


def quarantine(raw: DataFrame, kind: str) -> DataFrame:
    """Refused messages of one wire format ('summary' or 'alert') with coordinates."""
    if kind == "summary":
        c = _checked(distinct_messages(raw, SUMMARY_TOPICS), ["name", "codes"],
                     ["upCount", "downCount", "toggleCount"])
    else:
        c = _checked(distinct_messages(raw, ALERT_TOPICS), ["name", "ip", "codes"], ["downCount"])
    return c.where(F.col("_reason").isNotNull()).select(
        "topic", "log_partition", "log_offset", "event_ts", "msg_key", "payload",
        F.col("_reason").alias("reason"))
