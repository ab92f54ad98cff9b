"""Jobs over poll results: the outage report rule, publishing and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from linkpulse.functions.wire import report_payload
from linkpulse.operators.ordered import with_previous
from linkpulse.sources import polls as P

REPORT_COLUMNS = ["poll_id", "link_name", "ip", "poll_ts", "status", "code", "bias"]


def outage_reports(raw: DataFrame) -> DataFrame:
    """Every DOWN poll and the first UP after a DOWN, per link in (poll_ts, poll_id) order.

    Links start UP, so a link's first usable poll is kept only when DOWN.
    """
    ev = P.as_poll_events(P.usable_polls(raw))
    prev = with_previous(ev, ["link_name"], "ord", "slice", ["status"])
    keep = (F.col("status") == "DOWN") | ((F.col("status") == "UP") & (F.col("prev_status") == "DOWN"))
    return prev.where(keep).select(*REPORT_COLUMNS)


def publish_messages(kept: DataFrame) -> DataFrame:
    """Keyed JSON report messages for the status topic from kept polls."""
    return kept.select("poll_id", F.col("link_name").alias("msg_key"),
                       F.date_trunc("millisecond", "poll_ts").alias("event_ts"),
                       report_payload(F.col("link_name"), F.col("ip"), F.col("code"),
                                      F.col("status"), F.col("bias")).alias("payload"))


def status_topic(kept: DataFrame) -> DataFrame:
    """Kept polls as records of the link.status topic, arriving by (poll_ts, poll_id)."""
    message = publish_messages(kept).join(kept.select("poll_id", "poll_ts"), "poll_id")
    return message.select(F.lit("link.status").alias("topic"), F.lit(0).alias("log_partition"),
                          F.col("poll_id").alias("log_offset"), "event_ts", F.col("poll_ts").alias("ingest_ts"),
                          "msg_key", "payload")


def link_publish(raw: DataFrame) -> DataFrame:
    return publish_messages(outage_reports(raw))


def poll_availability_hourly(raw: DataFrame) -> DataFrame:
    """Per link and UTC hour: usable polls, UP polls and their share."""
    u = P.usable_polls(raw)
    return (u.groupBy("link_name", F.date_trunc("hour", "poll_ts").alias("hour_start"))
             .agg(F.count("*").alias("polls"), F.count_if(F.col("status") == "UP").alias("up_polls"))
             .withColumn("availability", F.col("up_polls") / F.col("polls")))


def link_bias_estimate(raw: DataFrame) -> DataFrame:
    """Per link, the maximum-likelihood probability of an UP poll (up / polls).

    The recorded bias column is the label and is not read.
    """
    u = P.usable_polls(raw).select("link_name", "status")
    return (u.groupBy("link_name")
             .agg(F.count("*").alias("polls"), F.count_if(F.col("status") == "UP").alias("up_polls"))
             .withColumn("bias_est", F.col("up_polls") / F.col("polls")))
