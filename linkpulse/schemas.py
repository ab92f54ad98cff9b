"""Explicit schemas of the topics and of the frames the jobs produce.

Nothing is ever inferred: every read passes one of these.
"""

from pyspark.sql import types as T

# Raw report topic dump (link.status): one row per message read.
REPORTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Raw poll results that feed the report rule.
POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("link_name", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("poller", T.StringType()),
    T.StructField("poll_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rtt_ms", T.DoubleType()),
    T.StructField("code", T.StringType()),
    T.StructField("bias", T.DoubleType()),
])

# Raw messages of the result topics (link.tumbling, link.hopping, link.sliding).
WINDOW_OUTPUTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Window job settings.
APP_SETTINGS = T.StructType([
    T.StructField("app_id", T.StringType()),
    T.StructField("window_kind", T.StringType()),
    T.StructField("size_ms", T.LongType()),
    T.StructField("advance_ms", T.LongType()),
    T.StructField("grace_ms", T.LongType()),
    T.StructField("link_threshold", T.LongType()),
    T.StructField("source_topic", T.StringType()),
    T.StructField("sink_topic", T.StringType()),
])

# Shared event table, mapped onto link records by sources.events.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Decoded link status record, one per valid report.
DECODED = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("bias", T.DoubleType()),
])

SUMMARY_COLUMNS = ["key", "window_start_ms", "window_end_ms", "name", "codes",
                   "up_count", "down_count", "toggle_count", "status"]
MONITOR_COLUMNS = ["key", "window_start_ms", "window_end_ms", "name", "ip",
                   "down_count", "codes", "status"]
