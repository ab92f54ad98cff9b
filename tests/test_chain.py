"""From polls to result topics, and job outputs read back from their folders."""

import os
import tempfile

from pyspark.sql import functions as F

from linkpulse import jobs
from linkpulse.plans.quality import ingest
from linkpulse.sources import outputs as O
from tests.compare import assert_same
from tests.conftest import data_dir


def test_polls_reach_the_result_topics(spark):
    base, topics = os.path.join(data_dir(), "odd"), tempfile.mkdtemp(prefix="topics-")
    got = jobs.poll_to_alert_topics(spark, base, topics)
    tumbling = got.where("topic = 'link.tumbling'")
    counted = tumbling.agg(F.sum(F.get_json_object("value", "$.downCount").cast("long"))).first()[0]
    kept = jobs.outage_reports(spark, base).withColumn("t", F.unix_millis("poll_ts"))
    last = kept.agg(F.max("t")).first()[0]
    assert counted == kept.where(F.col("status") == "DOWN").where(F.floor(F.col("t") / 600_000) * 600_000 + 600_000 <= last).count()
    assert spark.read.parquet(f"{topics}/link.tumbling").count() == tumbling.count()


def test_ingest_writes_both_tables_and_counts(spark):
    base, folder = os.path.join(data_dir(), "odd"), tempfile.mkdtemp(prefix="ingest-")
    decoded, refused, metrics = ingest(jobs.raw_reports(spark, base), folder)
    assert_same(refused, jobs.link_rejects(spark, base).toPandas())
    assert metrics.select("valid", "rejected").first() == (decoded.count(), refused.count())


def test_result_topics_read_back(spark):
    base, topics = os.path.join(data_dir(), "odd"), tempfile.mkdtemp(prefix="topics-")
    messages = jobs.result_topic_messages(spark, base, topics)
    offsets = messages.groupBy("topic", "log_partition").agg(
        F.min("log_offset").alias("first"), F.max("log_offset").alias("last"), F.count_distinct("log_offset").alias("n"), F.count("*").alias("all"))
    assert offsets.where("first <> 0 or last <> n - 1 or n <> all").isEmpty()
    values = ["name", "codes", "up_count", "down_count", "toggle_count", "status"]
    for topic, job in (("link.tumbling", jobs.tumbling_summary), ("link.hopping", jobs.hopping_summary)):
        got = O.summary_messages(messages.where(F.col("topic") == topic)).select("key", F.unix_millis("event_ts").alias("window_end_ms"), *values)
        assert_same(got, job(spark, base).select(got.columns).toPandas())
    alerts = O.alert_messages(messages).select("key", F.unix_millis("event_ts").alias("window_end_ms"), "ip", "down_count", "codes", "status")
    assert_same(alerts, jobs.sliding_alerts(spark, base).select(alerts.columns).toPandas())
