"""Continuous jobs over topic dumps return what their batch jobs return."""

import os

import pytest

from linkpulse import jobs
from linkpulse.plans import history as H
from linkpulse.streaming import replay
from tests.compare import assert_same
from tests.conftest import data_dir


def ended_episodes(spark, base):
    return H.outage_episodes(jobs.link_events(spark, base), ended_only=True)


def current_status(spark, base):
    return H.current_status(jobs.link_events(spark, base)).drop("last_ord")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("stream,batch", [
    (replay.tumbling_summary_stream, jobs.tumbling_summary_replay),
    (replay.hopping_summary_stream, jobs.hopping_summary_replay),
    (replay.stream_restart_resume, jobs.tumbling_summary_replay),
    (replay.link_decode_stream, jobs.link_decode),
    (replay.link_status_upsert_stream, current_status),
    (replay.link_status_upsert, current_status),
    (replay.window_results_upsert, jobs.tumbling_summary_replay),
    (replay.sliding_alerts_stream, jobs.sliding_alerts_replay),
    (replay.outage_reports_stream, jobs.outage_reports),
    (replay.link_publish_stream, jobs.link_publish),
    (replay.outage_episodes_stream, ended_episodes),
], ids=lambda f: f.__name__)
def test_stream_equals_batch(spark, stream, batch, scale):
    base = os.path.join(data_dir(), scale)
    expected = batch(spark, base)
    assert_same(stream(spark, base).select(*expected.columns), expected.toPandas())


def test_window_jobs_write_to_their_sink_topics(spark):
    base = os.path.join(data_dir(), "sf0.001")
    got = replay.window_apps_entry(spark, base)
    settings = spark.read.parquet(os.path.join(base, "app_settings.parquet"))
    assert {tuple(r) for r in got.select("app_id", "sink_topic").distinct().collect()} <= {
        tuple(r) for r in settings.select("app_id", "sink_topic").collect()}
    assert got.where("key is null or value is null").isEmpty() and not got.isEmpty()
    counts = replay.window_job_metrics(spark, base).groupBy("app_id").sum("records_in", "messages_out").collect()
    sent = {r.app_id: r["count"] for r in got.groupBy("app_id").count().collect()}
    assert {r[0]: r[2] for r in counts} == {r.app_id: sent.get(r.app_id, 0) for r in settings.collect()}
    assert {r[1] for r in counts} == {jobs.link_events(spark, base).count()}
