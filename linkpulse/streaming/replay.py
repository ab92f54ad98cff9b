"""Continuous jobs run over a topic's files until all are read, as after an outage of a job or to backfill its results.

Checkpoints and results lie in the shared folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from linkpulse import jobs
from linkpulse.plans import windowed as WD
from linkpulse.session import job_dir, stored
from linkpulse.streaming import apps
from linkpulse.streaming.ingest import IngestJob
from linkpulse.streaming.polls import ReportRuleJob
from linkpulse.streaming.reports import EpisodeJob, SlidingAlertJob, WindowSummaryJob
from linkpulse.streaming.tables import AlertTable, LinkStatusTable, WindowResultTable


def _halves(df: DataFrame, ts: str) -> list[DataFrame]:
    """The rows up to the middle of their time range, and those after it."""
    low, high = df.agg(F.min(F.unix_micros(ts)), F.max(F.unix_micros(ts))).first()
    middle = F.timestamp_micros(F.lit(((low or 0) + (high or 0)) // 2))
    return [df.where(F.col(ts) <= middle), df.where(F.col(ts) > middle)]


def _ingested(spark: SparkSession, base: str) -> IngestJob:
    job = IngestJob(spark, job_dir(spark, "ingest"))
    job.start(os.path.join(base, "link_reports.parquet")).awaitTermination()
    return job


def _done(job):
    job.start().awaitTermination()
    return job


def link_decode_stream(spark: SparkSession, base: str) -> DataFrame:
    return _ingested(spark, base).decoded()


def tumbling_summary_stream(spark: SparkSession, base: str) -> DataFrame:
    return _done(WindowSummaryJob(_ingested(spark, base), job_dir(spark, "tumbling"))).results()


def hopping_summary_stream(spark: SparkSession, base: str) -> DataFrame:
    return _done(WindowSummaryJob(_ingested(spark, base), job_dir(spark, "hopping"), 10_000, 5_000)).results()


def sliding_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    return _done(SlidingAlertJob(_ingested(spark, base), job_dir(spark, "sliding"))).results()


def link_status_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    return _done(LinkStatusTable(_ingested(spark, base), job_dir(spark, "status"))).read()


def outage_episodes_stream(spark: SparkSession, base: str) -> DataFrame:
    return _done(EpisodeJob(_ingested(spark, base), job_dir(spark, "episodes"))).results()


def stream_restart_resume(spark: SparkSession, base: str) -> DataFrame:
    """Runs the tumbling job on the earlier half of the arrivals, then new job objects
    from the same checkpoints on the rest; returns everything both emitted."""
    root = job_dir(spark, "restart")
    source, job = os.path.join(root, "link.status"), None
    for part in _halves(jobs.raw_reports(spark, base), "ingest_ts"):
        part.write.mode("append").parquet(source)
        ingest = IngestJob(spark, os.path.join(root, "ingest"))
        ingest.start(source).awaitTermination()
        job = _done(WindowSummaryJob(ingest, os.path.join(root, "tumbling")))
    return job.results()


def _reported(spark: SparkSession, base: str) -> ReportRuleJob:
    """The report rule after all polls."""
    job, source = ReportRuleJob(spark, job_dir(spark, "reports")), os.path.join(base, "link_polls.parquet")
    job.start(source).awaitTermination()
    job.complete(source).awaitTermination()
    return job


def outage_reports_stream(spark: SparkSession, base: str) -> DataFrame:
    return _reported(spark, base).reports()


def link_publish_stream(spark: SparkSession, base: str) -> DataFrame:
    return _reported(spark, base).messages()


def _window_apps(spark: SparkSession, base: str, ingest: IngestJob) -> DataFrame:
    settings = apps.read_settings(spark, os.path.join(base, "app_settings.parquet"))
    sinks = {row["app_id"]: row["sink_topic"] for row in settings.collect()}
    built = apps.build_jobs(settings, {"link.status": ingest}, job_dir(spark, "apps"))
    for query in [job.start() for job in built.values()]:
        query.awaitTermination()
    return reduce(DataFrame.unionByName, [
        job.messages().select(F.lit(app).alias("app_id"), F.lit(sinks[app]).alias("sink_topic"), "*")
        for app, job in built.items()])


def window_apps_entry(spark: SparkSession, base: str) -> DataFrame:
    """Runs every window job of the settings table side by side; returns the messages for their sink topics."""
    return _window_apps(spark, base, _ingested(spark, base))


def window_job_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Runs the window jobs and writes what each took in and sent out per hour to a metrics table."""
    ingest = _ingested(spark, base)
    messages = _window_apps(spark, base, ingest)
    settings = apps.read_settings(spark, os.path.join(base, "app_settings.parquet")).collect()
    every_app = F.explode(F.array(*(F.lit(row["app_id"]) for row in settings))).alias("app_id")
    hour = lambda ms: F.timestamp_millis(F.floor(ms / 3_600_000) * 3_600_000).alias("hour_start")
    taken = ingest.decoded().groupBy(hour(F.unix_millis("ts"))).agg(F.count("*").alias("records_in"))
    sent = messages.groupBy("app_id", hour(F.col("window_end_ms"))).agg(F.count("*").alias("messages_out"))
    # One row per job and hour on either side.
    counts = taken.select(every_app, "*").join(sent, ["app_id", "hour_start"], "full").fillna(0, ["records_in", "messages_out"])
    return stored(counts.select("app_id", "hour_start", "records_in", "messages_out"), "window-metrics")


# --- merged tables ----------------------------------------------------------

def link_status_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merges the report topic into a status table, in two batches of arrivals."""
    root = job_dir(spark, "link-status")
    source, ingest = os.path.join(root, "link.status"), IngestJob(spark, os.path.join(root, "ingest"))
    table = LinkStatusTable(ingest, os.path.join(root, "status"))
    for part in _halves(jobs.raw_reports(spark, base), "ingest_ts"):
        part.write.mode("append").parquet(source)
        ingest.start(source).awaitTermination()
        table.start().awaitTermination()
    return table.read()


def window_results_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merges tumbling results into a table by link and window start. The second delivery repeats the first one's rows."""
    rows = stored(jobs.tumbling_summary_replay(spark, base), "delivered")
    table = WindowResultTable(spark, job_dir(spark, "window-results"))
    table.deliver(_halves(rows.withColumn("closed", F.timestamp_millis("window_end_ms")), "closed")[0])
    table.deliver(rows)
    return table.read().select(*rows.columns)


def alert_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merges valid alert messages into the latest-alert table."""
    table = AlertTable(spark, job_dir(spark, "alert-state"))
    table.start(os.path.join(base, "window_outputs.parquet")).awaitTermination()
    return table.read()


def late_record_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Merges the corrections into the continuous job's results table and returns them."""
    table = WindowResultTable(spark, job_dir(spark, "window-results"))
    events = jobs.stored_events(spark, base)
    table.deliver(WD.tumbling_summary_replay(events))
    fixes = stored(WD.late_record_corrections(events), "corrections")
    table.deliver(fixes)
    return fixes
