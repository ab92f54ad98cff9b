"""Runnable jobs: each takes a SparkSession and a folder holding the topic
dumps (link_reports.parquet, link_polls.parquet, window_outputs.parquet,
app_settings.parquet, events.parquet) and returns a DataFrame.

Parameters default to the shipped job settings: tumbling 10 s; hopping 10 s
by 5 s; sliding 30 s, grace 0, threshold 20.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from linkpulse import session as S
from linkpulse.plans import alerts as A
from linkpulse.plans import approx as X
from linkpulse.plans import diagnosis as D
from linkpulse.plans import history as H
from linkpulse.plans import polls as PL
from linkpulse.plans import quality as QL
from linkpulse.plans import windowed as WD
from linkpulse.sources import events as E
from linkpulse.sources import outputs as O
from linkpulse.sources import polls as P
from linkpulse.sources import reports as R

DAY_MS = 86_400_000


def _p(base: str, table: str) -> str:
    return os.path.join(base, f"{table}.parquet")


def raw_reports(spark: SparkSession, base: str) -> DataFrame:
    return R.read_reports(spark, _p(base, "link_reports"))


def link_events(spark: SparkSession, base: str) -> DataFrame:
    return R.as_link_events(R.decode(raw_reports(spark, base)))


def stored_events(spark: SparkSession, base: str) -> DataFrame:
    """Decoded events, written once: most jobs read them several times, such as for windows and for the stream time."""
    return S.stored(link_events(spark, base), "events")


# --- ingest -----------------------------------------------------------------

def link_decode(spark, base, folder: str | None = None):
    """Writes the decoded table, the quarantine and their counts to `folder` and returns the decoded table."""
    decoded, _, _ = QL.ingest(raw_reports(spark, base), folder or S.job_dir(spark, "reports"))
    return decoded


def link_rejects(spark, base):
    return R.rejects(raw_reports(spark, base))


def ingest_metrics(spark, base):
    return QL.ingest_metrics(raw_reports(spark, base))


def ingest_quarantine_summary(spark, base):
    return QL.quarantine_summary(raw_reports(spark, base))


def retry_duplicates(spark, base):
    return QL.retry_duplicates(raw_reports(spark, base))


def key_variants(spark, base):
    return QL.key_variants(link_events(spark, base))


def partition_disorder(spark, base):
    return QL.partition_disorder(link_events(spark, base))


# --- windowed summaries and alerts -------------------------------------------

def tumbling_summary(spark, base):
    return WD.tumbling_summary(stored_events(spark, base), 10_000, 0)


def tumbling_summary_hourly(spark, base):
    return WD.tumbling_summary(stored_events(spark, base), 3_600_000, 0)


def hopping_summary(spark, base):
    return WD.hopping_summary(stored_events(spark, base), 10_000, 5_000, 0)


def session_summary(spark, base):
    return WD.session_summary(stored_events(spark, base), 10_000)


def sliding_monitor_all(spark, base):
    return WD.sliding_monitor(stored_events(spark, base), 30_000, 0)


def sliding_alerts(spark, base):
    return WD.sliding_alerts(stored_events(spark, base), 30_000, 0, 20)


def sliding_alerts_code_defaults(spark, base):
    return WD.sliding_alerts(stored_events(spark, base), 10_000, 1_000, 25)


def flap_alerts(spark, base):
    return WD.flap_alerts(stored_events(spark, base), 60_000, 0, 5)


def top_flapping_links(spark, base):
    return A.top_flapping_links(tumbling_summary(spark, base), 10)


def alert_incidents(spark, base):
    alerts = WD.sliding_alerts(stored_events(spark, base), 30_000, 0, 20, texts=False)
    return A.alert_incidents(S.stored(alerts.select("key", "window_start_ms", "window_end_ms", "down_count"), "alerts"))


def sliding_alerts_threshold_sweep(spark, base):
    windows = WD.sliding_monitor(stored_events(spark, base), 30_000, 0, texts=False)
    return A.threshold_sweep(spark, S.stored(windows.select("key", "down_count"), "streaks"), 25)


# --- replays of the stream's lateness rule -----------------------------------

def tumbling_summary_replay(spark, base):
    return WD.tumbling_summary_replay(stored_events(spark, base), 10_000, 0)


def open_window_state(spark, base):
    return WD.tumbling_summary_replay(stored_events(spark, base), 10_000, 0, open_windows=True)


def hopping_summary_replay(spark, base):
    return WD.hopping_summary_replay(stored_events(spark, base), 10_000, 5_000, 0)


def sliding_alerts_replay(spark, base):
    return WD.sliding_alerts_replay(stored_events(spark, base), 30_000, 0, 20)


def tumbling_update_stream(spark, base):
    return WD.tumbling_updates(stored_events(spark, base), 10_000, 0)


def late_record_audit(spark, base, folder: str | None = None):
    """Writes the dropped records beside the window results and returns them."""
    return S.stored(WD.late_records(stored_events(spark, base)), "late-records", folder)


def ordered_fold(spark, base):
    return WD.status_trails(stored_events(spark, base))


def tumbling_replay_per_partition(spark, base):
    return WD.tumbling_replay_per_partition(stored_events(spark, base), 10_000, 0)


# --- whole-history reports --------------------------------------------------

def status_transitions(spark, base):
    return H.status_transitions(stored_events(spark, base))


def outage_episodes(spark, base):
    return H.outage_episodes(stored_events(spark, base))


def link_mttr(spark, base):
    return H.link_mttr(outage_episodes(spark, base))


def hourly_downtime(spark, base):
    return H.hourly_downtime(outage_episodes(spark, base))


def concurrent_outages_hourly(spark, base):
    return H.concurrent_outages_hourly(outage_episodes(spark, base))


def max_down_streak_daily(spark, base):
    return H.max_down_streak_daily(stored_events(spark, base))


# --- approximate reports ----------------------------------------------------

def ingest_delay_quantiles(spark, base):
    return X.ingest_delay_quantiles(stored_events(spark, base))


def lateness_quantiles(spark, base):
    return X.lateness_quantiles(stored_events(spark, base))


def distinct_links_hourly_approx(spark, base):
    return X.distinct_links_hourly(stored_events(spark, base))


def hot_links_approx(spark, base):
    return X.hot_links(stored_events(spark, base), 0.01)


# --- polls ------------------------------------------------------------------

def raw_polls(spark, base):
    return P.read_polls(spark, _p(base, "link_polls"))


def outage_reports(spark, base):
    return PL.outage_reports(raw_polls(spark, base))


def poll_rejects(spark, base):
    return P.poll_rejects(raw_polls(spark, base))


def link_publish(spark, base, topics: str | None = None):
    """Writes the messages to the link.status folder of `topics` and returns them."""
    return S.stored(PL.link_publish(raw_polls(spark, base)), "link.status", topics)


def poll_availability_hourly(spark, base):
    return PL.poll_availability_hourly(raw_polls(spark, base))


def link_bias_estimate(spark, base):
    return PL.link_bias_estimate(raw_polls(spark, base))


# --- wire formats -----------------------------------------------------------

def summary_json_export(spark, base, topics: str | None = None):
    """Writes tumbling summaries to the link.tumbling folder of `topics` and returns them."""
    return S.stored(A.summary_export(tumbling_summary(spark, base)), "link.tumbling", topics)


def monitor_json_export(spark, base, topics: str | None = None):
    """Writes alerts to the link.sliding folder of `topics` and returns them."""
    return S.stored(A.monitor_export(sliding_alerts(spark, base)), "link.sliding", topics)


def raw_outputs(spark, base):
    return O.read_outputs(spark, _p(base, "window_outputs"))


def summary_json_import(spark, base, folder: str | None = None):
    """Valid summary messages; bad ones are written to summary-rejects in `folder`."""
    S.stored(O.quarantine(raw_outputs(spark, base), "summary"), "summary-rejects", folder)
    return O.summary_messages(raw_outputs(spark, base))


def monitor_json_import(spark, base, folder: str | None = None):
    """Valid alert messages; bad ones are written to alert-rejects in `folder`."""
    S.stored(O.quarantine(raw_outputs(spark, base), "alert"), "alert-rejects", folder)
    return O.alert_messages(raw_outputs(spark, base))


# --- shared event table -----------------------------------------------------

def _events(spark, base):
    return E.link_events(spark, _p(base, "events"))


def events_tumbling_daily(spark, base):
    return WD.tumbling_summary(_events(spark, base), DAY_MS, 0)


def events_hopping_daily(spark, base):
    return WD.hopping_summary(_events(spark, base), DAY_MS, DAY_MS // 2, 0)


def events_sliding_daily(spark, base):
    return WD.sliding_alerts(_events(spark, base), DAY_MS, 0, 2)


def poll_to_alert_topics(spark, base, topics: str | None = None):
    """Polls to alerts: writes reports to link.status, reads them back and writes what
    the three window jobs make of them to their topics. Links are polled once a
    minute, so windows are 60 times as long as for reports sent every second."""
    topics = topics or S.job_dir(spark, "topics")
    S.stored(poll_rejects(spark, base), "poll-rejects", topics)
    kept = S.stored(outage_reports(spark, base), "kept-polls", topics)
    ev = R.as_link_events(R.decode(S.stored(PL.status_topic(kept), "link.status", topics)), 3_600_000_000)
    return _published(topics, WD.tumbling_summary(ev, 600_000), WD.hopping_summary(ev, 600_000, 300_000),
                      WD.sliding_alerts(ev, 1_800_000, 0, 20)).select(
        "topic", F.col("msg_key").alias("key"), "window_start_ms", "window_end_ms", F.col("payload").alias("value"))


def _published(topics: str, tumbling: DataFrame, hopping: DataFrame, alerts: DataFrame) -> DataFrame:
    """Writes the results as messages to their topics' folders in `topics` and returns them with their window bounds."""
    values = {"link.tumbling": A.summary_export(tumbling), "link.hopping": A.summary_export(hopping),
              "link.sliding": A.monitor_export(alerts)}
    return reduce(DataFrame.unionByName, [
        S.stored(A.topic_messages(S.stored(rows, topic), topic), topic, topics) for topic, rows in values.items()])


def result_topic_messages(spark, base, topics: str | None = None):
    """Writes summaries and alerts to their topics and reads them back as any consumer of the topics would."""
    topics = topics or S.job_dir(spark, "topics")
    ev = stored_events(spark, base)
    _published(topics, WD.tumbling_summary(ev), WD.hopping_summary(ev), WD.sliding_alerts(ev))
    return O.read_outputs(spark, f"{topics}/link.*")


# --- how far alerts can be trusted --------------------------------------------

def alert_context(spark, base):
    return D.alert_context(monitor_json_import(spark, base), summary_json_import(spark, base).where("topic = 'link.tumbling'"))


def alert_detection_delay(spark, base):
    ev = stored_events(spark, base)
    return D.alert_detection_delay(S.stored(H.outage_episodes(ev), "episodes"), S.stored(WD.sliding_alerts(ev, texts=False), "alerts"))


def lost_recoveries(spark, base):
    # Named row by row: a join with the names would send all reports of a busy link to one task.
    return D.lost_recoveries(S.stored(link_events(spark, base).select(
        QL.normalise_key("key").alias("link"), "ts", "t_ms", "ord", "status", "log_partition", "log_offset"), "events"))
