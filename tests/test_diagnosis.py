"""Alert context, detection delay and lost recoveries against plain recomputation row by row."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from linkpulse import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_dir(), "odd")



def test_alert_context(spark, base):
    summaries = {}
    for s in jobs.summary_json_import(spark, base).where("topic = 'link.tumbling' and key is not null").collect():
        summaries.setdefault(s.key, []).append((s.event_ts, s.log_partition, s.log_offset, s.up_count, s.down_count, s.toggle_count))
    alerts = jobs.monitor_json_import(spark, base).collect()
    expected = set()
    for a in alerts:
        known = [s for s in summaries.get(a.key, []) if s[0] <= a.event_ts]
        latest = max(known, key=lambda s: s[:3]) if known else (None,) * 6
        expected.add((a.log_partition, a.log_offset, a.event_ts, a.key, a.down_count, latest[0], *latest[3:]))
    got = [tuple(r) for r in jobs.alert_context(spark, base).collect()]
    assert set(got) == expected and len(got) == len(alerts)


def test_alert_detection_delay(spark, base):
    ends = {}
    for a in jobs.sliding_alerts(spark, base).collect():
        ends.setdefault(a.key, []).append(a.window_end_ms)
    expected = {}
    for e in (jobs.outage_episodes(spark, base)
              .withColumns({"start": F.unix_millis("start_ts"), "end": F.unix_millis("end_ts")}).collect()):
        first = min((x for x in ends.get(e.key, []) if e.start <= x <= e.end), default=None)
        expected[e.first_log_partition, e.first_log_offset] = (e.key, e.start_ts, e.down_reports, first, first and first - e.start)
    got = {tuple(r[:2]): tuple(r[2:]) for r in jobs.alert_detection_delay(spark, base).collect()}
    assert got == expected and any(r[3] for r in got.values())


def test_lost_recoveries(spark, base):
    links, end = {}, 0
    for r in jobs.link_events(spark, base).select("key", "t_ms", "ord", "ts", "status", "log_partition", "log_offset").collect():
        links.setdefault(unicodedata.normalize("NFC", r.key).strip().lower(), []).append(r)
        end = max(end, r.t_ms)
    expected = set()
    for link, rows in links.items():
        rows.sort(key=lambda r: (r.t_ms, r.ord))
        for r, after in zip(rows, rows[1:] + [None]):
            silence = (after.t_ms if after else end) - r.t_ms
            if r.status == "DOWN" and silence > 10_000:
                expected.add((r.log_partition, r.log_offset, r.ts, after and after.ts, after and after.status, silence))
    got = {(r.log_partition, r.log_offset, r.last_down_ts, r.next_ts, r.next_status, r.silence_ms)
           for r in jobs.lost_recoveries(spark, base).collect()}
    assert got == expected and got


def test_lost_recoveries_sends_no_link_to_one_task(spark, base):
    plan = jobs.lost_recoveries(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    # Reports are only joined by link and hour.
    assert plan.count("Join") == plan.count("Join LeftOuter") == 1
