"""Ordered scans and whole-history jobs against brute-force versions."""

import random

import pytest
from pyspark.sql import functions as F

from linkpulse.operators.ordered import with_previous, with_running
from linkpulse.plans import alerts as A
from linkpulse.plans import history as H
from tests.helpers import link_frame


def _random_rows(seed, n=200, keys=("a", "b", "c")):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        st = rnd.choice(["UP", "DOWN", "DOWN", None])
        rows.append((rnd.choice(keys), rnd.randrange(0, 5000), "x", st))
    return rows


@pytest.mark.parametrize("seed,slice_every", [(1, 1), (2, 3), (3, 50)])
def test_scans_match_brute_force(spark, seed, slice_every):
    rows = _random_rows(seed)
    ev = link_frame(spark, rows, slice_every)
    prev = {r.seq: (r.prev_status, r.has_prev) for r in
            with_previous(ev, ["key"], "ord", "slice", ["status"]).collect()}
    run = {r.seq: r.m for r in with_running(ev, [], "ord", "slice", F.col("t_ms"), "m", "max").collect()}
    last, seen, best = {}, set(), -1
    for i, (k, t, _, s) in enumerate(rows):
        assert prev[i] == ((last.get(k), k in seen))
        best = max(best, t)
        assert run[i] == best
        last[k] = s
        seen.add(k)


@pytest.mark.parametrize("seed", [4, 5])
def test_episodes_and_transitions_brute_force(spark, seed):
    rows = _random_rows(seed)
    ev = link_frame(spark, rows, 4)
    got = {(r.key, r.first_log_offset, r.down_reports, r.recovery_ts is not None)
           for r in H.outage_episodes(ev).collect()}
    exp, open_run, trans, last = set(), {}, set(), {}
    for i, (k, t, _, s) in enumerate(rows):
        if k in last and last[k] is not None and s != last[k]:
            trans.add(i)
        last[k] = s
        if s == "DOWN":
            open_run.setdefault(k, [i, 0])[1] += 1
        elif k in open_run:
            first, n = open_run.pop(k)
            exp.add((k, first, n, s == "UP"))
    for k, (first, n) in open_run.items():
        exp.add((k, first, n, False))
    assert got == exp
    assert {r.log_offset for r in H.status_transitions(ev).collect()} == trans


def test_streak_daily_and_incidents(spark):
    rows = [("k", 0, "a", "DOWN"), ("k", 1, "b", "DOWN"), ("k", 2, "c", "UP"), ("k", 3, "d", "DOWN"),
            ("k", 90_000_000, "e", "DOWN")]
    out = {(str(r.report_day), r.reports, r.max_down_streak) for r in H.max_down_streak_daily(link_frame(spark, rows, 1)).collect()}
    assert out == {("1970-01-01", 4, 2), ("1970-01-02", 1, 1)}
    alerts = spark.createDataFrame([("k", 0, 30, 3), ("k", 31, 61, 5), ("k", 100, 130, 2), ("j", 5, 35, 1)],
                                   "key string, window_start_ms long, window_end_ms long, down_count long")
    inc = sorted(tuple(r) for r in A.alert_incidents(alerts).collect())
    assert inc == [("j", 5, 35, 1, 1), ("k", 0, 61, 2, 5), ("k", 100, 130, 1, 2)]


def test_hourly_downtime_union(spark):
    h = 3_600_000
    eps = spark.createDataFrame([("k", 0, h + 10), ("k", 100, 200), ("k", 2 * h - 5, 2 * h + 5)],
                                "key string, s long, e long").select(
        "key", F.timestamp_millis("s").alias("start_ts"), F.timestamp_millis("e").alias("recovery_ts"))
    got = sorted((r.hour_start.hour if r.hour_start.day == 1 else 99, r.down_ms) for r in H.hourly_downtime(eps).collect())
    assert got == [(0, h), (1, 15), (2, 5)]
