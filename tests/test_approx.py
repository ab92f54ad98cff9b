"""Approximate reports stay within their stated error of exact answers."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from linkpulse import jobs
from tests.conftest import data_dir


def _base():
    return os.path.join(data_dir(), "sf0.01")


def _rank_ok(values, q, got, tol):
    v = np.sort(np.asarray(values))
    n = len(v)
    ranks = np.flatnonzero(v == got) + 1
    return len(ranks) > 0 and np.any(np.abs(ranks - q * n) <= tol * n + 1)


def test_lateness_quantiles_rank_error(spark):
    ev = jobs.link_events(spark, _base())
    from linkpulse.operators.lateness import with_stream_time
    late = [r.l for r in with_stream_time(ev).selectExpr("st_ms - t_ms AS l").collect()]
    row = jobs.lateness_quantiles(spark, _base()).first()
    assert row.records == len(late) and row.max_lateness_ms == max(late)
    assert row.late_records == sum(1 for x in late if x > 0)
    for q, got in [(0.5, row.p50_ms), (0.99, row.p99_ms), (0.999, row.p999_ms)]:
        assert _rank_ok(late, q, got, 0.001)


def test_ingest_delay_quantiles_rank_error(spark):
    dec = jobs.link_decode(spark, _base()).selectExpr(
        "log_partition", "(unix_micros(ingest_ts) - unix_micros(ts)) / CAST(1000 AS DOUBLE) AS d").toPandas()
    for row in jobs.ingest_delay_quantiles(spark, _base()).collect():
        d = dec[dec.log_partition == row.log_partition].d.to_numpy()
        assert row.records == len(d)
        for q, got in [(0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)]:
            assert _rank_ok(d, q, got, 0.01)


def test_distinct_links_hourly_within_two_percent(spark):
    exact = {r.h: r.n for r in jobs.link_decode(spark, _base())
             .selectExpr("date_trunc('hour', ts) AS h", "key").groupBy("h")
             .agg(F.countDistinct("key").alias("n")).collect()}
    for r in jobs.distinct_links_hourly_approx(spark, _base()).collect():
        assert abs(r.keys_est - exact[r.hour_start]) <= max(1, round(0.02 * exact[r.hour_start]))


def test_bias_estimate_quality(spark):
    labels = {r.link_name: r.bias for r in jobs.raw_polls(spark, _base()).select("link_name", "bias").distinct().collect()}
    rows = jobs.link_bias_estimate(spark, _base()).collect()
    ok = sum(1 for r in rows
             if abs(r.bias_est - labels[r.link_name])
             <= 4 * math.sqrt(labels[r.link_name] * (1 - labels[r.link_name]) / r.polls) + 0.005)
    assert ok >= 0.99 * len(rows)


def test_hot_links_cover_every_one_percent_key(spark):
    counts = {r.key: r["count"] for r in jobs.link_decode(spark, _base()).groupBy("key").count().collect()}
    n = sum(counts.values())
    got = {r.key: r.records_est for r in jobs.hot_links_approx(spark, _base()).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.009 * n and abs(est - counts[k]) <= 0.0005 * n


def test_threshold_sweep_laws(spark):
    sweep = [r for r in jobs.sliding_alerts_threshold_sweep(spark, _base()).orderBy("threshold").collect()]
    assert [r.threshold for r in sweep] == list(range(1, 26))
    assert all(a.alerts >= b.alerts and a.links >= b.links for a, b in zip(sweep, sweep[1:]))
    assert sweep[19].alerts == jobs.sliding_alerts(spark, _base()).count()
