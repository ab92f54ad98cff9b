"""Reports recomputed record by record from decoded events, without SQL."""

import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkpulse import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def events(spark, base):
    return jobs.link_events(spark, base).orderBy("ord").select(
        "key", "t_ms", "status", "code", "name", "log_partition", "log_offset").collect()


def summaries(records, size, replay=False):
    """Closed tumbling windows of records in arrival order: (key, start) to codes, ups, downs, toggles, last status, name."""
    windows, now = {}, -1
    for r in records:
        now, start = max(now, r.t_ms), r.t_ms // size * size
        if not replay or start + size > now:
            codes, ups, downs, toggles, status, _ = windows.get((r.key, start), ("", 0, 0, 0, None, None))
            down = r.status == "DOWN"
            windows[r.key, start] = (codes + (r.code or ""), ups + (not down), downs + down,
                                     toggles + (status is not None and r.status != status), r.status, r.name)
    return {place: w for place, w in windows.items() if place[1] + size <= now}


def test_key_variants(spark, base, events):
    spellings = {}
    for key, n in Counter(r.key for r in events).items():
        spellings.setdefault(unicodedata.normalize("NFC", key).strip().lower(), {})[key] = n
    expected = {(norm, len(keys), tuple(sorted(keys, key=str.encode)), sum(keys.values())) for norm, keys in spellings.items() if len(keys) > 1}
    assert {(r.norm_key, r.variants, tuple(r.raw_keys), r.records) for r in jobs.key_variants(spark, base).collect()} == expected


def test_flap_alerts(spark, base, events):
    expected = {(key, start, start + 60_000, w[3], w[1], w[2], w[4]) for (key, start), w in summaries(events, 60_000).items() if w[3] >= 5}
    got = jobs.flap_alerts(spark, base).select(
        "key", "window_start_ms", "window_end_ms", "toggle_count", "up_count", "down_count", "status").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_top_flapping_links(spark, base, events):
    toggles, windows = Counter(), Counter()
    for (key, _), w in summaries(events, 10_000).items():
        toggles[key] += w[3]
        windows[key] += 1
    order = sorted(toggles, key=lambda k: (-toggles[k], k.encode()))[:10]
    got = [tuple(r) for r in jobs.top_flapping_links(spark, base).orderBy("flap_rank").collect()]
    assert got == [(i + 1, k, toggles[k], windows[k]) for i, k in enumerate(order)]


def test_replay_per_partition(spark, base, events):
    expected = set()
    for partition in {r.log_partition for r in events}:
        records = sorted((r for r in events if r.log_partition == partition), key=lambda r: r.log_offset)
        for (key, start), (codes, ups, downs, toggles, status, name) in summaries(records, 10_000, replay=True).items():
            expected.add((partition, key, start, start + 10_000, name, codes, ups, downs, toggles, status))
    got = [tuple(r) for r in jobs.tumbling_replay_per_partition(spark, base).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_quarantine_summary(spark, base):
    hours = {(r.log_partition, r.log_offset): r.hour for r in jobs.raw_reports(spark, base).select(
        "log_partition", "log_offset", F.date_trunc("hour", "ingest_ts").alias("hour")).collect()}
    expected = Counter((hours[r.log_partition, r.log_offset], r.reason) for r in jobs.link_rejects(spark, base).collect())
    assert {(r.hour_start, r.reason): r.records for r in jobs.ingest_quarantine_summary(spark, base).collect()} == expected
