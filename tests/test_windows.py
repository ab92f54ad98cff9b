"""Window jobs on hand-timed inputs with known results."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkpulse.operators import windows as W
from linkpulse.operators.folding import ordered_fold
from linkpulse.plans import windowed as WD
from tests.helpers import codes, link_frame, spec


@pytest.mark.parametrize("slice_every", [1, 2, 100])
def test_tumbling_half_open_and_closing_at_equality(spark, slice_every):
    ev = link_frame(spark, spec("a@2 b@6 c@10 d@16 e@32 f@35 z@40", "Link 1"), slice_every)
    out = WD.tumbling_summary(ev, 10)
    assert codes(out) == [(0, 10, "ab"), (10, 20, "cd"), (30, 40, "ef")]
    first = out.orderBy("window_start_ms").first()
    assert (first.up_count, first.down_count, first.name) == (2, 0, "Link1")


def test_tumbling_keys_share_stream_time(spark):
    rows = [("Link 1", 0, "a", "UP"), ("Link 1", 6, "b", "UP"), ("Link 2", 4, "a", "UP"), ("Link 2", 6, "b", "UP"),
            ("Link 1", 12, "c", "UP"), ("Link 1", 16, "d", "UP"), ("Link 1", 32, "e", "UP")]
    out = WD.tumbling_summary(link_frame(spark, rows), 10)
    got = [tuple(r) for r in out.orderBy("window_start_ms", "key").select("key", "window_start_ms", "codes", "name").collect()]
    assert got == [("Link 1", 0, "ab", "Link1"), ("Link 2", 0, "ab", "Link2"), ("Link 1", 10, "cd", "Link1")]


def test_hopping_overlap_without_negative_starts(spark):
    out = WD.hopping_summary(link_frame(spark, spec("a@0 b@7 c@10 d@15 z@30")), 10, 5)
    assert codes(out) == [(0, 10, "ab"), (5, 15, "bc"), (10, 20, "cd"), (15, 25, "d")]


def test_hopping_gaps_keep_repeated_rows(spark):
    out = WD.hopping_summary(link_frame(spark, spec("a@7 b@23 z@100")), 10, 5)
    assert codes(out) == [(0, 10, "a"), (5, 15, "a"), (15, 25, "b"), (20, 30, "b")]


@pytest.mark.parametrize("slice_every", [1, 3])
def test_sliding_entry_and_exit_windows(spark, slice_every):
    ev = link_frame(spark, spec("a@31 b@40 c@65 d@75 z@300", status="DOWN"), slice_every)
    out = WD.sliding_monitor(ev, 30)
    assert codes(out) == [(1, 31, "a"), (10, 40, "ab"), (32, 62, "b"), (35, 65, "bc"), (41, 71, "c"),
                          (45, 75, "cd"), (66, 96, "d"), (270, 300, "z")]
    assert WD.sliding_alerts(ev, 30, 0, 0).count() == 8
    assert [r.down_count for r in WD.sliding_alerts(ev, 30, 0, 2).orderBy("window_start_ms").collect()] == [2, 2, 2]


def test_sliding_boundary_records_diff_apart(spark):
    out = WD.sliding_monitor(link_frame(spark, spec("a@100 b@130 z@300")), 30)
    assert codes(out) == [(70, 100, "a"), (100, 130, "ab"), (101, 131, "b"), (270, 300, "z")]


@pytest.mark.parametrize("statuses,ups,downs,toggles,streak", [
    (["UP", "DOWN", "DOWN", "UP", "DOWN"], 2, 3, 3, 1),
    (["DOWN", "DOWN", "UP", "DOWN", "DOWN"], 1, 4, 2, 2),
    (["DOWN", "DOWN", "DOWN", "UP"], 1, 3, 1, 0),
    (["UP", None, "DOWN", "DOWN"], 2, 2, 1, 2),
    (["DOWN", None], 1, 1, 1, 0),
])
@pytest.mark.parametrize("slice_every", [1, 2, 10])
def test_folds_within_one_window(spark, statuses, ups, downs, toggles, streak, slice_every):
    rows = [("k", i, chr(97 + i), s) for i, s in enumerate(statuses)] + [("k", 1000, "z", "UP")]
    ev = link_frame(spark, rows, slice_every)
    s = WD.tumbling_summary(ev, 100).where("window_start_ms = 0").first()
    assert (s.up_count, s.down_count, s.toggle_count) == (ups, downs, toggles)
    m = WD.sliding_monitor(ev.where(F.col("t_ms") < 1000), 100, final_only=False)
    assert m.where("window_start_ms = 0").first().down_count == streak


def test_sliding_codes_of_a_busy_link_out_of_order(spark):
    rng = random.Random(5)
    rows = [("k", rng.randrange(i, i + 40) if rng.random() < 0.9 else max(i - 60, 0), rng.choice(["-", "é", "trace", ""]), "DOWN")
            for i in range(300)] + [("k", 1000, "z", "UP")]
    expected = {}
    for start in {s for _, t, _, _ in rows for s in (max(t - 30, 0), t + 1)}:
        inside = [code for _, t, code, _ in rows if start <= t <= start + 30]
        if inside and start + 30 <= 1000:
            expected[start] = "".join(inside)
    got = WD.sliding_monitor(link_frame(spark, rows), 30).collect()
    assert {w.window_start_ms: w.codes for w in got} == expected and len(got) == len(expected)


def test_late_records_replay(spark):
    ev = link_frame(spark, spec("a@2 b@12 x@5 y@6 c@11 z@30"))
    assert codes(WD.tumbling_summary_replay(ev, 10, 0)) == [(0, 10, "a"), (10, 20, "bc")]
    assert codes(WD.tumbling_summary_replay(ev, 10, 5)) == [(0, 10, "axy"), (10, 20, "bc")]
    assert codes(WD.tumbling_summary(ev, 10)) == [(0, 10, "axy"), (10, 20, "bc")]
    late = WD.late_records(ev, 10, 10, 5, 0).where("window_kind = 'tumbling'")
    assert sorted(r.log_offset for r in late.collect()) == [2, 3]


def test_open_windows_complement_closed(spark):
    ev = link_frame(spark, spec("a@2 b@12 x@5 y@6 c@11 z@30"))
    opened = WD.tumbling_summary_replay(ev, 10, 0, open_windows=True)
    assert codes(opened) == [(30, 40, "z")]


def test_update_stream_last_update_equals_window(spark):
    ev = link_frame(spark, spec("a@2 b@4 c@12 d@14 z@30"))
    ups = WD.tumbling_updates(ev, 10)
    assert [r.codes for r in ups.orderBy("log_offset").collect()] == ["a", "ab", "c", "cd", "z"]


def test_invalid_parameters_rejected(spark):
    ev = link_frame(spark, spec("a@1"))
    with pytest.raises(ValueError):
        WD.hopping_summary(ev, 10, 20)
    with pytest.raises(ValueError):
        WD.sliding_monitor(ev, 0)


def test_members_and_folds_of_sliding_windows_agree(spark):
    times = [0, 3, 9, 10, 11, 10, 25, 40, 41, 39, 60]
    ev = link_frame(spark, [("k", t, chr(97 + i), "DOWN" if i % 3 else "UP") for i, t in enumerate(times)])
    group = ["key", "window_start_ms", "window_end_ms"]
    joined = ordered_fold(W.sliding_members(ev, 10), group, ["code"], {"codes": ("", lambda codes, r: codes + r[0], "string")})
    folded = W.sliding_folds(ev, 10).select(*group, "codes")
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, folded.collect()))


def test_streaks_of_a_busy_link(spark):
    # 30,000 reports within one span of windows; every hundredth is UP.
    ev = spark.range(30_000).select(
        F.lit("k").alias("key"), F.col("id").alias("t_ms"), F.struct("id").alias("ord"), F.lit("-").alias("code"), F.lit("k").alias("name"),
        F.lit("ip").alias("ip"), F.when(F.col("id") % 100 == 0, "UP").otherwise("DOWN").alias("status"))
    got = {r.window_start_ms: r.down_count for r in W.sliding_folds(ev, 30_000, texts=False).collect()}
    assert got == {s: min(99, 30_000 - s) for s in range(30_000)}


@pytest.mark.parametrize("grace", [None, 0, 5])
def test_streaks_of_disordered_records(spark, grace):
    draw, rows, latest = random.Random(3), [], {}
    for i in range(300):
        rows.append((draw.choice("ab"), max(0, i + draw.randint(-15, 5)), draw.choice(["", "x", "yé"]), draw.choice(["DOWN", "DOWN", "UP", None])))
        latest[i] = max(r[1] for r in rows)
    ev = link_frame(spark, rows).join(spark.createDataFrame(list(latest.items()), "seq long, st_ms long"), "seq")
    expected = set()
    for key in "ab":
        own = [(t, code, status, latest[i] - grace if grace is not None else 0) for i, (k, t, code, status) in enumerate(rows) if k == key]
        for start in {s for t, _, _, seen in own for s in (max(t - 10, 0), t + 1) if s + 10 >= seen}:
            inside = [r for r in own if start <= r[0] <= start + 10 >= r[3]]
            streak = next((n for n, r in enumerate(reversed(inside)) if r[2] != "DOWN"), len(inside))
            if inside:
                expected.add((key, start, streak, "".join(r[1] for r in inside), inside[-1][2]))
    got = W.sliding_folds(ev, 10, grace).select("key", "window_start_ms", "down_count", "codes", "status").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_spans_without_enough_downs_are_left_out(spark, monkeypatch):
    # One record of link "b" in five is DOWN, all of "a" are.
    rows = [(k, 7 * i, "x", "DOWN" if k == "a" or i % 5 == 0 else "UP") for i in range(60) for k in "ab"]
    ev = link_frame(spark, rows)
    every = W.sliding_folds(ev, 30).where("down_count >= 4").collect()
    assert sorted(every) == sorted(W.sliding_folds(ev, 30, least=4).collect())

    def keys(batches):
        for rows in batches:
            nothing = [pa.nulls(len(rows), t) for t in (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([rows["key"], *nothing], ["key", "window_start_ms", "window_end_ms", "name", "ip", "down_count", "codes", "status"])

    monkeypatch.setattr(W.sliding, "folds", lambda *_: keys)
    assert {r.key for r in W.sliding_folds(ev, 30, least=4).collect()} == {"a"}
