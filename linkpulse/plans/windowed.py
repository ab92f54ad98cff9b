"""Windowed link summaries and sliding-window alerts over link events.

All functions take the canonical event frame (sources.reports.as_link_events
or sources.events.as_link_events) and return DataFrames; nothing is
collected. Only closed windows are returned: window_end_ms + grace <= ST, where
ST is the largest event time of all records, all keys together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from linkpulse import schemas
from linkpulse.operators import windows as W
from linkpulse.operators.folding import ordered_fold

GROUP = ["key", "window_start_ms", "window_end_ms"]


def summaries(ev: DataFrame, assigned: DataFrame, grace_ms: int = 0, final_only: bool = True) -> DataFrame:
    """Summary columns per (key, window) of the records `ev`, assigned to windows in `assigned`."""
    folded = W.fold(assigned, GROUP)
    if final_only:
        folded = W.closed(folded, grace_ms, W.stream_time(ev))
    return folded.select(*schemas.SUMMARY_COLUMNS)


def tumbling_summary(ev: DataFrame, size_ms: int = 10_000, grace_ms: int = 0,
                     final_only: bool = True) -> DataFrame:
    """Per link and tumbling window: ups, downs, toggles, codes, last name and status."""
    return summaries(ev, W.tumbling(ev, size_ms), grace_ms, final_only)


def hopping_summary(ev: DataFrame, size_ms: int = 10_000, advance_ms: int = 5_000,
                    grace_ms: int = 0, final_only: bool = True) -> DataFrame:
    """As tumbling_summary over overlapping windows starting every advance_ms."""
    return summaries(ev, W.hopping(ev, size_ms, advance_ms), grace_ms, final_only)


def session_summary(ev: DataFrame, gap_ms: int = 10_000, grace_ms: int = 0) -> DataFrame:
    """As tumbling_summary over each link's bursts of reports, which silence of more than `gap_ms` separates.

    Bounds are the first and last event time. A session is closed once a record
    at the present stream time could no longer extend it.
    """
    folded = W.fold(W.sessions(ev, gap_ms), ["key", "window_start_ms"]).withColumn("window_end_ms", F.col("max_t"))
    return (folded.where(F.col("window_end_ms") + F.lit(gap_ms + grace_ms) < W.stream_time(ev))
            .select(*schemas.SUMMARY_COLUMNS))


def sliding_monitor(ev: DataFrame, diff_ms: int = 30_000, grace_ms: int = 0,
                    final_only: bool = True, least: int = 0, texts: bool = True) -> DataFrame:
    """Every sliding window with its trailing DOWN streak (of at least `least`), codes (if `texts`) and last values."""
    folded = W.sliding_folds(ev, diff_ms, least=least, texts=texts)
    return W.closed(folded, grace_ms, W.stream_time(ev)) if final_only else folded


def sliding_alerts(ev: DataFrame, diff_ms: int = 30_000, grace_ms: int = 0,
                   threshold: int = 20, texts: bool = True) -> DataFrame:
    """Closed sliding windows whose trailing DOWN streak is at least threshold."""
    return sliding_monitor(ev, diff_ms, grace_ms, least=threshold, texts=texts)


def flap_alerts(ev: DataFrame, size_ms: int = 60_000, grace_ms: int = 0, min_toggles: int = 5) -> DataFrame:
    """Closed tumbling windows in which a link changed status at least min_toggles times."""
    return (tumbling_summary(ev, size_ms, grace_ms)
            .where(F.col("toggle_count") >= F.lit(min_toggles))
            .select("key", "window_start_ms", "window_end_ms", "toggle_count",
                    "up_count", "down_count", "status"))


# ---------------------------------------------------------------------------
# Replays of the stream's lateness rule (operators.lateness).
# ---------------------------------------------------------------------------

def _replayed(ev: DataFrame, assigned: DataFrame, grace_ms: int, group: list[str], closed_side: bool) -> DataFrame:
    from linkpulse.operators import lateness as L
    folded = W.fold(L.counted(assigned, grace_ms), group)
    st = W.stream_time(ev)
    end = F.col("window_end_ms") + F.lit(grace_ms)
    return folded.where(end <= st if closed_side else end > st)


def tumbling_summary_replay(ev: DataFrame, size_ms: int = 10_000, grace_ms: int = 0,
                            open_windows: bool = False) -> DataFrame:
    """Tumbling summaries that drop records arriving after their window closed.

    The record that first reaches the final stream time is always counted, so
    the largest t over counted windows equals the final stream time.
    With open_windows=True, returns the windows still open at the end instead.
    """
    from linkpulse.operators import lateness as L
    assigned = W.tumbling(L.with_stream_time(ev), size_ms)
    return _replayed(ev, assigned, grace_ms, GROUP, not open_windows).select(*schemas.SUMMARY_COLUMNS)


def hopping_summary_replay(ev: DataFrame, size_ms: int = 10_000, advance_ms: int = 5_000,
                           grace_ms: int = 0) -> DataFrame:
    """Hopping summaries with the lateness rule applied per (record, window)."""
    from linkpulse.operators import lateness as L
    assigned = W.hopping(L.with_stream_time(ev), size_ms, advance_ms)
    return _replayed(ev, assigned, grace_ms, GROUP, True).select(*schemas.SUMMARY_COLUMNS)


def sliding_alerts_replay(ev: DataFrame, diff_ms: int = 30_000, grace_ms: int = 0,
                          threshold: int = 20) -> DataFrame:
    """Sliding alerts where a record opens and joins only windows open on its arrival.

    Windows are inclusive of their end, so a window accepts records while
    window_end_ms + grace >= ST(r), and closes once the largest t of all records
    has passed that.
    """
    from linkpulse.operators import lateness as L
    folded = W.sliding_folds(L.with_stream_time(ev), diff_ms, grace_ms, threshold)
    return W.closed(folded, grace_ms + 1, W.stream_time(ev))


def tumbling_updates(ev: DataFrame, size_ms: int = 10_000, grace_ms: int = 0) -> DataFrame:
    """The tumbling table as a change log: one update per counted record.

    Each row carries the window's aggregate over its counted records up to and
    including that one, in arrival order. Late records emit nothing.
    """
    from pyspark.sql import Window
    from linkpulse.operators import lateness as L
    rows = L.counted(W.tumbling(L.with_stream_time(ev), size_ms), grace_ms)
    w = Window.partitionBy("key", "window_start_ms").orderBy("ord")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("status").over(w)
    toggle = (prev.isNotNull() & ~F.col("status").eqNullSafe(prev)).cast("long")
    down = F.col("status").eqNullSafe(F.lit("DOWN"))
    return (rows.withColumn("_toggle", toggle)
                .select("log_partition", "log_offset", "key", "window_start_ms", "window_end_ms",
                        "name",
                        F.array_join(F.collect_list(F.coalesce("code", F.lit(""))).over(upto), "").alias("codes"),
                        F.count_if(~down).over(upto).alias("up_count"),
                        F.count_if(down).over(upto).alias("down_count"),
                        F.sum("_toggle").over(upto).cast("long").alias("toggle_count"),
                        "status"))


def late_records(ev: DataFrame, tumbling_ms: int = 10_000, hopping_ms: int = 10_000,
                 advance_ms: int = 5_000, grace_ms: int = 0) -> DataFrame:
    """Every (record, window) pair a tumbling or hopping window dropped as late."""
    from linkpulse.operators import lateness as L
    ev = L.with_stream_time(ev)
    cols = ["window_kind", "log_partition", "log_offset", "key", "ts", "window_start_ms",
            "window_end_ms", "st_ms", "late_by_ms"]
    tum = L.dropped(W.tumbling(ev, tumbling_ms), grace_ms).withColumn("window_kind", F.lit("tumbling"))
    hop = L.dropped(W.hopping(ev, hopping_ms, advance_ms), grace_ms).withColumn("window_kind", F.lit("hopping"))
    return tum.select(*cols).unionByName(hop.select(*cols))


def late_record_corrections(ev: DataFrame, size_ms: int = 10_000, grace_ms: int = 0) -> DataFrame:
    """Tumbling summaries, all records counted, of the closed windows that dropped late ones.

    `correction` is "added" where every record came late, so that the continuous
    job emitted no such window, else "changed".
    """
    from linkpulse.operators import lateness as L
    late = (L.dropped(W.tumbling(L.with_stream_time(ev), size_ms), grace_ms)
            .groupBy(*GROUP).agg(F.count("*").alias("late_records")))
    kind = F.when(F.col("up_count") + F.col("down_count") == F.col("late_records"), "added").otherwise("changed")
    return (tumbling_summary(ev, size_ms, grace_ms).join(late, GROUP)
            .select(*schemas.SUMMARY_COLUMNS, kind.alias("correction"), "late_records"))


def status_trails(ev: DataFrame, size_ms: int = 10_000, grace_ms: int = 0) -> DataFrame:
    """Per closed tumbling window, two folds: the trail of status changes (D for
    DOWN, U for others), and a pressure that rises with each DOWN and falls, never
    below 0, with each other record."""
    def trail(value, record):
        letter = "D" if record[0] == "DOWN" else "U"
        return value if value.endswith(letter) else value + letter

    def pressure(value, record):
        return value + 1 if record[0] == "DOWN" else max(value - 1, 0)

    members = W.closed(W.tumbling(ev, size_ms), grace_ms, W.stream_time(ev))
    return ordered_fold(members, GROUP, ["status"], {"trail": ("", trail, "string"), "pressure": (0, pressure, "long")})


def tumbling_replay_per_partition(ev: DataFrame, size_ms: int = 10_000, grace_ms: int = 0,
                                  offset_slice: int = 1 << 16) -> DataFrame:
    """Tumbling replay with one stream time per log partition, in offset order.

    Windows are kept per (log_partition, key). A partition's final stream time
    is its largest t, joined back from a table with one row per partition.
    """
    from linkpulse.operators import lateness as L
    part_ev = (ev.withColumn("ord", F.struct("log_offset"))
                 .withColumn("_oslice", F.floor(F.col("log_offset") / F.lit(offset_slice)).cast("long")))
    with_st = L.with_stream_time(part_ev, slice_col="_oslice", part=["log_partition"], order="log_offset")
    assigned = L.counted(W.tumbling(with_st, size_ms), grace_ms)
    group = ["log_partition"] + GROUP
    folded = W.fold(assigned, group)
    final = folded.groupBy("log_partition").agg(F.max("max_t").alias("_pst"))
    return (folded.join(F.broadcast(final), "log_partition")
                  .where(F.col("window_end_ms") + F.lit(grace_ms) <= F.col("_pst"))
                  .select("log_partition", *schemas.SUMMARY_COLUMNS))
