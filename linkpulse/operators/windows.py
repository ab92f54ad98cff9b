"""Window assignment and the two-level ordered window fold.

Input frames follow sources.reports.as_link_events: key, t_ms, ord, slice,
status, code, name, ip (plus any pass-through columns).

- tumbling: [k*size, k*size + size), k = floor(t / size)
- hopping:  [k*advance, k*advance + size) for every k >= 0 whose window holds t
- sliding:  record-anchored, both bounds inclusive: each record at t anchors
  [max(t - diff, 0), that + diff] and [t + 1, t + 1 + diff]; equal windows
  count once; members are the key's records whose t lies inside.
- session:  a key's records without a silence of more than `gap` between them
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from linkpulse.functions import folds
from linkpulse.operators import sliding
from linkpulse.operators.ordered import with_previous, with_running

#: A key's records are put in order of event time in slices of so many milliseconds.
_SESSION_SLICE_MS = 60_000


def once(df: DataFrame, *cols) -> DataFrame:
    """Adds columns computed exactly once per row.

    The values pass through a one-element inline generator, which the
    optimizer does not inline into later projections, so reading several
    fields of an expensive struct does not evaluate it once per field.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def check_fixed(size_ms: int, advance_ms: int | None = None) -> None:
    if size_ms <= 0:
        raise ValueError("window size must be positive")
    if advance_ms is not None and not 0 < advance_ms <= size_ms:
        raise ValueError("advance must be positive and at most the window size")


def tumbling(ev: DataFrame, size_ms: int) -> DataFrame:
    """One row per record, with the bounds of its tumbling window."""
    check_fixed(size_ms)
    start = F.floor(F.col("t_ms") / F.lit(size_ms)).cast("long") * F.lit(size_ms)
    return (ev.withColumn("window_start_ms", start)
              .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))


def hopping(ev: DataFrame, size_ms: int, advance_ms: int) -> DataFrame:
    """One row per (record, window) for every hopping window holding the record.

    Expands each record into ceil(size / advance) rows at most; windows that
    would start before the epoch are not generated.
    """
    check_fixed(size_ms, advance_ms)
    t = F.col("t_ms")
    k_max = F.floor(t / F.lit(advance_ms)).cast("long")
    k_min = F.greatest(F.lit(0).cast("long"),
                       F.floor((t - F.lit(size_ms)) / F.lit(advance_ms)).cast("long") + 1)
    return (ev.withColumn("_k", F.explode(F.sequence(k_min, k_max)))
              .withColumn("window_start_ms", F.col("_k") * F.lit(advance_ms))
              .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
              .drop("_k"))


def sliding_members(ev: DataFrame, diff_ms: int, open_grace_ms: int | None = None) -> DataFrame:
    """One row per (window, member) of the record-anchored sliding windows.

    The range condition is turned into an equi-join on (key, bucket) with
    buckets of width diff: a window [s, s + diff] touches buckets floor(s/diff)
    and floor(s/diff) + 1 only, so each candidate pair is produced once and
    the hot link is spread over its time buckets instead of one task.
    With `open_grace_ms`, a record (with its stream time st_ms) anchors only
    windows that were still open when it arrived.
    """
    if diff_ms <= 0:
        raise ValueError("time difference must be positive")
    d = F.lit(diff_ms)
    begins = F.explode(F.array(F.greatest(F.col("t_ms") - d, F.lit(0).cast("long")), F.col("t_ms") + 1))
    if open_grace_ms is None:
        starts = ev.select("key", begins.alias("window_start_ms")).distinct()
    else:
        starts = (ev.select("key", "st_ms", begins.alias("window_start_ms"))
                    .where(F.col("window_start_ms") + d + F.lit(open_grace_ms) >= F.col("st_ms"))
                    .select("key", "window_start_ms").distinct())
    wins = starts.withColumn("_b", F.explode(F.array(F.floor(F.col("window_start_ms") / d).cast("long"),
                                                     F.floor(F.col("window_start_ms") / d).cast("long") + 1)))
    recs = ev.withColumn("_b", F.floor(F.col("t_ms") / d).cast("long"))
    joined = wins.join(recs, ["key", "_b"])
    return (joined.where((F.col("t_ms") >= F.col("window_start_ms"))
                         & (F.col("t_ms") <= F.col("window_start_ms") + d))
                  .withColumn("window_end_ms", F.col("window_start_ms") + d)
                  .drop("_b"))


def sliding_folds(ev: DataFrame, diff_ms: int, open_grace_ms: int | None = None, least: int = 0, texts: bool = True) -> DataFrame:
    """Bounds, trailing DOWN streak, codes and last values of each record-anchored sliding window.

    A window lies in the span of `diff_ms` in which it starts and in the next one. The
    records of both are sorted once per link and span, and the span's windows are looked
    up among them: no row per (window, member) is built, and a busy link is spread over
    its spans. `open_grace_ms` is as in `sliding_members`, and records then also join only
    windows that were open when they arrived. Windows with a streak below `least` are left
    out. Without `texts`, codes are null.
    """
    if diff_ms <= 0:
        raise ValueError("time difference must be positive")
    d, t = F.lit(diff_ms), F.col("t_ms")
    # The span after a record's own has no room for it, but a window may start there right after it.
    spans = F.sequence(F.greatest(F.floor(t / d) - 1, F.lit(0)).cast("long"), F.floor((t + 1) / d).cast("long"))
    seen = F.lit(0).cast("long") if open_grace_ms is None else F.col("st_ms") - F.lit(open_grace_ms)
    records = ev.select("key", F.explode(spans).alias("span"), seen.alias("seen"), "ord", t.alias("t"),
                        folds.is_down(F.col("status")).alias("down"), "status", "name", "ip", F.coalesce("code", F.lit("")).alias("code"))
    placed = records.repartition("key", "span")
    if least > 0:
        # A streak is no longer than the DOWN records around it, so most spans can be left out before any is looked through.
        placed = placed.withColumn("downs", F.count_if("down").over(Window.partitionBy("key", "span"))).where(F.col("downs") >= least).drop("downs")
    # Stream time never falls from one arrival to the next.
    placed = placed.sortWithinPartitions("key", "span", "seen", "ord").drop("ord")
    return placed.mapInArrow(sliding.folds(diff_ms, least, texts), "key string, window_start_ms long, window_end_ms long, "
                             "name string, ip string, down_count long, codes string, status string")


def sessions(ev: DataFrame, gap_ms: int) -> DataFrame:
    """One row per record, with the start of its session: the largest event time,
    up to its own, that follows more than `gap_ms` of silence of its key."""
    if gap_ms <= 0:
        raise ValueError("gap must be positive")
    t = F.col("t_ms")
    ev = ev.withColumns({"_order": F.struct("t_ms", "ord"), "_part": F.floor(t / F.lit(_SESSION_SLICE_MS)).cast("long")})
    ev = with_previous(ev, ["key"], "_order", "_part", ["t_ms"])
    first = F.when(F.col("prev_t_ms").isNull() | (t - F.col("prev_t_ms") > F.lit(gap_ms)), t)
    return (with_running(ev, ["key"], "_order", "_part", first, "window_start_ms", how="max")
            .drop("_order", "_part", "prev_t_ms", "has_prev"))


def fold_segments(members: DataFrame, group_cols: list[str], toggles: bool = True) -> DataFrame:
    """Ordered fold of members per group into one `seg` struct, in two levels
    (see functions.folds). Segments of the same group can be folded again,
    which is how streaming state absorbs each micro-batch.

    Level one uses built-in aggregates; only the codes and DOWN flags are
    collected as an arrival-sorted array. Toggles inside a segment come from
    a lag over the same (group, slice) partitioning, so they add a sort but no
    shuffle; toggles=False skips them (alerts do not report toggles).
    """
    status = F.col("status")
    if toggles:
        w = Window.partitionBy(*group_cols, "slice").orderBy("ord")
        prev = F.lag("status").over(w)
        members = members.withColumn("_tg", prev.isNotNull() & ~status.eqNullSafe(prev))
    down = folds.is_down(status)
    seg = (members.groupBy(*group_cols, "slice")
                  .agg(F.count(F.lit(1)).alias("_n"), F.count_if(down).alias("_downs"),
                       (F.count_if("_tg") if toggles else F.lit(0).cast("long")).alias("_toggles"),
                       F.min_by(F.struct("status"), F.col("ord")).alias("_first"),
                       F.max_by(F.struct("status", "name", "ip"), F.col("ord")).alias("_last"),
                       F.max("t_ms").alias("_max_t"),
                       F.sort_array(F.collect_list(F.struct("ord", "code", down.alias("d")))).alias("_ev"))
                  .select(*group_cols, "slice", folds.segment_from_parts(
                      F.col("_n"), F.col("_downs"), F.col("_toggles"), F.col("_first"), F.col("_last"),
                      F.col("_max_t"), F.col("_ev")).alias("seg")))
    return merge_segments(seg, group_cols)


def merge_segments(segs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Folds rows of (group_cols, slice, seg) into one seg per group, by slice."""
    grouped = (segs.groupBy(*group_cols)
                   .agg(F.sort_array(F.collect_list(F.struct("slice", "seg"))).alias("_segs")))
    return once(grouped, folds.combine(F.col("_segs")).alias("seg")).select(*group_cols, "seg")


def fold(members: DataFrame, group_cols: list[str], toggles: bool = True) -> DataFrame:
    """Ordered fold of members per group.

    Returns group_cols plus n, up_count, down_count, toggle_count, streak,
    max_t, codes, name, ip, status.
    """
    return fold_segments(members, group_cols, toggles).select(*group_cols, *folds.columns(F.col("seg")))


def closed(windows: DataFrame, grace_ms: int, st: "F.Column") -> DataFrame:
    """Keeps windows with window_end_ms + grace <= st (the stream time)."""
    return windows.where(F.col("window_end_ms") + F.lit(grace_ms) <= st)


def stream_time(ev: DataFrame) -> "F.Column":
    """Largest event time of all records, as a scalar subquery.

    It reads the records rather than folded windows, so the fold runs once.
    """
    return ev.select(F.max("t_ms")).scalar()
