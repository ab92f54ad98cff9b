"""Order-aware window aggregates as a monoid over arrival-ordered segments.

A window's records are folded in two levels so no single group has to hold a
hot link's whole window:

1. segment: the records of one (window, arrival slice), sorted by arrival
   order, are summarised into counts, toggles, codes, last values and the
   trailing DOWN streak;
2. combine: a window's segments, sorted by slice, are merged left to right.
   The merge only needs each segment's first and last status, its size and
   its streak, so it is associative.

Rules (shared by summaries and alerts):
- up: status is not DOWN (null counts as up); down: status = 'DOWN'.
- toggle: a record after the first whose status differs (null-safe) from the
  previous record's status, when that previous status is not null.
- codes: codes concatenated in arrival order, null as empty.
- name, ip, status: the last record's, nulls kept.
- streak: records after the last record whose status is not DOWN.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _zero() -> Column:
    return F.lit(0).cast("long")


def _one() -> Column:
    return F.lit(1).cast("long")


def member(*extra: str) -> Column:
    """The struct collected per record; `ord` leads so sort_array sorts by arrival."""
    return F.struct("ord", "status", "code", "name", "ip", "t_ms", *extra)


def is_down(status: Column) -> Column:
    return status.eqNullSafe(F.lit("DOWN"))


def segment(ev: Column) -> Column:
    """Summary of one arrival-sorted array of member structs."""
    n = F.size(ev).cast("long")
    downs = F.size(F.filter(ev, lambda x: is_down(x["status"]))).cast("long")
    toggles = F.size(F.filter(ev, lambda x, i: (i > 0)
                              & F.get(ev, i - 1)["status"].isNotNull()
                              & ~x["status"].eqNullSafe(F.get(ev, i - 1)["status"]))).cast("long")
    first = F.get(ev, 0)
    last = F.element_at(ev, -1)
    streak = F.aggregate(ev, _zero(), lambda acc, x: F.when(is_down(x["status"]), acc + 1).otherwise(_zero()))
    return F.struct(
        n.alias("n"), (n - downs).alias("ups"), downs.alias("downs"), toggles.alias("toggles"),
        first["status"].alias("first_status"), last["status"].alias("last_status"),
        last["name"].alias("last_name"), last["ip"].alias("last_ip"),
        F.array_join(F.transform(ev, lambda x: F.coalesce(x["code"], F.lit(""))), "").alias("codes"),
        streak.alias("streak"),
        F.array_max(F.transform(ev, lambda x: x["t_ms"])).alias("max_t"),
    )


def segment_from_parts(n: Column, downs: Column, toggles: Column, first: Column, last: Column,
                       max_t: Column, ev: Column) -> Column:
    """A segment from built-in aggregates and an arrival-sorted array of
    struct<ord, code, d> (d: the record is DOWN). The trailing streak is the
    position of the last non-DOWN flag counted from the end."""
    n = n.cast("long")
    pos = F.array_position(F.reverse(F.transform(ev, lambda x: x["d"])), F.lit(False))
    streak = F.when(pos == 0, n).otherwise(pos - 1).cast("long")
    return F.struct(
        n.alias("n"), (n - downs).cast("long").alias("ups"), downs.cast("long").alias("downs"),
        toggles.cast("long").alias("toggles"), first["status"].alias("first_status"),
        last["status"].alias("last_status"), last["name"].alias("last_name"), last["ip"].alias("last_ip"),
        F.array_join(F.transform(ev, lambda x: F.coalesce(x["code"], F.lit(""))), "").alias("codes"),
        streak.alias("streak"), max_t.cast("long").alias("max_t"),
    )


def _merge(acc: Column, item: Column) -> Column:
    s = item["seg"]
    boundary = acc["last_status"].isNotNull() & ~s["first_status"].eqNullSafe(acc["last_status"])
    empty = acc["n"] == 0
    return F.struct(
        (acc["n"] + s["n"]).alias("n"),
        (acc["ups"] + s["ups"]).alias("ups"),
        (acc["downs"] + s["downs"]).alias("downs"),
        (acc["toggles"] + s["toggles"] + F.when(boundary, _one()).otherwise(_zero())).alias("toggles"),
        F.when(empty, s["first_status"]).otherwise(acc["first_status"]).alias("first_status"),
        s["last_status"].alias("last_status"),
        s["last_name"].alias("last_name"),
        s["last_ip"].alias("last_ip"),
        F.concat(acc["codes"], s["codes"]).alias("codes"),
        F.when(s["downs"] == s["n"], acc["streak"] + s["n"]).otherwise(s["streak"]).alias("streak"),
        F.greatest(acc["max_t"], s["max_t"]).alias("max_t"),
    )


def combine(segs: Column) -> Column:
    """Merges slice-sorted struct<slice, seg> items into one segment (same shape).

    codes are joined once with array_join rather than concatenated per step.
    """
    init = F.struct(_zero().alias("n"), _zero().alias("ups"), _zero().alias("downs"),
                    _zero().alias("toggles"), F.lit(None).cast("string").alias("first_status"),
                    F.lit(None).cast("string").alias("last_status"),
                    F.lit(None).cast("string").alias("last_name"), F.lit(None).cast("string").alias("last_ip"),
                    F.lit("").alias("codes"), _zero().alias("streak"), F.lit(None).cast("long").alias("max_t"))
    no_codes = F.transform(segs, lambda x: F.struct(x["slice"].alias("slice"),
                                                     x["seg"].withField("codes", F.lit("")).alias("seg")))
    folded = F.aggregate(no_codes, init, _merge)
    merged = folded.withField("codes", F.array_join(F.transform(segs, lambda x: x["seg"]["codes"]), ""))
    # Most groups hold one segment; CASE evaluates only the branch it takes.
    return F.when(F.size(segs) == 1, F.get(segs, 0)["seg"]).otherwise(merged)


def columns(seg: Column) -> list[Column]:
    """Output columns of a window segment."""
    return [seg["n"].alias("n"), seg["ups"].alias("up_count"), seg["downs"].alias("down_count"),
            seg["toggles"].alias("toggle_count"), seg["streak"].alias("streak"), seg["max_t"].alias("max_t"),
            seg["codes"].alias("codes"), seg["last_name"].alias("name"), seg["last_ip"].alias("ip"),
            seg["last_status"].alias("status")]
