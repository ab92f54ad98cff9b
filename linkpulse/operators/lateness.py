"""Replay of the stream's per-record lateness rule in batch.

ST(r), the stream time a record sees, is the largest event time of all
records that arrived up to and including it, all keys together. It is an
inclusive running max in arrival order, computed with operators.ordered over
fine arrival slices, so no task holds more than one slice of all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from linkpulse.operators.ordered import with_running

# Stream-time scan slices: one second of ingest time.
ST_SLICE_US = 1_000_000


def with_stream_time(ev: DataFrame, slice_col: str = "_st_slice", part: list[str] | None = None,
                     order: str = "ord") -> DataFrame:
    """Adds st_ms = ST(r). Without `part` one stream time is shared by all keys."""
    if slice_col == "_st_slice":
        ev = ev.withColumn("_st_slice", F.floor(F.unix_micros("ingest_ts") / F.lit(ST_SLICE_US)).cast("long"))
    out = with_running(ev, part or [], order, slice_col, F.col("t_ms"), "st_ms", "max")
    return out.drop("_st_slice") if slice_col == "_st_slice" else out


def counted(assigned: DataFrame, grace_ms: int, inclusive_end: bool = False) -> DataFrame:
    """Keeps (record, window) rows whose window was still open when the record arrived.

    Fixed windows accept a record while window_end_ms + grace > ST(r); sliding
    windows, whose end is inclusive, while window_end_ms + grace >= ST(r).
    """
    end = F.col("window_end_ms") + F.lit(grace_ms)
    return assigned.where(end >= F.col("st_ms") if inclusive_end else end > F.col("st_ms"))


def dropped(assigned: DataFrame, grace_ms: int) -> DataFrame:
    """The complement of counted for fixed windows, with how late each record was."""
    late_by = F.col("st_ms") - F.col("window_end_ms") - F.lit(grace_ms)
    return assigned.where(late_by >= 0).withColumn("late_by_ms", late_by)
