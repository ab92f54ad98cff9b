"""Whole-history jobs over each link's reports in arrival order.

All scans go through operators.ordered, so a link's history is split by
arrival slice and never needs one task; runs of DOWN reports are found with a
running count of non-DOWN reports and grouped with partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from linkpulse.functions.folds import is_down
from linkpulse.operators.ordered import with_previous, with_running

HOUR_MS = 3_600_000


def status_transitions(ev: DataFrame) -> DataFrame:
    """Every record whose status differs from its predecessor's non-null status."""
    prev = with_previous(ev, ["key"], "ord", "slice", ["status"])
    return (prev.where(F.col("prev_status").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status")))
                .select("log_partition", "log_offset", "key", "ts",
                        F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")))


def _runs(ev: DataFrame, part: list[str]) -> DataFrame:
    """Adds `run`: DOWN rows get the number of non-DOWN rows before them, and a
    non-DOWN row joins the run it ends, so each group is one run plus its end."""
    down = is_down(F.col("status"))
    ev = with_running(ev, part, "ord", "slice", F.when(down, 0).otherwise(1).cast("long"), "_nd")
    return ev.withColumn("_down", down).withColumn(
        "run", F.when(F.col("_down"), F.col("_nd")).otherwise(F.col("_nd") - 1)).drop("_nd")


def down_runs(ev: DataFrame, unended: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive DOWN reports per link, and whether and when a later report ended them.

    Runs are numbered by the link's other reports before them, and each such report has a
    number, so some rows count no DOWN reports. `unended` has the rows that earlier
    reports left without an end; the link's first run goes on from there.
    """
    down = F.col("_down")
    runs = (_runs(ev, ["key"]).groupBy("key", "run").agg(
                F.count_if(down).alias("down_reports"),
                F.min(F.when(down, F.struct("ord", "log_partition", "log_offset", "ts"))).alias("_first"),
                F.max(F.when(down, F.struct("ord", "ts"))).alias("_last"),
                F.max(F.when(~down, F.struct("ord", "status", "ts"))).alias("_end"))
            .select("key", "run", "down_reports", F.col("_first.log_partition").alias("first_log_partition"),
                    F.col("_first.log_offset").alias("first_log_offset"),
                    F.col("_first.ts").alias("start_ts"), F.col("_last.ts").alias("end_ts"),
                    F.when(F.col("_end.status") == "UP", F.col("_end.ts")).alias("recovery_ts"),
                    F.col("_end").isNotNull().alias("ended")))
    if unended is None:
        return runs
    begun = unended.select("key", F.lit(0).cast("long").alias("run"), F.struct("*").alias("_begun"))
    first = lambda c: F.when(F.col("_begun").isNotNull(), F.col(f"_begun.{c}")).otherwise(F.col(c)).alias(c)
    reports = F.coalesce("down_reports", F.lit(0)) + F.coalesce("_begun.down_reports", F.lit(0))
    return runs.join(begun, ["key", "run"], "full").select(
        "key", "run", reports.alias("down_reports"), first("first_log_partition"), first("first_log_offset"), first("start_ts"),
        F.coalesce("end_ts", "_begun.end_ts").alias("end_ts"), "recovery_ts", F.coalesce("ended", F.lit(False)).alias("ended"))


def outage_episodes(ev: DataFrame, ended_only: bool = False) -> DataFrame:
    """Maximal runs of consecutive DOWN reports per link and what ended them.

    ended_only keeps the runs a later record ended, as the continuous job emits.
    """
    runs = down_runs(ev).where(F.col("down_reports") > 0)
    return (runs.where("ended") if ended_only else runs).select(
        "key", "first_log_partition", "first_log_offset", "start_ts", "end_ts", "down_reports", "recovery_ts")


def link_mttr(episodes: DataFrame) -> DataFrame:
    """Per link: episodes, recovered episodes, mean and longest repair time (ms)."""
    rec = F.col("recovery_ts").isNotNull() & (F.col("recovery_ts") >= F.col("start_ts"))
    repair = F.when(rec, F.unix_millis("recovery_ts") - F.unix_millis("start_ts"))
    return (episodes.groupBy("key").agg(
        F.count("*").alias("episodes"), F.count_if(rec).alias("recovered"),
        F.avg(repair).alias("mttr_ms"), F.max(repair).alias("max_repair_ms")))


def _down_parts(episodes: DataFrame) -> DataFrame:
    """Disjoint parts [from_ms, to_ms) of each link's down time: key, hour, from_ms, to_ms.

    Intervals [start_ts, recovery_ts) are cut at hour boundaries first, so the
    union is taken inside each (link, hour): of each piece, sorted by start, the
    part after the largest earlier end stays.
    """
    s, e = F.unix_millis("start_ts"), F.unix_millis("recovery_ts")
    iv = (episodes.where(F.col("recovery_ts") > F.col("start_ts"))
                  .select("key", s.alias("s"), e.alias("e")))
    h = F.lit(HOUR_MS)
    pieces = (iv.withColumn("hour", F.explode(F.sequence(F.floor(F.col("s") / h).cast("long"),
                                                          F.floor((F.col("e") - 1) / h).cast("long"))))
                .select("key", "hour",
                        F.greatest(F.col("s"), F.col("hour") * h).alias("ps"),
                        F.least(F.col("e"), (F.col("hour") + 1) * h).alias("to_ms")))
    w = (Window.partitionBy("key", "hour").orderBy("ps", "to_ms")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("from_ms", F.greatest("ps", F.max("to_ms").over(w)))
                  .where(F.col("to_ms") > F.col("from_ms")).select("key", "hour", "from_ms", "to_ms"))


def hourly_downtime(episodes: DataFrame) -> DataFrame:
    """Per link and UTC hour, milliseconds covered by the union of down intervals."""
    return (_down_parts(episodes).groupBy("key", "hour").agg(F.sum(F.col("to_ms") - F.col("from_ms")).alias("down_ms"))
                   .select("key", F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), "down_ms"))


def concurrent_outages_hourly(episodes: DataFrame) -> DataFrame:
    """Per UTC hour: links down at some time, the most down at once, and since when.

    Every start and end of down time changes the number of links down. Changes at
    one instant are added up first, so a recovery and a failure then don't overlap.
    """
    parts = _down_parts(episodes)
    links = parts.groupBy("hour").agg(F.count_distinct("key").alias("links_down"))
    change = F.inline(F.array(F.struct(F.col("from_ms").alias("at"), F.lit(1).alias("by")),
                              F.struct(F.col("to_ms").alias("at"), F.lit(-1).alias("by"))))
    changes = (parts.select("hour", change).groupBy("hour", "at").agg(F.sum("by").alias("by"))
                    .withColumn("minute", F.floor(F.col("at") / 60_000)))
    down = with_running(changes, ["hour"], "at", "minute", F.col("by"), "down")
    peak = down.groupBy("hour").agg(F.max(F.struct("down", (-F.col("at")).alias("earliest"))).alias("peak"))
    return links.join(peak, "hour").select(
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), "links_down",
        F.col("peak.down").alias("peak_links"), F.timestamp_millis(-F.col("peak.earliest")).alias("peak_start"))


def max_down_streak_daily(ev: DataFrame) -> DataFrame:
    """Per link and UTC day of ts: reports and the longest run of consecutive DOWN."""
    ev = ev.withColumn("report_day", F.to_date("ts"))
    runs = _runs(ev, ["key", "report_day"])
    g = (runs.groupBy("key", "report_day", F.when(F.col("_down"), F.col("run")).alias("_r"))
             .agg(F.count("*").alias("_n"), F.count_if("_down").alias("_d")))
    return g.groupBy("key", "report_day").agg(F.sum("_n").cast("long").alias("reports"),
                                              F.max("_d").cast("long").alias("max_down_streak"))


def current_status(ev: DataFrame) -> DataFrame:
    """Each link's last record in arrival order, with its report and DOWN counts."""
    return (ev.groupBy("key").agg(
        F.max_by(F.struct("name", "ip", "status", "code", "ts", "log_partition", "log_offset"),
                 F.col("ord")).alias("_last"),
        F.max("ord").alias("last_ord"),
        F.count("*").alias("reports"),
        F.count_if(is_down(F.col("status"))).alias("downs"))
        .select("key", "_last.*", "reports", "downs", "last_ord"))
