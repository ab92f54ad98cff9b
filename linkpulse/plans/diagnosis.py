"""How far alerts and reports can be trusted: alerts beside what else was known, and links gone silent.

Nearest earlier or later rows are found by ordered scans over both tables together, so a
busy link is spread over its hours and no pair is built that isn't returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from linkpulse.operators.ordered import with_previous, with_running

HOUR_MS = 3_600_000


def alert_context(alerts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each alert message with its link's latest summary message up to that time."""
    place = F.struct("event_ts", "log_partition", "log_offset")
    known = summaries.where("key is not null").select(
        "key", "event_ts", "log_partition", "log_offset", F.lit(None).cast("long").alias("down_count"), F.lit(0).alias("alert"),
        F.struct("event_ts", "log_partition", "log_offset", "up_count", F.col("down_count").alias("downs"), "toggle_count").alias("summary"))
    both = known.unionByName(alerts.select(*known.columns[:5], F.lit(1).alias("alert")), allowMissingColumns=True)
    both = both.withColumns({"place": F.struct("event_ts", "alert", place.alias("message")),
                             "hour": F.floor(F.unix_millis("event_ts") / HOUR_MS)})
    found = with_running(both, ["key"], "place", "hour", F.col("summary"), "latest", "max").where("alert = 1")
    return found.select("log_partition", "log_offset", "event_ts", "key", "down_count", F.col("latest.event_ts").alias("summary_ts"),
                        F.col("latest.up_count").alias("summary_ups"), F.col("latest.downs").alias("summary_downs"),
                        F.col("latest.toggle_count").alias("summary_toggles"))


def alert_detection_delay(episodes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each outage with its first alert, and how long after its start that came; null if no alert caught it."""
    outages = episodes.select("first_log_partition", "first_log_offset", "key", "start_ts", "end_ts", "down_reports",
                              F.unix_millis("start_ts").alias("at"), F.lit(1).alias("outage"))
    ends = alerts.select("key", F.col("window_end_ms").alias("at"), F.lit(0).alias("outage"))
    # Latest first: the last alert passed is the next one in time. At one instant the alert comes first.
    both = outages.unionByName(ends, allowMissingColumns=True).withColumns({
        "place": F.struct((-F.col("at")).alias("back"), "outage"), "hour": F.floor(-F.col("at") / HOUR_MS)})
    found = with_running(both, ["key"], "place", "hour", F.when(F.col("outage") == 0, -F.col("at")), "next", "max").where("outage = 1")
    first = F.when(-F.col("next") <= F.unix_millis("end_ts"), -F.col("next"))
    return (found.withColumn("first_alert_ms", first)
            .select("first_log_partition", "first_log_offset", "key", "start_ts", "down_reports", "first_alert_ms",
                    (F.col("first_alert_ms") - F.col("at")).alias("delay_ms")))


def lost_recoveries(ev: DataFrame, limit_ms: int = 10_000) -> DataFrame:
    """DOWN reports followed by more than `limit_ms` of silence, in order of event time.

    A link that is down reports about every second, so the reports after these were
    lost. `link` is the name that all spellings of a link's key share. `ev` is read several times.
    """
    rows = ev.withColumns({"place": F.struct("t_ms", "ord"), "hour": F.floor(F.col("t_ms") / HOUR_MS)})
    report = ["log_partition", "log_offset", "ts", "status", "t_ms"]
    pairs = with_previous(rows, ["link"], "place", "hour", report).where("has_prev").select(
        "link", *(F.col(f"prev_{c}").alias(c) for c in report), F.col("ts").alias("next_ts"), F.col("status").alias("next_status"),
        F.col("t_ms").alias("until"))
    last = (rows.groupBy("link").agg(F.max_by(F.struct(*report), "place").alias("last")).select("link", "last.*")
            .withColumn("until", ev.select(F.max("t_ms")).scalar()))
    return (pairs.unionByName(last, allowMissingColumns=True)
            .where((F.col("status") == "DOWN") & (F.col("until") - F.col("t_ms") > limit_ms))
            .select("log_partition", "log_offset", "link", F.col("ts").alias("last_down_ts"), "next_ts", "next_status",
                    (F.col("until") - F.col("t_ms")).alias("silence_ms")))
