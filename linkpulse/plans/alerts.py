"""Jobs over alerts and summaries: incidents, flapping ranks, threshold tuning,
and wire-format export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from linkpulse.functions.wire import monitor_value, summary_value
from linkpulse.operators.ordered import with_running

INCIDENT_SLICE_MS = 3_600_000


def alert_incidents(alerts: DataFrame) -> DataFrame:
    """Merges each link's overlapping or touching alert windows into incidents.

    A window starts a new incident when its start is more than 1 ms after the
    largest end so far; incident ids are the running count of such starts.
    """
    a = (alerts.withColumn("_o", F.struct("window_start_ms", "window_end_ms"))
               .withColumn("_s", F.floor(F.col("window_start_ms") / F.lit(INCIDENT_SLICE_MS)).cast("long")))
    a = with_running(a, ["key"], "_o", "_s", F.col("window_end_ms"), "_prev_end", "max", inclusive=False)
    new = (F.col("_prev_end").isNull() | (F.col("window_start_ms") > F.col("_prev_end") + 1)).cast("long")
    a = with_running(a.withColumn("_new", new), ["key"], "_o", "_s", F.col("_new"), "_inc")
    return (a.groupBy("key", "_inc").agg(
        F.min("window_start_ms").alias("incident_start_ms"), F.max("window_end_ms").alias("incident_end_ms"),
        F.count("*").alias("alert_windows"), F.max("down_count").alias("max_down_count"))
        .drop("_inc"))


def top_flapping_links(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The k links with the most toggles summed over their windows (ties by key)."""
    per = summaries.groupBy("key").agg(F.sum("toggle_count").cast("long").alias("toggles"),
                                       F.count("*").alias("windows"))
    top = per.orderBy(F.col("toggles").desc(), F.col("key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("toggles").desc(), F.col("key").asc()))
    return top.select(rank.cast("int").alias("flap_rank"), "key", "toggles", "windows")


def threshold_sweep(spark: SparkSession, monitor: DataFrame, max_threshold: int = 25) -> DataFrame:
    """Alerts and alerting links each threshold 1..max_threshold would produce.

    Each window contributes to thresholds 1..min(streak, max); each link to
    thresholds up to its largest streak. Both expansions are at most
    max_threshold rows per input row, and the result has max_threshold rows.
    """
    cap = F.least(F.col("down_count"), F.lit(max_threshold))
    pos = monitor.where(F.col("down_count") >= 1)
    alerts = (pos.select(F.explode(F.sequence(F.lit(1).cast("long"), cap)).alias("threshold"))
                 .groupBy("threshold").agg(F.count("*").alias("alerts")))
    links = (pos.groupBy("key").agg(F.max("down_count").alias("down_count"))
                .select(F.explode(F.sequence(F.lit(1).cast("long"), cap)).alias("threshold"))
                .groupBy("threshold").agg(F.count("*").alias("links")))
    th = spark.range(1, max_threshold + 1).select(F.col("id").alias("threshold"))
    return (th.join(alerts, "threshold", "left").join(links, "threshold", "left")
              .select(F.col("threshold").cast("int"), F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
                      F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def summary_export(summaries: DataFrame) -> DataFrame:
    return summaries.select("key", "window_start_ms", "window_end_ms",
                            summary_value(F.col("name"), F.col("codes"), F.col("up_count"),
                                          F.col("down_count"), F.col("toggle_count"),
                                          F.col("status")).alias("value"))


def topic_messages(values: DataFrame, topic: str, partitions: int = 8) -> DataFrame:
    """Keyed JSON values as complete messages of `topic`, with window bounds beside them.

    A link's messages share a partition and follow each other by window end. Offsets
    have no gaps; they are counted in parallel, by hours of the window end. `values` is
    read several times.
    """
    rows = values.withColumns({
        "log_partition": F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"),
        "place": F.struct("window_end_ms", "key", "window_start_ms"), "hour": F.floor(F.col("window_end_ms") / INCIDENT_SLICE_MS)})
    numbered = with_running(rows, ["log_partition"], "place", "hour", F.lit(1).cast("long"), "number")
    return numbered.select(F.lit(topic).alias("topic"), "log_partition", (F.col("number") - 1).alias("log_offset"),
                           F.timestamp_millis("window_end_ms").alias("event_ts"), F.col("key").alias("msg_key"),
                           F.col("value").alias("payload"), "window_start_ms", "window_end_ms")


def monitor_export(alerts: DataFrame) -> DataFrame:
    return alerts.select("key", "window_start_ms", "window_end_ms",
                         monitor_value(F.col("name"), F.col("ip"), F.col("down_count"), F.col("codes"),
                                       F.col("status")).alias("value"))
