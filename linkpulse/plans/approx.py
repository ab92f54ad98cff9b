"""Approximate and sketch-based reports: quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from linkpulse.operators import lateness as L

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 20_000
# HyperLogLog++ relative standard deviation for distinct keys.
DISTINCT_RSD = 0.005


def ingest_delay_quantiles(decoded: DataFrame) -> DataFrame:
    """Per log partition: delay between event time and append time (ms, fractional)."""
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("ts")) / F.lit(1000.0)
    d = decoded.select("log_partition", delay.alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (d.groupBy("log_partition").agg(F.count("*").alias("records"), F.max("d").alias("max_delay_ms"),
                                           q.alias("_q"))
             .select("log_partition", "records", "max_delay_ms", F.col("_q")[0].alias("p50_ms"),
                     F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms")))


def lateness_quantiles(ev: DataFrame) -> DataFrame:
    """How far behind the stream time records arrive: counts and quantiles (ms)."""
    late = L.with_stream_time(ev).select((F.col("st_ms") - F.col("t_ms")).alias("l"))
    q = F.percentile_approx("l", [0.5, 0.99, 0.999], QUANTILE_ACCURACY * 5)
    return late.agg(F.count("*").alias("records"), F.count_if(F.col("l") > 0).alias("late_records"),
                    F.max("l").alias("max_lateness_ms"), q.alias("_q")).select(
        "records", "late_records", "max_lateness_ms", F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p99_ms"), F.col("_q")[2].alias("p999_ms"))


def distinct_links_hourly(decoded: DataFrame) -> DataFrame:
    """Per UTC hour of ts: exact record count and a HyperLogLog++ key estimate."""
    return (decoded.groupBy(F.date_trunc("hour", "ts").alias("hour_start"))
                   .agg(F.count("*").alias("records"),
                        F.approx_count_distinct("key", DISTINCT_RSD).alias("keys_est")))


def hot_links(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least `share` of all valid records.

    Counts are exact: they are summed up before the shuffle, so a plain count costs
    no more than a sketch. Only the number of records of each key is read again for the total.
    """
    counts = decoded.groupBy("key").agg(F.count("*").alias("records_est"))
    total = counts.select(F.sum("records_est")).scalar()
    return (counts.where(F.col("records_est") >= F.lit(share) * total)
            .withColumn("share_est", F.col("records_est") / total))
