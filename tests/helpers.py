"""Small link-event frames built in tests."""

from pyspark.sql import functions as F


def link_frame(spark, rows, slice_every: int = 2):
    """rows: (key, t_ms, code, status[, name]) in arrival order.

    Arrival order becomes `ord`; slices of `slice_every` records exercise the
    two-level folds and scans even on a handful of rows.
    """
    data = []
    for i, r in enumerate(rows):
        key, t, code, status = r[:4]
        name = r[4] if len(r) > 4 else key.replace(" ", "")
        data.append((key, int(t), i, code, status, name))
    df = spark.createDataFrame(data, "key string, t_ms long, seq long, code string, status string, name string")
    return (df.withColumn("ord", F.struct("seq"))
              .withColumn("slice", F.floor(F.col("seq") / slice_every).cast("long"))
              .withColumn("ip", F.lit("127.0.0.1"))
              .withColumn("ts", F.timestamp_millis("t_ms"))
              .withColumn("ingest_ts", F.timestamp_millis(F.col("seq") * 1000))
              .withColumn("log_partition", F.lit(0))
              .withColumn("log_offset", F.col("seq")))


def spec(text, key="k", status="UP"):
    """'a@2 b@6' -> rows of codes at times."""
    out = []
    for tok in text.split():
        code, t = tok.split("@")
        out.append((key, int(t), code, status))
    return out


def codes(df, cols=("window_start_ms", "window_end_ms", "codes")):
    return [tuple(r) for r in df.orderBy("window_end_ms", "key", "window_start_ms").select(*cols).collect()]
