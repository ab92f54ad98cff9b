"""Ordered scans over a key's whole history without one task per key.

A plain `Window.partitionBy(key).orderBy(...)` sends all of a key's rows to
one task, so a link holding a third of the data would be one task. These
scans split each partition group further by an arrival `slice` column (any
column monotone in the order, e.g. ingest time in whole minutes):

1. inside each (group, slice) an ordinary window computes the local scan;
2. a per-(group, slice) summary (one row per slice) is scanned over slices,
   which is small: its size grows with time span, not with row count;
3. the summary is joined back on (group, slice) to carry values across
   slice boundaries.

`part` may be empty for one scan across all keys (stream time). Its slices are
then scanned in blocks, and only the blocks together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Slices in a block of a scan across all keys.
SLICES = 4096


def _w(cols: list[str]):
    return Window.partitionBy(*cols) if cols else Window.partitionBy()


def with_previous(df: DataFrame, part: list[str], order: str, slice_col: str,
                  values: list[str], prefix: str = "prev_") -> DataFrame:
    """Adds prev_<v> for each value: the previous row's value within `part` by `order`.

    Rows without a predecessor get nulls; `has_prev` tells them apart from a
    predecessor whose value is null.
    """
    w_in = _w(part + [slice_col]).orderBy(order)
    local = df.withColumn("_rn", F.row_number().over(w_in))
    for v in values:
        local = local.withColumn(f"_l_{v}", F.lag(v).over(w_in))
    last = (df.groupBy(*part, slice_col)
              .agg(F.max_by(F.struct(*values), F.col(order)).alias("_last")))
    w_s = _w(part).orderBy(slice_col)
    carry = last.select(*part, slice_col, F.lag("_last").over(w_s).alias("_carry"))
    out = local.join(carry, part + [slice_col], "left")
    first = F.col("_rn") == 1
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(first, F.col("_carry")[v]).otherwise(F.col(f"_l_{v}")))
    out = out.withColumn("has_prev", ~first | F.col("_carry").isNotNull())
    return out.drop("_rn", "_carry", *[f"_l_{v}" for v in values])


def with_running(df: DataFrame, part: list[str], order: str, slice_col: str,
                 value: Column, name: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Adds `name`: the running sum or max of `value` within `part` by `order`.

    inclusive=False leaves out the current row (null for a group's first row
    when how='max').
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    df = df.withColumn("_val", value)
    upper = Window.currentRow if inclusive else -1
    w_in = _w(part + [slice_col]).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    local = df.withColumn("_run", agg("_val").over(w_in))
    tot = df.groupBy(*part, slice_col).agg(agg("_val").alias("_tot"))
    before = lambda w, order: w.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    if part:
        carry = tot.select(*part, slice_col, agg("_tot").over(before(_w(part), slice_col)).alias("_carry"))
    else:
        # Slices of the whole history: first inside blocks, then one row for each block.
        tot = tot.withColumn("_block", F.floor(F.col(slice_col) / SLICES))
        blocks = tot.groupBy("_block").agg(agg("_tot").alias("_sum"))
        blocks = blocks.select("_block", agg("_sum").over(before(_w([]), "_block")).alias("_above"))
        inside = agg("_tot").over(before(_w(["_block"]), slice_col))
        add = (lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))) if how == "sum" else F.greatest
        carry = (tot.withColumn("_inside", inside).join(blocks, "_block")
                 .select(slice_col, add(F.col("_inside"), F.col("_above")).alias("_carry")))
    out = local.join(carry, part + [slice_col], "left")
    if how == "sum":
        res = F.coalesce(F.col("_run"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        res = F.greatest(F.col("_run"), F.col("_carry"))
    return out.withColumn(name, res).drop("_val", "_run", "_carry")
