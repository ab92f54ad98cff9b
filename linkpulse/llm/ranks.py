"""Positions of rows in a sorted order, counted in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.work import stored


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds `position`: each row's place in its group by `order`, from 0, and `size`, the group's rows.

    `rows` is read twice, so pass a stored table. Rows are dealt to tasks by ranges of
    (group, order), and a small table says where each range begins in each group, so
    a large group is spread over many tasks. Group columns must not be null. Rows that
    are equal in `order` stand in any order.
    """
    ranged = stored(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                    .withColumn("_at", F.monotonically_increasing_id()), "ranged")
    ranged = ranged.withColumn("_range", F.shiftright("_at", 33))
    runs = ranged.groupBy("_range", *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    before = F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")
    runs = runs.select("_range", *group, (F.col("_first") - before).alias("_base"), F.sum("_rows").over(whole).alias("size"))
    return (ranged.join(runs, ["_range", *group])
            .select(*rows.columns, (F.col("_at") - F.col("_base")).alias("position"), "size"))
