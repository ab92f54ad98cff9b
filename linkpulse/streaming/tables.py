"""Keyed tables into which the batches of a stream are merged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse import schemas
from linkpulse.functions.folds import is_down
from linkpulse.sources import outputs as O
from linkpulse.streaming.ingest import IngestJob, read_stream, run


class KeyedTable:
    """One row per key: the values of its latest record by `order`, and counts over its records.

    A batch adds one row for each key in it, with the batch's own latest values and
    counts. Reading the table merges these, which gives the same in any order of
    batches. A batch that runs again after a failure replaces its rows, and the
    checkpoint tells which files were merged.
    """

    def __init__(self, spark: SparkSession, folder: str, key: list[str], values: list[str], order: list[str],
                 counts: dict[str, Column] | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.key, self.values, self.order, self.counts = key, values, order, counts or {}

    def merge(self, records: DataFrame, prepare: Callable[[DataFrame, int], DataFrame] = lambda batch, epoch: batch,
              available_now: bool = True) -> StreamingQuery:
        """Merges a stream without repeated records; `prepare` turns a batch and its number into the records to merge."""
        latest = F.max_by(F.struct(*self.values), F.struct(*self.order)).alias("latest")

        def write(batch: DataFrame, epoch: int) -> None:
            rows = prepare(batch, epoch).groupBy(*self.key).agg(
                latest, F.max(F.struct(*self.order)).alias("place"), *(c.alias(n) for n, c in self.counts.items()))
            rows.write.mode("overwrite").parquet(f"{self.folder}/changes/batch={epoch}")

        return run(records.writeStream.foreachBatch(write), f"{self.folder}/checkpoint", available_now)

    def read(self) -> DataFrame:
        changes = self.spark.read.parquet(f"{self.folder}/changes")
        return (changes.groupBy(*self.key).agg(F.max_by("latest", "place").alias("latest"),
                                               *(F.sum(n).cast("long").alias(n) for n in self.counts))
                .select(*self.key, "latest.*", *self.counts))


class LinkStatusTable(KeyedTable):
    """Each link's last report in arrival order, and how many reports it sent."""

    def __init__(self, ingest: IngestJob, folder: str):
        super().__init__(ingest.spark, folder, ["key"], ["name", "ip", "status", "code", "ts", "log_partition", "log_offset"],
                         ["ingest_ts", "log_partition", "log_offset"],
                         {"reports": F.count("*"), "downs": F.count_if(is_down(F.col("status")))})
        self.ingest = ingest

    def start(self, available_now: bool = True) -> StreamingQuery:
        return self.merge(self.ingest.events().where("key is not null"), available_now=available_now)


class AlertTable(KeyedTable):
    """Each link's latest alert on the alert topic, and how many alerts it had."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["key"], ["event_ts", "name", "ip", "down_count", "codes", "status"],
                         ["event_ts", "log_partition", "log_offset"], {"alerts": F.count("*")})

    def start(self, source: str, available_now: bool = True) -> StreamingQuery:
        """Merges the topic files in `source`."""
        messages = read_stream(self.spark, schemas.WINDOW_OUTPUTS, source).dropDuplicates(["topic", "log_partition", "log_offset"])
        return self.merge(messages, lambda batch, _: O.alert_messages(batch).where("key is not null"), available_now)


class WindowResultTable(KeyedTable):
    """Summaries by link and window start. A later delivery of a window replaces an earlier one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.columns = schemas.SUMMARY_COLUMNS
        super().__init__(spark, folder, ["key", "window_start_ms"], [c for c in self.columns if c not in ("key", "window_start_ms")],
                         ["delivery"])

    def deliver(self, summaries: DataFrame) -> None:
        """Merges the given summaries; what was delivered before may be among them."""
        rows = summaries.select(*self.columns)
        rows.write.mode("append").parquet(f"{self.folder}/delivered")
        stream = read_stream(self.spark, rows.schema, f"{self.folder}/delivered")
        self.merge(stream, lambda batch, epoch: batch.withColumn("delivery", F.lit(epoch))).awaitTermination()
