"""The continuous reporter: the DOWN-and-recovery rule over the poll stream.

Polls arrive in poller batches, out of time order. A DOWN poll is always reported, so
it is published at once. Whether an UP poll is a recovery depends on the poll before it,
which may arrive any time later. So recoveries are published once `complete` says up to
when polls are complete. Published reports are never withdrawn or repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse import schemas
from linkpulse.operators.ordered import with_previous
from linkpulse.plans.polls import publish_messages
from linkpulse.sources import polls as P
from linkpulse.streaming.ingest import keep_state, read_stream, run

_REPORT = "poll_id long, link_name string, ip string, poll_ts timestamp, status string, code string, bias double"
_COLUMNS = ["poll_id", "link_name", "ip", "poll_ts", "status", "code", "bias"]
#: Earlier than any poll, in milliseconds.
_START = -(1 << 62)
#: Later than any poll.
END = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


class ReportRuleJob:
    """Polls → reports. Each batch writes down its polls, and the last status of each link whose polls it judged.

    Polls wait there until they are complete up to their time. A poll that arrives after its time was declared
    complete is judged after those judged before. A batch that runs again after a failure replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        keep_state(spark)
        self._mark(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))

    def _mark(self, until: dt.datetime) -> None:
        mark = self.spark.createDataFrame([(until,)], "complete timestamp")
        mark.write.parquet(f"{self.folder}/complete/{uuid.uuid4().hex}")

    def complete(self, source: str, until: dt.datetime = END) -> StreamingQuery:
        """Publishes the recoveries before `until`, up to which all polls have arrived; by default all."""
        self._mark(until)
        return self.start(source)

    def start(self, source: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
        polls = P.usable(read_stream(self.spark, schemas.POLLS, source, max_files)).dropDuplicates(["poll_id"])
        marks = self.spark.readStream.schema("complete timestamp").parquet(f"{self.folder}/complete/*")
        both = polls.unionByName(marks, allowMissingColumns=True).select(*_COLUMNS, "complete")
        return run(both.writeStream.foreachBatch(self._take), f"{self.folder}/checkpoint", available_now)

    def _take(self, batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/polls/batch={epoch}")
        polls = self._read("polls", _REPORT + ", complete timestamp")
        new, until = polls.where(F.col("batch") == epoch), f"{self.folder}/until/{{:010d}}"
        before = self.spark.read.schema("until long").parquet(until.format(epoch - 1)).first()[0] if epoch else _START
        now = max(before, new.agg(F.unix_millis(F.max("complete"))).first()[0] or _START)
        time = F.unix_millis("poll_ts")
        ready = new.where(time < now)
        if now > before:
            ready = ready.unionByName(polls.where((F.col("batch") < epoch) & (time >= before) & (time < now)))
        ready = P.as_poll_events(ready.where("link_name is not null").select(*_COLUMNS))
        reports = new.where("link_name is not null and status = 'DOWN'").select(*_COLUMNS).unionByName(self._recoveries(ready, epoch))
        reports.write.mode("overwrite").parquet(f"{self.folder}/reports/batch={epoch}")
        last = ready.groupBy("link_name").agg(F.max_by("status", "ord").alias("status"))
        last.write.mode("overwrite").parquet(f"{self.folder}/last/batch={epoch}")
        self.spark.range(1).select(F.lit(now).cast("long").alias("until")).write.mode("overwrite").parquet(until.format(epoch))

    def _recoveries(self, ready: DataFrame, epoch: int) -> DataFrame:
        """The UP polls that follow a DOWN one, which may have been judged in an earlier batch."""
        if epoch:
            judged = self._read("last", "link_name string, status string").where(F.col("batch") < epoch)
            last = judged.groupBy("link_name").agg(F.max_by("status", "batch").alias("status"))
            # In a slice of its own, before all others.
            ready = ready.unionByName(last.withColumns({
                "ord": F.struct(F.lit(None).cast("timestamp").alias("poll_ts"), F.lit(None).cast("long").alias("poll_id")),
                "slice": F.lit(_START)}), allowMissingColumns=True)
        found = with_previous(ready, ["link_name"], "ord", "slice", ["status"])
        return found.where("poll_id is not null and status = 'UP' and prev_status = 'DOWN'").select(*_COLUMNS)

    def _read(self, part: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch long").parquet(f"{self.folder}/{part}")

    def reports(self) -> DataFrame:
        return self._read("reports", _REPORT).drop("batch")

    def messages(self) -> DataFrame:
        """The reports as keyed JSON messages of the status topic."""
        return publish_messages(self.reports())
