"""Continuous jobs return what their batch replays return, whatever the batches, their files and restarts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from linkpulse import jobs, schemas
from linkpulse.streaming.polls import ReportRuleJob
from linkpulse.streaming.tables import AlertTable, WindowResultTable
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_dir(), "odd")


def deal(df, order, folder, parts):
    """Writes `df` to `parts` files in order; each also repeats some rows of the file before it."""
    rows = df.toPandas().sort_values(order, kind="stable")
    size = -(-len(rows) // parts)
    for i in range(parts):
        part = rows.iloc[max(0, i * size - 50):(i + 1) * size]
        df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("batches", [1, 5])
def test_poll_rule_in_any_batches(spark, base, tmp_path, batches):
    raw, source = jobs.raw_polls(spark, base), f"{tmp_path}/polls"
    deal(raw.withColumn("mixed", F.xxhash64("poll_id")), ["mixed"], source, batches)
    job = ReportRuleJob(spark, f"{tmp_path}/job")
    job.start(source, max_files=1).awaitTermination()
    downs = job.reports()
    assert downs.where("status = 'UP'").isEmpty()
    middle = raw.agg(F.timestamp_seconds(F.avg(F.unix_seconds("poll_ts")).cast("long"))).first()[0]
    job.complete(source, middle).awaitTermination()
    assert job.reports().where(F.col("status") == "UP").agg(F.max("poll_ts")).first()[0] < middle
    # A new job from the same checkpoint goes on where the other stopped.
    job = ReportRuleJob(spark, f"{tmp_path}/job")
    job.complete(source).awaitTermination()
    expected = jobs.outage_reports(spark, base)
    assert_same(job.reports().select(*expected.columns), expected.toPandas())
    assert_same(job.messages(), jobs.link_publish(spark, base).toPandas())


def test_report_rule_keeps_only_seen_polls_in_state(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, "a", "ip", "p", start + dt.timedelta(minutes=i), s, None, "-", 0.9) for i, s in enumerate(["DOWN", "UP", "UP"])]
    spark.createDataFrame(rows, schemas.POLLS).write.parquet(f"{tmp_path}/polls")
    job = ReportRuleJob(spark, f"{tmp_path}/job")
    query = job.complete(f"{tmp_path}/polls")
    query.awaitTermination()
    assert [o["operatorName"] for o in json.loads(query.lastProgress.json)["stateOperators"]] == ["dedupe"]
    assert sorted(r.poll_id for r in job.reports().collect()) == [0, 1]


@pytest.mark.parametrize("batches", [1, 3])
def test_latest_alerts(spark, base, tmp_path, batches):
    table, source = AlertTable(spark, f"{tmp_path}/table"), f"{tmp_path}/link.sliding"
    for _ in range(batches):
        # The same messages again change nothing.
        jobs.raw_outputs(spark, base).write.mode("append").parquet(source)
        table.start(source).awaitTermination()
    messages = jobs.monitor_json_import(spark, base).where("key is not null").toPandas()
    messages = messages.sort_values(["event_ts", "log_partition", "log_offset"])
    latest = messages.groupby("key").tail(1).assign(alerts=lambda m: m.key.map(messages.key.value_counts()))
    columns = ["key", "event_ts", "name", "ip", "down_count", "codes", "status", "alerts"]
    assert_same(table.read().select(columns), latest[columns])


def test_later_delivery_replaces_a_window(spark, tmp_path):
    def rows(*codes):
        return spark.createDataFrame([("a", 10 * i, 10 * i + 10, "a", c, 1, 0, 0, "UP") for i, c in enumerate(codes)],
                                     "key string, window_start_ms long, window_end_ms long, name string, codes string, "
                                     "up_count long, down_count long, toggle_count long, status string")

    table = WindowResultTable(spark, f"{tmp_path}/table")
    for delivered in (rows("x", "y"), rows("x", "z", "w"), rows("x")):
        table.deliver(delivered)
    assert table.read().select(schemas.SUMMARY_COLUMNS).orderBy("window_start_ms").collect() == rows("x", "z", "w").collect()
