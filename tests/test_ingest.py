"""Decoding vectors, the quarantine law and the poll report rule."""

import datetime as dt

from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.plans import polls as PL
from linkpulse.plans.approx import hot_links
from linkpulse.sources import reports as R

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _raw(spark, payloads, key="k", ts=T0):
    rows = [("link.status", 0, i, ts, T0 + dt.timedelta(seconds=i), key, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.REPORTS)


def test_decoding_defaults_and_rejects(spark):
    raw = _raw(spark, ['{"name":"n","code":"a"}', '{"name":"n","code":"a","status":null}',
                       '{"name":"n","code":"a","extra":1}', '{"status":"SIDEWAYS"}', '{bad', None,
                       '{"name":1}', '{"bias":"0.5"}', '[]', '  {"status":"DOWN","bias":3}', '{"status":" UP"}'])
    dec = {r.log_offset: (r.status, r.bias) for r in R.decode(raw).collect()}
    assert dec == {0: ("UP", 0.0), 1: (None, 0.0), 2: ("UP", 0.0), 9: ("DOWN", 3.0)}
    rej = {r.log_offset: r.reason for r in R.rejects(raw).collect()}
    assert rej == {3: "bad_status", 4: "bad_json", 5: "null_payload", 6: "bad_json", 7: "bad_json",
                   8: "bad_json", 10: "bad_status"}


def test_key_and_time_rejects_and_repeats(spark):
    epoch_minus = dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    rows = [("link.status", 0, 1, T0, T0, None, '{"status":"UP"}'),
            ("link.status", 0, 2, epoch_minus, T0, "k", '{"status":"UP"}'),
            ("link.status", 0, 3, None, T0, "k", '{"status":"UP"}'),
            ("link.status", 0, 4, T0, T0, "k", '{"status":"UP"}'),
            ("link.status", 0, 4, T0, T0, "k", '{"status":"UP"}')]
    raw = spark.createDataFrame(rows, schemas.REPORTS)
    assert {r.log_offset: r.reason for r in R.rejects(raw).collect()} == {1: "null_key", 2: "bad_time", 3: "bad_time"}
    assert R.decode(raw).count() == 1


def test_outage_report_rule(spark):
    statuses = ["UP", "UP", "DOWN", "DOWN", "UP", "UP", "DOWN", "up", None]
    rows = [(i, "l1", "ip", "p", T0 + dt.timedelta(minutes=i), s, None, "-", 0.9) for i, s in enumerate(statuses)]
    rows.append((3, "l1", "ip", "p", T0 + dt.timedelta(minutes=3), "DOWN", None, "-", 0.9))
    raw = spark.createDataFrame(rows, schemas.POLLS)
    assert sorted(r.poll_id for r in PL.outage_reports(raw).collect()) == [2, 3, 4, 6]
    msgs = PL.publish_messages(PL.outage_reports(raw)).orderBy("poll_id").collect()
    assert msgs[0].payload == '{"name":"l1","ip":"ip","code":"-","status":"DOWN","bias":0.9}'
    decoded = R.decode(spark.createDataFrame(
        [("link.status", 0, m.poll_id, m.event_ts, m.event_ts, m.msg_key, m.payload) for m in msgs], schemas.REPORTS))
    assert decoded.count() == len(msgs)


def test_hot_links_exact_against_counts(spark):
    # Made-up keys: one holds half the records, others are spread thin.
    keys = ["hot"] * 500 + [f"k{i}" for i in range(480)] + ["warm"] * 20
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    got = {r.key: r.records_est for r in hot_links(df, 0.01).collect()}
    assert got == {"hot": 500, "warm": 20}


def test_summary_and_alert_round_trip(spark):
    from linkpulse.plans import alerts as A
    from linkpulse.plans import windowed as WD
    from linkpulse.sources import outputs as O
    from tests.helpers import link_frame, spec
    rows = spec("a@2 b@6 c@10 d@16 e@32 f@35 z@40", "Link ü", "DOWN") + [("Link ü", 41, None, None)]
    ev = link_frame(spark, rows)
    summ = WD.tumbling_summary(ev, 10)
    msgs = A.summary_export(summ).select(
        F.lit("link.tumbling").alias("topic"), F.lit(0).alias("log_partition"),
        F.monotonically_increasing_id().alias("log_offset"), F.current_timestamp().alias("event_ts"),
        F.col("key").alias("msg_key"), F.col("value").alias("payload"))
    back = O.summary_messages(msgs.select([F.col(c).cast(f.dataType) for c, f in
                                           zip(msgs.columns, schemas.WINDOW_OUTPUTS.fields)]))
    cols = ["key", "name", "codes", "status", "up_count", "down_count", "toggle_count"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, summ.select(*cols).collect()))
    al = WD.sliding_alerts(ev, 30, 0, 1)
    amsgs = A.monitor_export(al).select(
        F.lit("link.sliding").alias("topic"), F.lit(0).alias("log_partition"),
        F.monotonically_increasing_id().alias("log_offset"), F.current_timestamp().alias("event_ts"),
        F.col("key").alias("msg_key"), F.col("value").alias("payload"))
    aback = O.alert_messages(amsgs)
    acols = ["key", "name", "ip", "down_count", "codes", "status"]
    assert sorted(map(tuple, aback.select(*acols).collect())) == sorted(map(tuple, al.select(*acols).collect()))


def test_payloads_are_parsed_once(spark):
    plan = R.split_records(_raw(spark, ["{}"]))._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json(") == 1
