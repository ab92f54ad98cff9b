"""Strict JSON decoding, late records and sliding windows."""


import pytest
from pyspark.sql import functions as F

from linkpulse.functions import jsonfields as J
from linkpulse.operators.windows import once
from linkpulse.plans import windowed
from tests.helpers import link_frame


@pytest.mark.parametrize("text,status", [
    ('{"status":"UP"}', "UP"), (' {"status":"UP"}\n', "UP"), ('{"status":"UP","note":1,"note":2}', "UP"),
    ('{"status":"UP"}{"status":"DOWN"}', None), ('{"status":"UP"} x', None), ('{"status":"UP"},7', None),
    ('{"status":"UP"}]', None), ('{"status":"UP"},7] trailing', None), ('{"status":"UP"},0]', None), ('{"status":"UP"', None), ("[]", None), ("", None), (None, None)])
def test_payload_is_one_object(spark, text, status):
    df = once(spark.createDataFrame([(text,)], "t string"), J.parse(F.col("t")).alias("v"))
    ok = J.is_object(F.col("t"), F.col("v"))
    assert df.select(F.when(ok, J.get_string(F.col("v"), "status"))).first()[0] == status


def test_late_record_opens_no_closed_window(spark):
    rows = [("a", 100, "1", "DOWN"), ("z", 200, "2", "DOWN"), ("x", 110, "3", "DOWN"), ("q", 400, "4", "DOWN")]
    got = windowed.sliding_alerts_replay(link_frame(spark, rows), diff_ms=30, threshold=1)
    assert {(r.key, r.window_start_ms) for r in got.collect()} == {("a", 70), ("z", 170)}


def test_objects_parsed_alone_are_the_whole_text(spark):
    # Made-up payloads; only the first three hold one object and nothing else.
    texts = ['{"a":1}', '{"a":{"b":1}}', '{"a":"}"} ', '{"a":1}x', '{"a":1}}', '{"a":1}{"b":2}', '1}', '{"a":1', "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i for r in J.with_parsed(rows, F.col("t"), "v").where("v is not null").collect()}
    assert got == {0, 1, 2}


def test_plain_objects_need_no_array_around_them(spark, monkeypatch):
    monkeypatch.setattr(J, "_framed", lambda text: F.lit("["))
    rows = spark.createDataFrame([('{"a":1}',), ('{"a":{"b":1}}',)], "t string")
    assert [r.t for r in J.with_parsed(rows, F.col("t"), "v").where("v is not null").collect()] == ['{"a":1}']
