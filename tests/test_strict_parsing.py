"""Texts that only begin like JSON, odd registry pages and incomplete capture times. All are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from transitlake.functions import iso_instant
from transitlake.operators.quality import payload_quality
from transitlake.operators.registry import first_values_by_id
from transitlake.operators.silver import parse_snapshots
from transitlake.plans.landing import stamp_payloads

OBJECTS = ['{"hr":"07:00"}', ' {"a":1}\n', '{"a":1,"a":2}', '{"a":1e400,"b":0.10}', '{"a":"}} {"}', '{"l":[1]}', '{\n\t"a": "é",\r\n "b": []}',
           '{"data_extracao":"old","a":"x"}', '{"data_extracao":1,"a":1,"a":2}']
EMPTY = ["{}", " { } "]
OTHER_JSON = ["null", "[]", '"x"', "1", '[{"a":1}]']
CUT_SHORT = ['{"hr":"07:00","l":[{"c":"A","vs":[{"p":1,"a":true,"py":-23.5}]}]}'[:n] for n in range(1, 64)]
NOT_JSON = [*CUT_SHORT, '{"l":[{"a":tru}]}', '{"hr":x}', "", " ", '{"hr":"07:00"}}', '{"a":1},{"b":2}', '{"a":1}{"b":2}', '{"a":1}]}', '{"a":1} x}', '{"a":1', "<html>", '{"a":1},"end":1}', '{"a":"\n"}']


@pytest.mark.parametrize("header_only", [False, True])
def test_a_poll_is_one_json_object(spark, header_only):
    texts = OBJECTS + EMPTY + OTHER_JSON + NOT_JSON + [None]
    rows = parse_snapshots(spark.createDataFrame([(t,) for t in texts], "doc string"), header_only=header_only).collect()
    assert {r.doc for r in rows if r.is_poll} == set(OBJECTS + EMPTY)
    assert all(r.is_poll is not None for r in rows)


def test_landed_bodies_keep_every_field(spark):
    at = dt.datetime(2024, 4, 10, 2, 30, 59)
    bodies = OBJECTS + EMPTY + OTHER_JSON + NOT_JSON + [None]
    rows = stamp_payloads(spark.createDataFrame([(t, at) for t in bodies], "body string, received_at timestamp")).collect()
    stamp = {"data_extracao": "2024-04-09 23:30"}
    want = [json.dumps(json.loads(t) | stamp, sort_keys=True) for t in OBJECTS + EMPTY]
    assert sorted(json.dumps(json.loads(r.doc), sort_keys=True) for r in rows) == sorted(want)
    assert all("\n" not in r.doc and "\r" not in r.doc and r.extract_date == "2024_04_09" for r in rows)
    assert '{"a":1e400,"b":0.10,"data_extracao":"2024-04-09 23:30"}' in {r.doc for r in rows}


def test_payload_kinds(spark):
    bodies = OBJECTS + EMPTY + OTHER_JSON + NOT_JSON + [None]
    r = payload_quality(spark.createDataFrame([(t, dt.datetime(2024, 4, 10, 12)) for t in bodies], "body string, received_at timestamp")).first()
    assert (r.objects, r.empty_objects, r.non_objects, r.malformed, r.stamped) == (len(OBJECTS), len(EMPTY), len(OTHER_JSON), len(NOT_JSON) + 1, 2)


def test_odd_declarations_hide_no_later_element():
    field = '<input id="areCod" value="7">'
    for odd in ["<![foo[x]]>", "<![CDATA[x]]>", "<![if IE]>", "<!x>", "<!>", "<?x>", "<!--->", "</>"]:
        assert first_values_by_id(odd + field, ["areCod"]) == ["7"], odd
    assert first_values_by_id("<![foo", ["areCod"]) == [None]


def test_instants_need_date_time_and_zone(spark):
    good = {"2024-04-10T18:05:00Z": "2024-04-10 18:05:00", "2024-04-10T18:05:00.5-03:00": "2024-04-10 21:05:00", "2024-04-10T18:05Z": "2024-04-10 18:05:00"}
    bad = ["18:05", "2024", "2024-04-10", "2024-04-10T18:05:00", "2024-13-10T18:05:00Z", "x", ""]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    got = {r[0]: r[1] for r in df.select("t", F.date_format(iso_instant("t"), "yyyy-MM-dd HH:mm:ss")).collect()}
    assert got == good | dict.fromkeys(bad)
