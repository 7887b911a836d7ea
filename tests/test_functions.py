"""Scalar column functions on edge cases."""

from __future__ import annotations

import math

import pytest

from transitlake.functions import (decimal_text_to_double, haversine_km, integer_text_to_long, parse_stamp,
                                   shift_of_day)

SHIFT_CASES = [
    ("00:00", "Madrugada"), ("05:59", "Madrugada"), ("06:00", "Manhã"), ("7:5", "Manhã"), ("11:59", "Manhã"),
    ("12:00", "Tarde"), ("17:59", "Tarde"), ("18:00", "Noite"), ("23:59", "Noite"),
    (None, None), ("", None), ("24:00", None), ("12:60", None), ("12:00:00", None), (" 12:00", None),
    ("12:00\n", None), ("1a:00", None),
]


def test_shift_of_day(spark):
    df = spark.createDataFrame(SHIFT_CASES, "t string, want string")
    got = df.select("want", shift_of_day("t").alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_parse_stamp(spark):
    df = spark.createDataFrame([("2024-04-10 21:05",), ("2024-02-30 10:00",), ("2024-04-10 21:05:00",),
                                ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_stamp("s")).collect()]
    assert str(got[0]) == "2024-04-10 21:05:00"
    assert got[1:] == [None, None, None, None]


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_haversine(spark):
    pts = [(-23.5, -46.6, -23.51, -46.6), (-23.52, -46.6, -23.52, -46.61), (0.0, 0.0, 0.0, 180.0),
           (10.0, 10.0, -10.0, -170.0), (-23.5, -46.6, -23.5, -46.6)]
    df = spark.createDataFrame(pts + [(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    for g, p in zip(got, pts):
        assert g == pytest.approx(_haversine(*p), rel=1e-12, abs=1e-9)
    assert got[-1] is None


def test_strict_numbers(spark):
    df = spark.createDataFrame([("1.5",), ("-23.5",), (".5",), ("7.",), ("1,5",), ("",), ("1e3",), (" 1",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(decimal_text_to_double("t")).collect()]
    assert got == [1.5, -23.5, 0.5, 7.0, None, None, None, None, None]
    df = spark.createDataFrame([("10",), ("+3",), ("1.0",), ("99999999999999999999",)], "t string")
    assert [r[0] for r in df.select(integer_text_to_long("t")).collect()] == [10, 3, None, None]
