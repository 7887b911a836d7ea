"""Positions get the attributes that their line had at the time, equal to a search through all pages. Rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from tests.compare import normalise
from transitlake.operators import as_of, silver

REGISTRY = "LINHA string, CODIGO_AREA string, CONSOCIO string, EMPRESA string"


def page(area, company):
    return f'<input id="areCod" value="{area}"><input id="consorcio" value=""><input id="empresa" value="{company}">'


def test_equals_a_search_through_all_pages(spark):
    r = random.Random(4)
    start = dt.datetime(2024, 4, 9, 12)
    polls = [start + dt.timedelta(minutes=5 * i) for i in range(60)]
    docs = [json.dumps({"hr": "x", "data_extracao": t.strftime("%Y-%m-%d %H:%M"), "l": [
        {"c": c, "vs": [{"p": 1, "py": 1.0, "px": 2.0}]} for c in ("A", "B", "C", "D", None)]}) for t in polls] + ['{"l":[{"c":"A","vs":[{"p":9}]}]}']
    docs += docs[:3]
    pages = [(c, start + dt.timedelta(hours=3, minutes=r.randrange(0, 300, 5)), page(r.choice("12"), r.choice("xy"))) for c in "ABZ" for _ in range(12)]
    pages += pages[:5] + [("C", start, "<html>"), ("A", start + dt.timedelta(days=9), page(7, "late"))]
    registry = [("A", "0", "k", "first"), ("A", "0", "k", "second"), ("C", None, None, None)]
    got = as_of.positions_as_of(spark.createDataFrame([("f", d) for d in docs], "extract_date string, doc string"),
                                spark.createDataFrame(registry, REGISTRY), spark.createDataFrame(pages, "line_code string, fetched_at timestamp, html string"))
    want = []
    for d in map(json.loads, docs):
        at = dt.datetime.strptime(d["data_extracao"], "%Y-%m-%d %H:%M") if "data_extracao" in d else None
        for line in d["l"]:
            known = [(t, h) for c, t, h in pages if c == line["c"] and "areCod" in h and at and t - dt.timedelta(hours=3) <= at]
            html = max(known)[1] if known else None
            attributes = [(html.split('"')[3], "", html.split('"')[-2])] if html else [x[1:] for x in registry if x[0] == line["c"]]
            want += [(at, line["c"], line["vs"][0]["p"], *a) for a in attributes]
    assert normalise(got.select("polled_at", "line_code", "vehicle_id", "area_code", "consortium", "company").collect()) == normalise(want)


def test_without_pages_equals_the_silver_table(spark, sf001):
    from transitlake import jobs
    bronze, registry = jobs.bronze(spark, sf001), jobs.registry(spark, sf001)
    got = as_of.positions_as_of(bronze, registry, jobs.pages(spark, sf001).limit(0))
    want = silver.vehicle_positions(bronze, registry)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert normalise(got.collect()) == normalise(want.collect())
