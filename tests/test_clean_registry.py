"""One registry row per line, and silver tables that follow from it. Rows are made up."""

from __future__ import annotations

import datetime as dt

from tests.compare import normalise
from transitlake import jobs
from transitlake.operators import silver
from transitlake.operators.registry import clean_registry
from transitlake.plans import registry_job, silver_jobs

REGISTRY = "LINHA string, CODIGO_AREA string, CONSOCIO string, EMPRESA string"


def page(area, consortium, company):
    return f'<input id="areCod" value="{area}"><input id="consorcio" value="{consortium}"><input id="empresa" value="{company}">'


def test_one_row_for_each_line(spark):
    rows = [("a-1", "1", "k", "X"), (" A-1 ", "1", "k ", "Y"), ("B", "2", None, "Z"), ("B", "2", "k", "Z"), ("C", None, None, None), ("C", None, None, None),
            ("D", "9", "old", "old"), (None, "1", "1", "1"), ("E", "5", "k", "E")]
    day = dt.datetime(2024, 4, 10)
    pages = [("d ", day, page(1, "k", "first")), ("D", day + dt.timedelta(1), page(" 2 ", "k", "later")), ("D", day + dt.timedelta(1), page("2", "k", "later"))]
    pages += [("D", day + dt.timedelta(2), page("3", " ", "blank")), ("E", day, "<html>"), ("unregistered", day, page(1, 1, 1))]
    df = spark.createDataFrame(rows + rows[:3], REGISTRY), spark.createDataFrame(pages + pages[:2], "line_code string, fetched_at timestamp, html string")
    got = sorted(map(tuple, clean_registry(*df).collect()))
    assert got == [("A-1", "1", "k", None, "registry"), ("B", "2", None, "Z", "registry"), ("C", None, None, None, "registry"),
                   ("D", "2", "k", "later", "page"), ("E", "5", "k", "E", "registry")]


def test_silver_follows_the_clean_registry(spark, odd, tmp_path):
    bronze, registry, out = jobs.bronze(spark, odd), jobs.registry(spark, odd), str(tmp_path)
    silver_jobs.build_silver_one_pass(bronze, registry, f"{out}/silver")
    clean = registry_job.correct_registry(bronze, registry, jobs.pages(spark, odd), f"{out}/silver", f"{out}/registry", f"{out}/disputed", f"{out}/corrected")
    activity = silver_jobs.read_activity(spark, silver_jobs.table_root(f"{out}/corrected", "line_activity"))
    positions = silver_jobs.read_positions(spark, silver_jobs.table_root(f"{out}/corrected", "vehicle_positions"))
    assert normalise(activity.collect()) == normalise(silver.line_activity(bronze, clean).collect())
    assert normalise(positions.collect()) == normalise(silver.vehicle_positions(bronze, clean).collect())
    assert clean.count() == clean.select("LINHA").distinct().count()
