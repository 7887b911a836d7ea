"""Jobs that write tables: reruns are idempotent, rebuilds touch only their
dates, landing keeps every field and never lands a payload twice."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from transitlake import jobs
from transitlake.operators import silver
from transitlake.plans import landing, layout, registry_job, silver_jobs
from transitlake.sources.registry import CSV_OPTIONS, read_registry


def test_bronze_to_silver_rerun_and_late_day(spark, sf001):
    out = tempfile.mkdtemp(prefix="silver-")
    bronze, reg = jobs.bronze(spark, sf001), jobs.registry(spark, sf001)
    run = silver_jobs.build_silver(bronze, reg, f"{out}/a", f"{out}/p")
    assert run.unparseable_lines == bronze.count() - silver.polls(bronze, False).count()
    first = normalise(silver_jobs.read_activity(spark, f"{out}/a").collect())
    assert first == normalise(silver.line_activity(bronze, reg).collect())
    silver_jobs.build_silver(bronze, reg, f"{out}/a", f"{out}/p")
    assert normalise(silver_jobs.read_activity(spark, f"{out}/a").collect()) == first
    # rebuilding one folder's dates from a bronze without other dates leaves those dates alone
    folder = "2024_04_11"
    touched = silver_jobs.dates_of(bronze.where(F.col("extract_date") == folder))
    silver_jobs.build_silver_one_pass(bronze, reg, f"{out}/s")
    one = silver_jobs.read_activity(spark, silver_jobs.table_root(f"{out}/s", "line_activity"))
    assert normalise(one.collect()) == first
    run = silver_jobs.reprocess_late_day(bronze.where(F.col("extract_date") == folder), reg, folder, f"{out}/s")
    assert run.dates == touched
    after = silver_jobs.read_activity(spark, run.activity_root)
    untouched = after.where(~F.col("service_date").isin(touched) | F.col("service_date").isNull())
    before = silver.line_activity(bronze, reg)
    before_untouched = before.where(~F.col("service_date").isin(touched) | F.col("service_date").isNull())
    assert normalise(untouched.collect()) == normalise(before_untouched.collect())


def test_land_snapshots_keeps_fields_and_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="landing-")
    payloads = jobs.payloads(spark, sf001)
    landed = landing.land_snapshots(spark, payloads, f"{out}/bronze").count()
    assert landing.land_snapshots(spark, payloads, f"{out}/bronze").count() == 0
    back = landing.read_landed(spark, f"{out}/bronze").collect()
    assert len(back) == landed
    bodies = payloads.collect()
    objects = 0
    for r in bodies:
        try:
            v = json.loads(r.body)
        except (ValueError, TypeError):
            continue
        objects += isinstance(v, dict)
    assert landed == objects
    for r in back:
        doc = json.loads(r.doc)
        assert doc["data_extracao"] == r.data_extracao
        assert r.extract_date == r.data_extracao[:10].replace("-", "_")


def test_write_hierarchy_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="layout-")
    act, pos = jobs.activity(spark, sf001), jobs.positions(spark, sf001)
    layout.write_hierarchy(act, pos, f"{out}/a", f"{out}/p")
    assert normalise(layout.read_hierarchy_activity(spark, f"{out}/a").collect()) == \
        normalise(layout.with_hierarchy(act).collect())
    assert normalise(layout.read_hierarchy_positions(spark, f"{out}/p").collect()) == \
        normalise(layout.with_hierarchy(pos).collect())
    assert not any(d.startswith("line_code=") for _, dirs, _ in os.walk(f"{out}/a") for d in dirs)
    a_root, p_root = layout.write_hierarchy_one_pass(jobs.bronze(spark, sf001), jobs.registry(spark, sf001),
                                                     f"{out}/one")
    assert normalise(layout.read_hierarchy_activity(spark, a_root).collect()) == \
        normalise(layout.with_hierarchy(act).collect())
    assert normalise(layout.read_hierarchy_positions(spark, p_root).collect()) == \
        normalise(layout.with_hierarchy(pos).collect())


def test_feed_to_silver_returns_touched_dates(spark, sf001):
    got = jobs.feed_to_silver(spark, sf001)
    whole = jobs.bronze(spark, sf001).unionByName(
        landing.stamp_payloads(jobs.payloads(spark, sf001)).select("extract_date", "doc"))
    reg = jobs.registry(spark, sf001)
    touched = [r[0] for r in got.select("service_date").distinct().collect()]
    want = silver.line_activity(whole, reg).where(F.col("service_date").isin(touched))
    assert normalise(got.collect()) == normalise(want.collect())


SNAPSHOT = '{"hr":"%s","l":[{"c":"%s","cl":1,"sl":1,"lt0":"A","lt1":"B","qv":1,"vs":[{"p":7,"a":true,"ta":"2024-04-10T12:00:00Z","py":-23.5,"px":-46.6}]}],"data_extracao":"%s %s"}'


def made_up_registry(spark):
    """One registered line, made up for the test."""
    return spark.createDataFrame([("X1", "1", "C", "E")], "LINHA string, CODIGO_AREA string, CONSOCIO string, EMPRESA string")


def counts(spark, run, table="line_activity"):
    root = run.activity_root if table == "line_activity" else run.positions_root
    return {str(r[0]): r[1] for r in spark.read.parquet(root).groupBy("service_date").count().collect()}


def test_refresh_lands_each_file_once_and_completes_a_stopped_run(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="refresh-")
    body = SNAPSHOT % ("09:00", "X1", "2020-01-01", "00:00")
    deliver = lambda: (spark.createDataFrame([(body, dt.datetime(2024, 4, 10, 12, 0))], "body string, received_at timestamp")
                       .coalesce(1).write.mode("append").parquet(f"{out}/payloads"))
    history = spark.createDataFrame([("2024_04_11", SNAPSHOT % ("08:00", "X1", "2024-04-10", "08:00"))], "extract_date string, doc string")
    args = (spark, f"{out}/payloads", history, made_up_registry(spark), f"{out}/landed", f"{out}/index", f"{out}/silver", f"{out}/checkpoint")
    deliver()
    with monkeypatch.context() as broken:
        broken.setattr(silver_jobs, "rebuild_dates", lambda *a: 1 / 0)
        with pytest.raises(Exception):
            silver_jobs.refresh(*args)
    first = silver_jobs.refresh(*args)
    assert counts(spark, first) == {"2024-04-10": 2}
    assert silver_jobs.refresh(*args).dates == []
    deliver()
    assert counts(spark, silver_jobs.refresh(*args)) == {"2024-04-10": 3}


def test_late_day_reads_unindexed_folders_and_empties_dates(spark):
    out, reg = tempfile.mkdtemp(prefix="late-"), made_up_registry(spark)
    rows = lambda *r: spark.createDataFrame(list(r), "extract_date string, doc string")
    old = ("2024_04_10", SNAPSHOT % ("09:00", "X1", "2024-04-10", "09:00"))
    late = ("2024_04_12", SNAPSHOT % ("09:05", "X1", "2024-04-10", "09:05"))
    silver_jobs.append_folder_dates(silver_jobs.folder_dates(rows(old)), f"{out}/index")
    run = silver_jobs.reprocess_late_day(rows(old, late), reg, "2024_04_12", f"{out}/silver", f"{out}/index")
    assert counts(spark, run) == counts(spark, run, "vehicle_positions") == {"2024-04-10": 2}
    gone = ("2024_04_12", SNAPSHOT % ("09:05", "unregistered", "2024-04-10", "09:05"))
    run = silver_jobs.reprocess_late_day(rows(gone), reg, "2024_04_12", f"{out}/silver", f"{out}/index")
    assert run.unparseable_lines == 0
    assert counts(spark, run) == counts(spark, run, "vehicle_positions") == {}


def test_only_text_that_is_one_object_counts(spark):
    texts = ['{"hr":"1:00"}', ' {"hr":"1:00"} ', '{"hr":"1:00"} x', '{"hr":"1:00"} {"hr":"2:00"}', '{"hr":"} {"}', "[1]", "{"]
    rows = spark.createDataFrame([(t, dt.datetime(2024, 4, 10)) for t in texts], "doc string, received_at timestamp")
    good = {texts[0], texts[1], texts[4]}
    assert {r.doc for r in silver.polls(rows).collect()} == good
    assert landing.stamp_payloads(rows.withColumnRenamed("doc", "body")).count() == len(good)


def test_registry_shards_of_different_layouts(spark):
    out = tempfile.mkdtemp(prefix="registry-")
    for i, (head, line) in enumerate([("", ""), (",", "0,"), (",Unnamed: 0,", "0,1,")]):
        with open(f"{out}/{i}.csv", "w") as f:
            f.write(f'{head}LINHA,CODIGO_AREA,CONSOCIO,EMPRESA\n{line}L{i},"  1 ","",E{i}\n')
    got = {tuple(r) for r in read_registry(spark, out).collect()}
    assert got == {(f"L{i}", "  1 ", "", f"E{i}") for i in range(3)}


def test_quarantine_split_keeps_every_row(spark, odd):
    from transitlake.operators import quality
    out = tempfile.mkdtemp(prefix="quarantine-")
    pos = jobs.positions(spark, odd)
    clean, bad = quality.write_quarantine(pos, f"{out}/q")
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(bad).count()
    assert n_clean + n_bad == pos.count()
    assert n_bad == quality.quarantine_bad_positions(pos).count()
    assert spark.read.parquet(clean).where(F.col("reason").isNotNull()).count() == 0


def test_backfill_adds_new_lines_once_and_completes_a_stopped_run(spark, sf001, monkeypatch):
    out = tempfile.mkdtemp(prefix="backfill-")
    bronze, reg = jobs.bronze(spark, sf001), jobs.registry(spark, sf001)
    silver_jobs.build_silver_one_pass(bronze, reg, f"{out}/silver")
    reg.write.options(**CSV_OPTIONS).csv(f"{out}/registry")
    args = (bronze, jobs.routes(spark, sf001), jobs.pages(spark, sf001), f"{out}/registry", f"{out}/silver")
    new = registry_job.extract_pending(args[1], reg, args[2]).where("status = 'ok'").drop("status")
    with monkeypatch.context() as broken:      # stops with its rows written and the lines not yet registered
        broken.setattr(registry_job, "CSV_OPTIONS", {"compression": "unknown"})
        with pytest.raises(Exception):
            registry_job.backfill_new_lines(*args)
    gained = registry_job.backfill_new_lines(*args).collect()
    assert gained and normalise(gained) == normalise(silver.line_activity(bronze, new).collect())
    assert registry_job.backfill_new_lines(*args).count() == 0
    differences = silver_jobs.audit_silver(bronze, reg.unionByName(new), f"{out}/silver")
    assert differences.where("missing > 0 or surplus > 0").count() == 0


def test_bronze_to_silver_from_files(spark, sf001):
    """Landed JSON Lines and a registry CSV give the same silver as the tables."""
    out = tempfile.mkdtemp(prefix="files-")
    bronze, reg = jobs.bronze(spark, sf001), jobs.registry(spark, sf001)
    bronze.write.partitionBy("extract_date").text(f"{out}/bronze")
    reg.write.options(**CSV_OPTIONS).csv(f"{out}/registry")
    run = silver_jobs.bronze_to_silver(spark, f"{out}/bronze", f"{out}/registry", f"{out}/silver")
    want = silver.line_activity(bronze, reg).fillna("")
    assert normalise(silver_jobs.read_activity(spark, run.activity_root).fillna("").collect()) == normalise(want.collect())


def test_no_task_sorts_a_whole_date_of_one_input_file(spark, monkeypatch):
    """Rows of one date that a single input task holds are sorted and written by several tasks; none is lost or changed."""
    monkeypatch.setattr(silver_jobs, "PART_BYTES", 20_000)
    out, advisory = tempfile.mkdtemp(prefix="silver-"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    bronze = spark.createDataFrame([("x", json.dumps({"hr": "10:00", "data_extracao": "2024-04-10 10:00", "l": [
        {"c": f"L{n % 40}", "cl": n, "sl": 1, "qv": 2, "vs": [{"p": n, "py": -23.5, "px": n / 100}, {"p": None}]} for n in range(i, i + 100)]}))
        for i in [*range(0, 8000, 100), 0]], "extract_date string, doc string").coalesce(1)
    registry = spark.createDataFrame([(f"L{n}", "1", None, "A") for n in range(40)], "LINHA string, CODIGO_AREA string, CONSOCIO string, EMPRESA string")
    before = spark.conf.get(advisory)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    try:
        silver_jobs.build_silver_one_pass(bronze, registry, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert spark.conf.get(advisory) == before
    written = silver_jobs.read_positions(spark, silver_jobs.table_root(out, "vehicle_positions"))
    per_file = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 16_200 and max(per_file) < 8_000
    assert normalise(written.collect()) == normalise(silver.vehicle_positions(bronze, registry).collect())
