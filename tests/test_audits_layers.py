"""Feed audits, track arrays, map layers and registry building, each against
a plain-Python reading of the same rows."""

from __future__ import annotations

import json
import re
import tempfile
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from transitlake import jobs
from transitlake.operators import consistency, quality, tracks
from transitlake.operators.consistency import row_differences
from transitlake.operators.registry import first_values_by_id
from transitlake.plans import registry_job, silver_jobs


def _loads(text):
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        return False, None


def test_payload_quality(spark, odd):
    got = {r.day: tuple(r)[1:] for r in quality.payload_quality(jobs.payloads(spark, odd)).collect()}
    want = defaultdict(lambda: Counter())
    texts = defaultdict(Counter)
    for r in jobs.payloads(spark, odd).collect():
        day = r.received_at.astimezone(ZoneInfo("America/Sao_Paulo")).date()
        c = want[day]
        c["payloads"] += 1
        texts[day][r.body] += 1
        ok, v = _loads(r.body)
        if not ok:
            c["malformed"] += 1
        elif not isinstance(v, dict):
            c["non_objects"] += 1
        elif not v:
            c["empty_objects"] += 1
        else:
            c["objects"] += 1
            c["stamped"] += "data_extracao" in v
    assert set(got) == set(want)
    for day, c in want.items():
        repeated = c["payloads"] - len(texts[day])
        assert got[day] == (c["payloads"], c["objects"], c["empty_objects"], c["malformed"], c["non_objects"],
                            c["stamped"], repeated), day


def test_snapshot_quality(spark, odd):
    got = {r.extract_date: tuple(r)[1:] for r in quality.snapshot_quality(jobs.bronze(spark, odd)).collect()}
    want = defaultdict(Counter)
    texts = defaultdict(set)
    for r in jobs.bronze(spark, odd).collect():
        c = want[r.extract_date]
        c["lines"] += 1
        texts[r.extract_date].add(r.doc)
        ok, v = _loads(r.doc)
        if not ok or not isinstance(v, dict):
            c["corrupt"] += 1
            continue
        c["empty"] += not v.get("l")
        stamp = v.get("data_extracao")
        readable = isinstance(stamp, str) and len(stamp) == 16
        c["late"] += (not readable) or stamp[:10].replace("-", "_") != r.extract_date
        c["skew"] += v.get("hr") != (stamp[11:16] if readable else None)
    for k, c in want.items():
        assert got[k] == (c["lines"], c["corrupt"], c["lines"] - len(texts[k]), c["empty"], c["late"], c["skew"]), k


def test_track_points_follow_steps(spark, sf001):
    pos = jobs.positions(spark, sf001)
    arrays = {(r.vehicle_id, r.service_date, r.shift): [(p.latitude, p.longitude) for p in r.points]
              for r in tracks.track_points(pos).collect()}
    steps = defaultdict(list)
    for r in tracks.step_distance(pos).orderBy("seq").collect():
        steps[(r.vehicle_id, r.service_date, r.shift)].append((r.latitude, r.longitude))
    assert arrays == dict(steps)


def test_map_layers(spark, sf001):
    layers = jobs.vehicle_map_layers(spark, sf001).collect()
    by = defaultdict(list)
    for r in layers:
        by[(r.vehicle_id, r.layer)].append(r)
    dist = {r.vehicle_id: r.distance_km for r in jobs.track_distance(spark, sf001)
            .where((F.col("service_date") == "2024-04-10") & (F.col("shift") == "Noite")).collect()}
    assert {v for v, layer in by if layer == "distance"} == set(dist)
    for v, d in dist.items():
        assert by[(v, "distance")][0].label == f"{d:.2f}"
        assert len(by[(v, "center")]) == 1
        for m in by[(v, "marker")]:
            assert m.label.startswith(f"Prefixo ônibus {v} - Hora : ")
            lon, lat = json.loads(m.geometry)["coordinates"]
            assert -90 <= lat <= 90
        segs = sorted(s.seq for s in by[(v, "segment")])
        assert segs == list(range(1, len(segs) + 1))
        assert all(s.color.startswith("#") and len(s.color) == 7 for s in by[(v, "segment")])


def test_build_registry(spark, sf001):
    out = tempfile.mkdtemp(prefix="registry-")
    routes, reg, pages = jobs.routes(spark, sf001), jobs.registry(spark, sf001), jobs.pages(spark, sf001)
    got = {r.LINHA: tuple(r)[1:] for r in registry_job.build_registry(routes, reg, pages, f"{out}/r", f"{out}/f")
           .collect()}
    known = {r.LINHA for r in reg.collect()}
    latest = {}
    for p in pages.collect():
        if p.line_code not in latest or p.fetched_at > latest[p.line_code][0]:
            latest[p.line_code] = (p.fetched_at, p.html)
    want = {}
    for r in routes.collect():
        if r.route_id in known:
            continue
        vals = first_values_by_id(latest.get(r.route_id, (None, None))[1], ("areCod", "consorcio", "empresa"))
        want[r.route_id] = tuple(vals) + ("ok" if None not in vals else "failed",)
    assert got == want
    written = spark.read.option("header", True).csv(f"{out}/r")
    assert written.columns == ["LINHA", "CODIGO_AREA", "CONSOCIO", "EMPRESA"]
    assert written.count() == sum(1 for v in want.values() if v[-1] == "ok")


def test_rows_are_counted_where_equal_ones_meet(spark):
    """No input file's rows are held in memory before they are dealt out; nulls and zeros of either sign match."""
    rows = spark.createDataFrame([("a", 1, 0.0), ("a", 1, -0.0), ("a", None, None), ("b", 2, 1.5)], "name string, n long, x double")
    found = spark.createDataFrame([("a", 1, -0.0), ("a", None, None), ("b", 2, 1.5), ("b", 2, 1.5)], "name string, n long, x double")
    differences = row_differences(rows, found, ["name"])
    assert sorted(map(tuple, differences.collect())) == [("a", 3, 2, 1, 0), ("b", 1, 2, 0, 1)]
    plan = differences._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.rindex("Exchange"):]
    assert "Aggregate" not in below and "Union" in below


def test_audit_deals_large_tables_to_more_tasks(spark, sf001, tmp_path, monkeypatch):
    """However many rows silver has, no task counts more than a fixed number of them, and the result stays the same."""
    bronze, registry, root = jobs.bronze(spark, sf001), jobs.registry(spark, sf001), str(tmp_path / "silver")
    silver_jobs.build_silver_one_pass(bronze.where("extract_date <> '2024_04_09'"), registry, root)
    usual = silver_jobs.audit_silver(bronze, registry, root)
    monkeypatch.setattr(consistency, "COUNTED_ROWS", 5000)
    dealt = silver_jobs.audit_silver(bronze, registry, root)
    assert sorted(map(str, dealt.collect())) == sorted(map(str, usual.collect()))
    rows = sum(r.expected + r.found for r in usual.collect())
    plan = dealt._jdf.queryExecution().sparkPlan().toString()
    tasks = int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])
    assert tasks >= rows / 5000 > int(spark.conf.get("spark.sql.shuffle.partitions"))
