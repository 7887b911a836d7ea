"""Grid-based spatial joins, connected components and approximate aggregates
against brute-force answers on the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from transitlake import jobs
from transitlake.operators import gtfs, spatial, tracks


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    x = min(x, 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def test_bus_bunching_equals_all_pairs(spark, sf001):
    pos = jobs.positions(spark, sf001)
    got = {(str(r.polled_at), r.line_code, r.direction, r.vehicle_a, r.vehicle_b): r.distance_km
           for r in spatial.bus_bunching(pos, 0.2).collect()}
    groups = defaultdict(list)
    for r in pos.collect():
        if None not in (r.vehicle_id, r.polled_at, r.line_code, r.direction, r.latitude, r.longitude):
            groups[(str(r.polled_at), r.line_code, r.direction)].append((r.vehicle_id, r.latitude, r.longitude))
    want = {}
    for k, pts in groups.items():
        for va, la, lo in pts:
            for vb, lb, lob in pts:
                if va < vb:
                    d = _hav(la, lo, lb, lob)
                    key = k + (va, vb)
                    want[key] = min(d, want.get(key, d))
    want = {k: v for k, v in want.items() if v < 0.2}
    assert set(got) == set(want)
    for k in got:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_off_route_equals_nearest_of_all_vertices(spark, sf001):
    pos = jobs.positions(spark, sf001)
    geo = gtfs.route_geometry(jobs.trips(spark, sf001), jobs.shapes(spark, sf001))
    got = spatial.off_route_positions(pos, geo, 0.3).collect()
    verts = defaultdict(set)
    for r in geo.collect():
        if r.shape_pt_lat is not None and r.shape_pt_lon is not None:
            verts[r.route_id].add((r.shape_pt_lat, r.shape_pt_lon))
    want = []
    cache = {}
    for r in pos.collect():
        if r.latitude is None or r.longitude is None or r.line_code not in verts:
            continue
        key = (r.line_code, r.latitude, r.longitude)
        if key not in cache:
            cache[key] = min(_hav(r.latitude, r.longitude, a, b) for a, b in verts[r.line_code])
        if cache[key] > 0.3:
            want.append((r.service_date, r.polled_at, r.vehicle_id, r.line_code, r.latitude, r.longitude, cache[key]))
    assert normalise(got) == normalise(want)


def test_line_components_equal_union_find(spark, sf001):
    got = {r.line_code: (r.component, r.size) for r in jobs.line_vehicle_components(spark, sf001).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_vehicle_day = defaultdict(set)
    for r in jobs.positions(spark, sf001).collect():
        if r.line_code is None:
            continue
        find(r.line_code)
        if r.vehicle_id is not None and r.service_date is not None:
            by_vehicle_day[(r.vehicle_id, r.service_date)].add(r.line_code)
    for lines in by_vehicle_day.values():
        lines = sorted(lines)
        for other in lines[1:]:
            a, b = find(lines[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for line in parent:
        members[find(line)].append(line)
    want = {line: (min(m), len(m)) for m in members.values() for line in m}
    assert got == want


def test_approx_distinct_within_bound(spark, sf001):
    approx = {(r.service_date, r.area_code): r.vehicles for r in jobs.approx_distinct_vehicles(spark, sf001).collect()}
    exact = {(r.service_date, r.area_code): r.n for r in jobs.positions(spark, sf001)
             .groupBy("service_date", "area_code").agg(F.countDistinct("vehicle_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n)


def test_approx_quantiles_rank_within_bound(spark, sf001):
    steps = tracks.step_distance(jobs.positions(spark, sf001)).where((F.col("seq") > 1) & F.col("step_km").isNotNull())
    values = defaultdict(list)
    for r in steps.collect():
        values[(r.service_date, r.line_code)].append(r.step_km)
    for r in jobs.approx_step_quantiles(spark, sf001).collect():
        v = sorted(values[(r.service_date, r.line_code)])
        assert r.steps == len(v)
        for q, got in ((0.5, r.p50_km), (0.95, r.p95_km)):
            target = math.ceil(q * len(v))
            tol = max(1, 0.01 * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_only_points_far_from_their_route_are_searched_further(spark, monkeypatch):
    vertices = spark.createDataFrame([("L", 0.0, 0.0)], "route_id string, latitude double, longitude double")
    points = spark.createDataFrame([("L", i * 1e-5, 0.0) for i in range(50)] + [("L", 0.01, 0.0)], vertices.schema)
    copied, neighbours = [], spatial.grid_neighbours

    def noted(df, *args):
        copied.append(df.count())
        return neighbours(df, *args)

    monkeypatch.setattr(spatial, "grid_neighbours", noted)
    (far,) = spatial.nearest_vertex_km(points, vertices, 0.3).collect()
    assert far["latitude"] == 0.01 and abs(far["nearest_km"] - 1.1119) < 1e-3
    assert max(copied) == 1


def test_near_points_of_different_cells_meet_once(spark):
    places = [(n, -23.5 + (n % 7) * 0.0011, -46.6 + (n // 7) * 0.0013) for n in range(49)]
    points = spark.createDataFrame(places, "id long, latitude double, longitude double")
    ahead = spatial.grid_forward(points, 0.2)
    assert ahead.count() == 5 * len(places)
    home = spatial.grid_home(points, 0.2).select(F.col("id").alias("other"), "_band", "_cell")
    met = [(r["id"], r["other"]) for r in ahead.join(home, ["_band", "_cell"]).where("not _own or id < other").collect()]
    pairs = [tuple(sorted(m)) for m in met]
    near = {(a[0], b[0]) for a in places for b in places if a[0] < b[0] and math.hypot((a[1] - b[1]) * 111.2, (a[2] - b[2]) * 102) < 0.199}
    assert len(pairs) == len(set(pairs)) and near <= set(pairs)


def test_larger_cells_need_fewer_copies(spark):
    places = [(n, -23.5 + (n % 20) * 0.0011, -46.6 + (n // 20) * 0.0013) for n in range(400)]
    points = spark.createDataFrame(places, "id long, latitude double, longitude double")
    ahead = spatial.grid_forward(points, 0.2, 0.8).cache()
    assert ahead.count() < 2 * len(places)
    home = ahead.where("_own").select(F.col("id").alias("other"), "_band", "_cell")
    met = [tuple(sorted((r["id"], r["other"]))) for r in ahead.join(home, ["_band", "_cell"]).where("not _own or id < other").collect()]
    near = {(a[0], b[0]) for a in places for b in places if a[0] < b[0] and math.hypot((a[1] - b[1]) * 111.2, (a[2] - b[2]) * 102) < 0.199}
    assert home.count() == len(places) and len(met) == len(set(met)) and near <= set(met)


def test_bus_bunching_on_odd_rows(spark):
    """Repeated reports, missing values, signed zeros, coordinates off the map and places near the poles; the join's two sides are one shuffle."""
    at, random = dt.datetime(2024, 4, 10, 10), Random(7)
    rows = [(at, "L", 1, n % 40, lat + random.random() * 0.02, random.choice([0.0, -46.6, 179.99]) + random.random() * 0.02 / math.cos(math.radians(lat)))
            for lat in (-23.5, 0.0, -0.01, 60.0, 89.0, -89.97, 89.98) for n in range(60)]
    rows += [(at, "L", 1, 100, 0.0, 0.0), (at, "L", 1, 101, -0.0, -0.0), (at, "L", 1, 102, 200.0, 500.0), (at, "L", 1, 103, 200.0, 500.0)]
    rows += [r[:i] + (None,) + r[i + 1:] for r in rows[:3] for i in range(6)] + rows[::3]
    points = spark.createDataFrame(rows, "polled_at timestamp_ntz, line_code string, direction long, vehicle_id long, latitude double, longitude double")
    result = spatial.bus_bunching(points, 0.2)
    want = {}
    for a in rows:
        for b in rows:
            if None not in a + b and a[3] < b[3]:
                want[a[3], b[3]] = min(_hav(*a[4:], *b[4:]), want.get((a[3], b[3]), 1.0))
    want = {pair: km for pair, km in want.items() if km < 0.2}
    assert len(want) > 100
    assert {(r.vehicle_a, r.vehicle_b): r.distance_km for r in result.collect()} == pytest.approx(want, abs=1e-9)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        plan = spatial.bus_bunching(points, 0.2)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert plan.count("- Exchange hashpartitioning") == 3 and plan.count("- ReusedExchange") == 1     # distinct reports, cells, pairs
