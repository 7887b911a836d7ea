"""Thinned shapes stay near the original, and a map window reads only its own part of the stored positions."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import normalise
from transitlake.operators.simplify import simplify_shapes
from transitlake.plans.map_store import hilbert_cell, read_window, store_for_map
from transitlake.schemas import VEHICLE_POSITIONS


def metres_from_line(p, a, b):
    k = math.radians(1) * 6371000
    flat = lambda q: ((q[1] - a[1]) * math.cos(math.radians(a[0])) * k, (q[0] - a[0]) * k)
    (x, y), (u, v) = flat(p), flat(b)
    t = max(0, min(1, (x * u + y * v) / (u * u + v * v))) if u or v else 0
    return math.hypot(x - t * u, y - t * v)


def kept(points, a, b, most):
    """The definition, read aloud: split at the farthest vertex for as long as it is too far."""
    away = [(metres_from_line(points[i], points[a], points[b]), -i) for i in range(a + 1, b)]
    if not away or max(away)[0] <= most:
        return []
    far = -max(away)[1]
    return kept(points, a, far, most) + [far] + kept(points, far, b, most)


def test_shapes_keep_the_vertices_that_matter(spark):
    r = random.Random(2)
    walk = [(-23.5, -46.6)]
    for _ in range(150):
        walk.append((walk[-1][0] + r.uniform(-2, 3) * 1e-4, walk[-1][1] + r.uniform(-3, 3) * 1e-4))
    circle = [(-23.5 + 0.01 * math.sin(i / 6), -46.6 + 0.01 * math.cos(i / 6)) for i in range(38)] + [(-23.5, -46.59)]
    shapes = {"walk": walk, "loop": [*circle, circle[0]], "still": [(1.0, 2.0)] * 4, "one": [(1.0, 2.0)], "two": [(1.0, 2.0), (1.0, 2.1)]}
    rows = [(name, lat, lon, 10 * i) for name, points in shapes.items() for i, (lat, lon) in enumerate(points)] + [("none", None, 1.0, 1)]
    r.shuffle(rows)
    got = simplify_shapes(spark.createDataFrame(rows + rows[:50], "shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence bigint")).collect()
    for name, points in shapes.items():
        want = sorted({0, len(points) - 1, *kept(points, 0, len(points) - 1, 20.0)})
        mine = sorted((x.point, x.shape_pt_sequence // 10) for x in got if x.shape_id == name)
        assert mine == list(enumerate(want, 1)), name
    assert {x.shape_id for x in got} == set(shapes)


def test_a_window_skips_the_rest_of_the_map(spark, tmp_path):
    r = random.Random(3)
    at = dt.datetime(2024, 4, 10, 8)
    place = lambda: (r.choice([None, 0.0, r.uniform(-24, -23), -23.55]), r.uniform(-47, -46))
    rows = [(at.date(), at + dt.timedelta(seconds=i), "08:00", "L", 1, 1, i % 50, "t", *place(), None, None, None) for i in range(30_000)]
    rows += [(None, None, None, None, None, None, None, None, -23.55, None, None, None, None)] * 2
    df = spark.createDataFrame(rows, VEHICLE_POSITIONS).repartition(7)
    store_for_map(df, f"{tmp_path}/map", row_group_bytes=1)
    inside = (-23.60, -23.50, -46.75, -46.65)
    holds = lambda x, w: x[8] is not None and x[9] is not None and w[0] <= x[8] <= w[1] and w[2] <= x[9] <= w[3]
    for window in (inside, (-90, 90, -180, 180), (10, 11, 10, 11)):
        assert normalise(read_window(spark, f"{tmp_path}/map", *window).collect()) == normalise(x for x in rows if holds(x, window))
    groups = []
    for file in glob.glob(f"{tmp_path}/map/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        for g in range(meta.num_row_groups):
            lat, lon = (meta.row_group(g).column(names.index(n)).statistics for n in ("latitude", "longitude"))
            groups.append(lat.has_min_max and lat.max >= inside[0] and lat.min <= inside[1] and lon.has_min_max and lon.max >= inside[2] and lon.min <= inside[3])
    assert len(groups) > 20 and sum(groups) < len(groups) / 3, (sum(groups), len(groups))


def test_the_curve_visits_each_cell_once_and_moves_to_a_neighbour(spark):
    for levels in (1, 4, 6):
        side = 1 << levels
        centres = [(x, y, (y + 0.5) * 180 / side - 90, (x + 0.5) * 360 / side - 180) for x in range(side) for y in range(side)]
        cells = spark.createDataFrame(centres, "x int, y int, latitude double, longitude double")
        path = cells.select(hilbert_cell(F.col("latitude"), F.col("longitude"), levels).alias("n"), "x", "y").orderBy("n").collect()
        assert [r.n for r in path] == list(range(side * side))
        assert {abs(a.x - b.x) + abs(a.y - b.y) for a, b in zip(path, path[1:])} == {1}


def test_numbers_of_map_cells_are_compiled_and_unchanged(spark):
    """Places off the map get the nearest cell, places without a coordinate none."""
    known = [(-23.55, -46.63, 148857142495), (0.0, 0.0, 549755813888), (-0.0, 179.99, 824633719812), (200.0, 500.0, 733007751850), (None, 1.0, None), (1.0, None, None), (None, None, None)]
    places = spark.createDataFrame(known, "latitude double, longitude double, known long")
    found = places.select("latitude", "longitude", hilbert_cell(F.col("latitude"), F.col("longitude")).alias("cell"))
    assert [r.cell for r in found.collect()] == [k[2] for k in known]
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()
