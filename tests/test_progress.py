"""Matching buses to their routes: least sum by trying every way, and made-up noisy trips found again."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations_with_replacement

import numpy as np
import pytest

from transitlake.operators import progress

KM = 180 / math.pi / 6371
VEHICLES = "vehicle_id long, line_code string, captured_at string, direction long, latitude double, longitude double"


def test_placement_equals_trying_every_way():
    r = np.random.default_rng(1)
    for _ in range(200):
        away = r.integers(0, 5, (r.integers(1, 6), r.integers(1, 6))).astype(float)
        least, way = progress.least_placement(away)
        sums = [sum(away[i, j] for i, j in enumerate(w)) for w in combinations_with_replacement(range(away.shape[1]), len(away))]
        assert least == min(sums) == away[np.arange(len(way)), way].sum() and (np.diff(way) >= 0).all()


def at(line, km):
    """The place `km` along a line of corners in kilometres."""
    for (a, b), (c, d) in zip(line, line[1:]):
        step = math.hypot(c - a, d - b)
        if km <= step:
            return a + (c - a) * km / step, b + (d - b) * km / step
        km -= step
    return line[-1]


# made up for the test: a figure of eight that crosses itself, the way back along it, and another line's shape
EIGHT = [(0, 0), (4, 4), (4, 0), (0, 4), (-2, 4)]
SHAPES = {"010": EIGHT, "02": EIGHT[::-1], "9": [(0, 0), (9, 0)]}


@pytest.fixture(scope="module")
def matched(spark):
    r = random.Random(6)
    trips = spark.createDataFrame([("L", s, s) for s in ("010", "02")] + [("L", "t", "010"), ("M", "u", "9")], "route_id string, trip_id string, shape_id string")
    vertices = [(name, i, y * KM, x * KM) for name, line in SHAPES.items() for i, (x, y) in enumerate(line)]
    start, rows, truth = dt.datetime(2024, 4, 10, 22), [], {}
    for vehicle, shape, direction in [(1, "010", 1), (2, "02", 2), (3, "010", 1)]:
        for i in range(60):
            km = 0.28 * i
            x, y = at(SHAPES[shape], km)
            when = start + dt.timedelta(minutes=3 * i + (120 if vehicle == 3 and i >= 30 else 0))
            truth[vehicle, when] = (shape, km)
            rows.append((vehicle, "L", when.isoformat() + "Z", direction, (y + r.gauss(0, 0.02)) * KM, (x + r.gauss(0, 0.02)) * KM))
    odd = [(1, "L", "2024-04-10T22:01:00Z", 1, 50.0, 50.0), (1, "L", "22:01", 1, 0.0, 0.0), (1, "X", "2024-04-10T22:01:00Z", 1, 0.0, 0.0), (None, "L", None, None, None, None)]
    vehicles = spark.createDataFrame(rows + rows[:20] + odd, VEHICLES).repartition(5)
    shapes = spark.createDataFrame(vertices, "shape_id string, shape_pt_sequence long, shape_pt_lat double, shape_pt_lon double")
    return progress.match_runs(vehicles, trips, shapes).cache(), truth


def test_noisy_trips_are_found_again(matched):
    rows, truth = matched
    got = {(r.vehicle_id, r.captured_at): r for r in progress.route_progress(rows).collect()}
    assert got.keys() == truth.keys()
    for key, (shape, km) in truth.items():       # a wrong turn at the crossing would be kilometres off
        assert got[key].shape_id == shape and abs(got[key].km_along - km) < 0.5 and got[key].offset_km < 0.1, (key, km, got[key])
    assert sum(abs(got[key].km_along - km) < 0.1 for key, (_, km) in truth.items()) > 0.95 * len(truth)


def test_stretches_add_up_to_the_time_of_all_steps(matched):
    rows, truth = matched
    stretches = progress.slow_stretches(rows).collect()
    steps = rows.where("previous_at is not null").collect()
    assert len(steps) == len(truth) - 4          # four runs: one vehicle paused for two hours
    assert math.isclose(sum(s.minutes for s in stretches), sum((s["at"] - s.previous_at).total_seconds() / 60 for s in steps))
    assert math.isclose(sum(s.distance_km for s in stretches), sum(max(0, s.km_along - s.previous_km) for s in steps))
    assert all(3 < s.speed_kmh < 8 for s in stretches if s.minutes > 20)          # 0.28 km in 3 minutes is 5.6 km/h
    assert {s.hour for s in stretches} <= {19, 20, 21, 22, 23, 0}


def test_vehicles_are_read_once(spark):
    """Made-up reports: two on the route of line L, and one of line M that is far from its route."""
    read = spark.sparkContext.accumulator(0)

    def counted(tables):
        for table in tables:
            read.add(table.num_rows)
            yield table

    rows = [(1, "L", "2024-04-10T22:00:00Z", 1, 0.0, KM), (1, "L", "2024-04-10T22:03:00Z", 1, 0.0, 2 * KM), (2, "M", "2024-04-11T22:00:00Z", 1, 50.0, 50.0)]
    trips = spark.createDataFrame([("L", "t", "9"), ("M", "u", "9")], "route_id string, trip_id string, shape_id string")
    shapes = spark.createDataFrame([("9", 0, 0.0, 0.0), ("9", 1, 0.0, 9 * KM)], "shape_id string, shape_pt_sequence long, shape_pt_lat double, shape_pt_lon double")
    matched = progress.match_runs(spark.createDataFrame(rows, VEHICLES).mapInArrow(counted, VEHICLES), trips, shapes).collect()
    assert sorted((r.vehicle_id, round(r.km_along, 6)) for r in matched) == [(1, 1.0), (1, 2.0)]
    assert read.value == len(rows)


def test_runs_placed_together_equal_each_placed_alone():
    r = np.random.default_rng(2)
    length = np.array([7, 5, 5, 1])
    first = np.cumsum(length) - length
    away = r.integers(0, 5, (length.sum(), 6)).astype(float)
    least, way = progress.least_placements(away, first, length)
    for run, (start, n) in enumerate(zip(first, length)):
        alone, its_way = progress.least_placement(away[start:start + n])
        assert least[run] == alone and way[start:start + n].tolist() == its_way.tolist()
