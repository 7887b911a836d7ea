"""Recurring detours: the distance of two ways by its definition, and made-up road works found among faults and depot trips."""

from __future__ import annotations

import datetime as dt
import math
import random
from functools import lru_cache

import numpy as np

from transitlake.operators import detours

KM = 180 / math.pi / 6371
VEHICLES = "vehicle_id long, line_code string, captured_at string, direction long, latitude double, longitude double"


def test_distance_of_ways_equals_its_definition():
    r = np.random.default_rng(3)
    a, b = r.integers(0, 6, (2, 60, 5, 2)) * KM
    for x, y, got in zip(a, b, detours.frechet_km(a, b)):
        @lru_cache(None)
        def leash(i, j):
            here = math.dist(x[i], y[j]) / KM
            before = [leash(p, q) for p, q in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p >= 0 and q >= 0]
            return max(here, min(before)) if before else here
        assert math.isclose(got, leash(4, 4), rel_tol=1e-4, abs_tol=1e-9)


def trips_along(line, day, buses, aside, seed):
    """Made up for the test: buses that report every four minutes while they drive 24 km east, `aside(km, bus)` km north of the road."""
    r = random.Random(seed)
    for bus in range(buses):
        start = dt.datetime(2024, 4, day, 12 + bus % 6, r.randrange(60))
        km, at = r.random(), start
        while km < 24:
            yield bus, line, at.isoformat() + "Z", 1, (aside(km, bus) + r.gauss(0, 0.02)) * KM, km * KM
            km, at = km + r.uniform(0.9, 1.3), at + dt.timedelta(minutes=4)


def test_road_works_are_found_and_nothing_else(spark):
    works = lambda km, bus: 1.0 if 6 < km < 12 else 0.0
    once = lambda km, bus: -1.5 if 15 < km < 20 else 0.0
    fault = lambda km, bus: 2.0 if 9 < km < 9.9 else 0.0         # at most one report of each bus
    depot = lambda km, bus: 3.0 if km > 18 else 0.0
    rows = [row for args in [("L", 1, 12, works, 1), ("L", 2, 12, once, 2), ("L", 5, 12, works, 3), ("L", 6, 12, lambda km, bus: 0.0, 4),
                             ("M", 1, 12, fault, 5), ("M", 2, 12, fault, 6), ("N", 1, 12, depot, 7), ("N", 2, 12, depot, 8),
                             ("no route", 1, 5, works, 9), ("no route", 2, 5, works, 10)] for row in trips_along(*args)]
    rows += [(0, "L", "2024-04-01T12:30:00Z", 1, 60.0, 60.0), (None, "L", None, None, None, None), (1, None, "12:30", 1, 0.0, 0.0)]
    trips = spark.createDataFrame([(line, line, "s") for line in "LMN"], "route_id string, trip_id string, shape_id string")
    shapes = spark.createDataFrame([("s", i, 0.0, 4.0 * i * KM) for i in range(7)], "shape_id string, shape_pt_sequence long, shape_pt_lat double, shape_pt_lon double")
    vehicles = spark.createDataFrame(rows + rows[:50], VEHICLES).repartition(5)
    found = detours.recurring_detours(vehicles, trips, shapes).collect()
    assert [(r.line_code, r.direction, r.first_date.day, r.last_date.day, r.dates, r.vehicles, r.passes) for r in found] == [("L", 1, 1, 5, 2, 12, 24)]
    assert abs(found[0].farthest_km - 1) < 0.1 and all(abs(lat / KM - 1) < 0.1 for lat in found[0].latitudes)
    assert 5.9 < found[0].longitudes[0] / KM < 7.4 and 10.6 < found[0].longitudes[-1] / KM < 12.1
    assert detours.recurring_detours(vehicles, trips, shapes, within_days=3).count() == 0
    assert detours.recurring_detours(vehicles.limit(0), trips, shapes).count() == 0
