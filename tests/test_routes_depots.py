"""Shapes of one route, and garages found from where vehicles rest."""

from __future__ import annotations

import datetime as dt

from transitlake.operators import gtfs, spatial


def test_shapes_of_one_route(spark):
    trips = spark.createDataFrame([("R1", "a", "01"), ("R1", "b", "01"), ("R1", "c", None), ("R2", "d", "1")],
                                  "route_id string, trip_id string, shape_id string")
    assert sorted(str(r[0]) for r in gtfs.route_shape_ids(trips, "R1").collect()) == ["01", "01", "None"]
    shapes = spark.createDataFrame([("01", 1), ("01", 2), ("1", 1)], "shape_id string, shape_pt_sequence bigint")
    assert sorted(tuple(r) for r in gtfs.shape_points(trips, shapes, "R1").collect()) == [("01", 1), ("01", 2)]


def test_depots_are_where_vehicles_rest(spark):
    evening, morning = dt.datetime(2024, 4, 10, 22), dt.datetime(2024, 4, 11, 5)
    garages = {1: (-23.5, -46.6), 2: (-23.5, -46.6), 3: (-23.7, -46.8), 4: (-23.7, -46.8)}
    rows = [(v, t, "", lat, lon) for v, (lat, lon) in garages.items() for t in (evening, morning)]
    rows.append((5, evening, "", -23.9, -46.9))  # a single rest makes no depot
    positions = spark.createDataFrame(rows, "vehicle_id bigint, polled_at timestamp_ntz, captured_at string, latitude double, longitude double")
    found = {(round(r.latitude, 6), round(r.longitude, 6), r.rests, r.vehicles) for r in spatial.depot_clusters(positions).collect()}
    assert found == {(-23.5, -46.6, 4, 2), (-23.7, -46.8, 4, 2)}
