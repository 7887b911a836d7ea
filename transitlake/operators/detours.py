"""Recurring detours: where buses of a line leave their route in the same way on several dates.

Road works and closures send every bus around them for days; a GPS fault moves
one point once. So a detour is a stretch of at least two successive points off
the route, between points on it, and it counts only if buses take nearly the
same way on another date. Two ways are compared by their discrete Fréchet
distance: the longest leash needed by two walkers who follow one way each and
never turn back.

Ways of one line and day are grouped first, so that a day sends a few ways on,
however many buses took them. Those meet ways of other dates that begin in the
same or a neighbouring grid cell."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from transitlake.functions import EARTH_RADIUS_KM
from transitlake.operators.graph import connected_components
from transitlake.operators.progress import by_line_and_day, line_segments, report_points, route_distance, segments_by_day
from transitlake.operators.spatial import grid_home, grid_neighbours

CORNERS = 8                     # points that stand for a way, evenly spaced along it
KM_PER_DEGREE = np.radians(1) * EARTH_RADIUS_KM
WAYS = ("line_code string, day date, direction bigint, vehicle_id bigint, farthest_km double, way bigint, leads boolean, "
        "latitudes array<double>, longitudes array<double>")


def evenly_spaced(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """CORNERS points (latitude, longitude) along the way through the given ones."""
    steps = np.hypot(np.diff(lat), np.diff(lon) * np.cos(np.radians(lat[:-1])))
    along = np.concatenate(([0.0], np.cumsum(steps)))
    at = np.linspace(0, along[-1], CORNERS)
    return np.stack((np.interp(at, along, lat), np.interp(at, along, lon)), axis=1)


def frechet_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The discrete Fréchet distance of each pair of ways; both arrays are (pairs, points, 2)."""
    north = (a[:, :, None, 0] - b[:, None, :, 0]) * KM_PER_DEGREE
    east = (a[:, :, None, 1] - b[:, None, :, 1]) * KM_PER_DEGREE * np.cos(np.radians(a[:, :, None, 0]))
    leash = np.hypot(north, east)
    for i in range(leash.shape[1]):
        for j in range(leash.shape[2]):
            before = [leash[:, x, y] for x, y in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if x >= 0 and y >= 0]
            if before:
                leash[:, i, j] = np.maximum(leash[:, i, j], np.minimum.reduce(before))
    return leash[:, -1, -1]


def group_ways(ways: np.ndarray, apart_km: float) -> np.ndarray:
    """A group number for each way: ways share one if a chain of ways within `apart_km` of a group's first ones joins them.

    A way is compared with the first ways only, not with every other."""
    leaders, led_by, group = [], [], np.empty(0, int)
    for n, way in enumerate(ways):
        near = np.flatnonzero(frechet_km(ways[leaders], np.broadcast_to(way, (len(leaders), *way.shape))) <= apart_km)
        if len(near):
            group[np.isin(group, group[near])] = group[near].min()
        else:
            near = [len(leaders)]
            leaders.append(n)
            group = np.append(group, len(group))
        led_by.append(near[0])
    return group[led_by]


def ways_of_a_day(off_km: float, most_km: float, apart_km: float, gap_minutes: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Find the stretches off the route of one line and day, and group them by the way they take: the mean of their own."""
    def stretches(points: pa.Table) -> pa.Table:
        vehicle, direction, lat, lon, km = (points[c].to_numpy() for c in ("vehicle_id", "direction", "latitude", "longitude", "km"))
        at = points["at"].cast(pa.int64()).to_numpy()
        parted = (np.diff(vehicle) != 0) | (np.diff(direction) != 0) | (np.diff(at) > gap_minutes * 60_000_000)
        apart = np.concatenate(([True], parted, [True]))          # before each point, and after the last
        turns = np.flatnonzero(apart | np.concatenate(([True], np.diff(km > off_km), [True]))) if len(km) else np.zeros(1, int)
        start, end = turns[:-1], turns[1:]
        kept = (km[start] > off_km) & (end - start >= 2) & ~apart[start] & ~apart[end]
        start, end = start[kept], end[kept]
        ways = np.array([evenly_spaced(lat[s:e], lon[s:e]) for s, e in zip(start, end)]).reshape(-1, CORNERS, 2)
        way, leads = np.zeros(len(start), int), np.zeros(len(start), bool)
        for one in np.unique(direction[start]):
            own = np.flatnonzero(direction[start] == one)
            way[own] = group_ways(ways[own], apart_km)
            for number in np.unique(way[own]):
                members = own[way[own] == number]
                leads[members[0]] = True
                ways[members] = ways[members].mean(axis=0)
        found = points.select(["line_code", "day", "direction", "vehicle_id"]).take(pa.array(start))
        places = pa.list_(pa.float64())
        for name, values, kind in [("farthest_km", [km[s:e].max() for s, e in zip(start, end)], pa.float64()), ("way", way, pa.int64()),
                                   ("leads", leads, pa.bool_()), ("latitudes", ways[:, :, 0].tolist(), places),
                                   ("longitudes", ways[:, :, 1].tolist(), places)]:
            found = found.append_column(name, pa.array(values, kind))
        return found

    def find(points: pa.Table, segments: pa.Table) -> pa.Table:
        km = route_distance(points, segments) if len(segments) else np.full(len(points), np.inf)
        points = points.append_column("km", pa.array(km))
        points = points.filter(pc.less_equal(points["km"], most_km)).sort_by([("vehicle_id", "ascending"), ("at", "ascending")])
        return stretches(points)

    return find


@F.pandas_udf(DoubleType())
def leash_km(lat_a: pd.Series, lon_a: pd.Series, lat_b: pd.Series, lon_b: pd.Series) -> pd.Series:
    """The Fréchet distance of two ways given by the latitudes and longitudes of their points."""
    if lat_a.empty:
        return pd.Series([], dtype=float)
    way = lambda lat, lon: np.stack((np.stack(lat), np.stack(lon)), axis=2)
    return pd.Series(frechet_km(way(lat_a, lon_a), way(lat_b, lon_b)))


def recurring_detours(vehicles: DataFrame, trips: DataFrame, shapes: DataFrame, off_km: float = 0.3, most_km: float = 10.0, apart_km: float = 1.0,
                      gap_minutes: int = 30, within_days: int = 30, min_dates: int = 2, zone: str = "America/Sao_Paulo") -> DataFrame:
    """One row per detour that buses of a line and direction took on at least `min_dates` dates.

    Points farther than `most_km` from the route are GPS faults and left out.
    Ways within `apart_km` of each other are one detour if at most `within_days`
    lie between them, directly or through other ways: about the distance between
    two reports of a moving bus, since a bus is seen at other places each time.
    Trips to a depot, from which no bus returns to the route, aren't detours, nor
    are lines without a route judged. `latitudes` and `longitudes` draw the way of
    the first date."""
    local_day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("at").cast("timestamp_ntz"))).alias("day")
    points = report_points(vehicles).select("*", local_day)
    ways = by_line_and_day(points, segments_by_day(points, line_segments(trips, shapes)),
                           ways_of_a_day(off_km, most_km, apart_km, gap_minutes), WAYS)
    ways = ways.withColumn("id", F.to_json(F.struct("line_code", "direction", "day", "way"))).checkpoint()
    leaders = (ways.where("leads").withColumn("latitude", F.col("latitudes")[0]).withColumn("longitude", F.col("longitudes")[0])
               .withColumn("period", F.floor(F.unix_date("day") / within_days)))
    meet = ["line_code", "direction", "period", "_band", "_cell"]
    earlier = grid_home(leaders, apart_km).select(*meet, F.struct("id", "day", "latitudes", "longitudes").alias("a"))
    later = (grid_neighbours(leaders.withColumn("period", F.explode(F.array("period", F.col("period") - 1))), apart_km)
             .select(*meet, F.struct("id", "day", "latitudes", "longitudes").alias("b")))
    links = (earlier.join(later, meet).where(F.date_diff("b.day", "a.day").between(1, within_days))
             .where(leash_km("a.latitudes", "a.longitudes", "b.latitudes", "b.longitudes") <= apart_km)
             .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")))
    detours = connected_components(leaders.select("id", F.col("id").alias("label")), links)
    first = F.struct("day", "way")
    return (ways.join(detours, "id").groupBy("component", "line_code", "direction")
            .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.countDistinct("day").alias("dates"),
                 F.countDistinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("passes"), F.max("farthest_km").alias("farthest_km"),
                 F.min_by("latitudes", first).alias("latitudes"), F.min_by("longitudes", first).alias("longitudes"))
            .where(F.col("dates") >= min_dates).drop("component"))
