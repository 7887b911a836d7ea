"""Where each bus is on its route: the shape it follows and how far along it is.

A GPS position alone doesn't tell which stretch of a route a bus is on: routes
cross and return along the same streets. So whole runs are matched. A run
follows one shape, and never goes back to an earlier segment; of all ways to
place its points on segments, the one with the least total distance holds. It
is found point by point (Viterbi): the best way to reach a segment comes from
the best way to reach it or any earlier one with the point before.

Points meet the segments of their own line only, one group per line and day, so
no group grows with the history."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import EARTH_RADIUS_KM, haversine_km, iso_instant
from transitlake.operators.gtfs import shape_segments
from transitlake.operators.ordered import ordered_scan

CORNERS = ["from_lat", "from_lon", "to_lat", "to_lon"]
TIE_KM = 0.001                  # shapes that fit a run equally well but for this much
BLOCK = 4096
CACHED = 1 << 13                # numbers in an array that the processor keeps close
POINT = "vehicle_id bigint, line_code string, at timestamp, direction bigint, latitude double, longitude double"
MATCHED = ("vehicle_id bigint, line_code string, at timestamp, direction bigint, shape_id string, km_along double, offset_km double, "
           "previous_at timestamp, previous_km double")


def report_points(vehicles: DataFrame) -> DataFrame:
    """One point per vehicle, line and capture instant; the smallest direction and place if a report names several."""
    usable = vehicles.select("vehicle_id", "line_code", iso_instant("captured_at").alias("at"), "direction", "latitude", "longitude").na.drop()
    usable = usable.where("line_code is not null")      # said again in the form that joins by line add, so that every use reads the same rows
    return (usable.groupBy("vehicle_id", "line_code", "at").agg(F.min(F.struct("direction", "latitude", "longitude")).alias("p"))
            .select("vehicle_id", "line_code", "at", "p.*"))


def line_segments(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """(line_code, segments): all segments of a route's shapes, each with its length and the kilometres before it."""
    along = Window.partitionBy("route_id", "shape_id").orderBy("seg")
    segs = (shape_segments(trips, shapes).withColumn("km", haversine_km(*CORNERS))
            .withColumn("km_before", F.sum("km").over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("km")))
    return segs.groupBy(F.col("route_id").alias("line_code")).agg(
        F.array_sort(F.collect_list(F.struct("shape_id", "seg", *CORNERS, "km", "km_before"))).alias("segments"))


def segments_by_day(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """(of_line, on_day, segments) for each line and day that the rows (with column `day`) have.

    All columns of the rows are asked for, so that Spark prepares them once for this and for their other use."""
    days = (rows.groupBy(F.col("line_code").alias("of_line"), F.col("day").alias("on_day"))
            .agg(F.max(F.struct(*rows.columns)).alias("some")).where("some is not null"))
    return days.join(segments, F.col("of_line") == F.col("line_code")).select("of_line", "on_day", "segments")


def by_line_and_day(rows: DataFrame, needed: DataFrame, match: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply `match` to the rows (with column `day`) and the segments of each line and day (see `segments_by_day`)."""
    return rows.groupBy("line_code", "day").cogroup(needed.groupBy("of_line", "on_day")).applyInArrow(match, schema)


def columns_of(segments: pa.Table) -> dict[str, np.ndarray]:
    """The fields of a line's segments, one array each."""
    flat = segments.column("segments").combine_chunks().flatten()
    return {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}


def nearest_spots(lat: np.ndarray, lon: np.ndarray, segs: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every point and segment: the distance in km, and where on the segment its nearest spot is (0 to 1).

    The map is flat around a segment: a degree of longitude shrinks by the cosine of its first latitude."""
    a_lat, a_lon, b_lat, b_lon = (segs[c] for c in CORNERS)
    km = np.radians(1) * EARTH_RADIUS_KM
    east = km * np.cos(np.radians(a_lat))
    u, v = (b_lon - a_lon) * east, (b_lat - a_lat) * km
    square = u * u + v * v
    square[square == 0] = 1
    away, part = np.empty((2, len(lat), len(u)))
    for at in range(0, len(lat), few := max(1, CACHED // max(1, len(u)))):      # so few points at once that their distances stay in the processor's cache
        rows = slice(at, at + few)
        x, y = (lon[rows, None] - a_lon) * east, (lat[rows, None] - a_lat) * km
        np.clip((x * u + y * v) / square, 0, 1, out=part[rows])
        x -= part[rows] * u
        y -= part[rows] * v
        np.sqrt(x * x + y * y, out=away[rows])      # several times as fast as np.hypot, which guards against numbers far beyond these
    return away, part


def least_placements(away: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every run, the least sum of distances over all ways to place its points (rows) on segments (columns) that never fall;
    and for every point, its segment on that way.

    A run has `length` rows from row `first` on. The runs come longest first and advance together, point by point."""
    places, cost, back = np.arange(away.shape[1], dtype=np.int32), away[first], np.empty(away.shape, np.int32)
    steps = [first[:np.count_nonzero(length > at)] + at for at in range(1, length[0])]
    for rows in steps:
        best = np.minimum.accumulate(cost[:len(rows)], axis=1)
        back[rows] = np.maximum.accumulate(np.where(cost[:len(rows)] == best, places, 0), axis=1)
        cost[:len(rows)] = best + away[rows]
    way = np.empty(len(away), np.int64)
    way[first + length - 1] = cost.argmin(axis=1)
    for rows in reversed(steps):
        way[rows - 1] = back[rows, way[rows]]
    return cost.min(axis=1), way


def route_distance(points: pa.Table, segments: pa.Table) -> np.ndarray:
    """Kilometres from each point to the nearest segment of its line."""
    segs, lat, lon = columns_of(segments), points.column("latitude").to_numpy(), points.column("longitude").to_numpy()
    blocks = [nearest_spots(lat[at:at + BLOCK], lon[at:at + BLOCK], segs)[0].min(axis=1) for at in range(0, len(points), BLOCK)]
    return np.concatenate([np.empty(0), *blocks])


def on_route(most_km: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Keep the points that are near enough to some segment of their line."""
    def keep(points: pa.Table, segments: pa.Table) -> pa.Table:
        near = route_distance(points, segments) <= most_km if len(segments) else np.zeros(len(points), bool)
        return points.drop_columns(["day"]).filter(pa.array(near))

    return keep


def least_placement(away: np.ndarray) -> tuple[float, np.ndarray]:
    """The same for a single run."""
    least, way = least_placements(away, np.array([0]), np.array([len(away)]))
    return float(least[0]), way


def place_runs(lat: np.ndarray, lon: np.ndarray, length: np.ndarray, shapes: list[dict[str, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """The shape (by its number), kilometres along it and distance from it of every point; runs follow each other, longest first."""
    first, each, found = np.cumsum(length) - length, np.arange(len(lat)), []
    for shape in shapes:
        away, part = nearest_spots(lat, lon, shape)
        cost, way = least_placements(away, first, length)
        found.append((cost, shape["km_before"][way] + part[each, way] * shape["km"][way], away[each, way]))
    cost, along, offset = (np.array(f) for f in zip(*found))
    chosen = np.repeat((cost <= cost.min(axis=0) + TIE_KM).argmax(axis=0), length)
    return chosen, along[chosen, each], offset[chosen, each]


def matched_runs(runs: pa.Table, segments: pa.Table) -> pa.Table:
    """Place the points of each run on the shape that fits it best. A day whose points are all off the route has no runs."""
    segs = columns_of(segments)
    ids = np.unique(segs["shape_id"].astype(str))
    shapes = [{k: v[segs["shape_id"] == shape] for k, v in segs.items()} for shape in ids]
    runs = runs.take(pc.array_sort_indices(pc.list_value_length(runs.column("points")), order="descending"))
    lists = runs.column("points").combine_chunks()
    length, points = pc.list_value_length(lists).to_numpy().astype(np.int64), lists.flatten()
    run, at = np.repeat(np.arange(len(length)), length), points.field("at").cast(pa.int64()).to_numpy()
    order = np.lexsort((at, run))
    at, lat, lon = at[order], points.field("latitude").to_numpy()[order], points.field("longitude").to_numpy()[order]

    ends, placed, done = np.cumsum(length), [(np.empty(0, int), np.empty(0), np.empty(0))], 0
    while done < len(length):       # as many runs at once as have BLOCK points together, but one at least
        start = ends[done] - length[done]
        until = max(done + 1, int(np.searchsorted(ends, start + BLOCK, side="right")))
        placed.append(place_runs(lat[start:ends[until - 1]], lon[start:ends[until - 1]], length[done:until], shapes))
        done = until
    chosen, along, offset = (np.concatenate(p) for p in zip(*placed))

    begins, instant = np.diff(run, prepend=-1) > 0, pa.timestamp("us", "UTC")
    of_run = runs.select(["vehicle_id", "line_code", "direction"]).take(pa.array(run))
    return pa.table({
        "vehicle_id": of_run.column("vehicle_id"), "line_code": of_run.column("line_code"), "at": pa.array(at).cast(instant),
        "direction": of_run.column("direction"), "shape_id": pa.array(ids.tolist(), pa.string()).take(pa.array(chosen)),
        "km_along": along, "offset_km": offset,
        "previous_at": pa.array(np.roll(at, 1), mask=begins).cast(instant), "previous_km": pa.array(np.roll(along, 1), mask=begins)})


def match_runs(vehicles: DataFrame, trips: DataFrame, shapes: DataFrame, most_km: float = 0.3, gap_minutes: int = 30) -> DataFrame:
    """Every point on its route, with the time and place of the point before it in the same run.

    Points farther than `most_km` from all segments of their line are left out,
    as are lines without a route. A run is a longest stretch of successive
    points of one vehicle, line and direction without a longer gap than
    `gap_minutes`. Of shapes that fit within a metre of the best, the smallest
    id counts."""
    points = report_points(vehicles).select("*", F.to_date("at").alias("day"))
    needed = segments_by_day(points, line_segments(trips, shapes))
    near = by_line_and_day(points, needed, on_route(most_km), POINT)
    steps = ordered_scan(near, ["vehicle_id", "line_code"], "at", [], values=["at", "direction"])
    same = (F.col("direction") == F.col("prev_direction")) & (F.unix_micros("at") - F.unix_micros("prev_at") <= gap_minutes * 60_000_000)
    numbered = ordered_scan(steps.withColumn("new", (~F.coalesce(same, F.lit(False))).cast("int")).drop("seq", "prev_at", "prev_direction"),
                            ["vehicle_id", "line_code"], "at", [], sums=["new"])
    runs = numbered.groupBy("vehicle_id", "line_code", "direction", "run_new").agg(
        F.to_date(F.min("at")).alias("day"), F.collect_list(F.struct("at", "latitude", "longitude")).alias("points"))
    return by_line_and_day(runs, needed, matched_runs, MATCHED)      # a run begins on a day that has points


def route_progress(matched: DataFrame) -> DataFrame:
    """The place of every matched point: its shape, the kilometres along it, and its distance from it."""
    return matched.select("vehicle_id", "line_code", F.col("at").alias("captured_at"), "direction", "shape_id", "km_along", "offset_km")


def slow_stretches(matched: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Kilometres, minutes and speed of all buses on each kilometre of each shape, by hour of the day.

    Between two points of a run a bus moves evenly; if it has not come farther,
    it stands at the first. Only stretches where time was spent have a row."""
    start, end, km = F.col("previous_km"), F.greatest("previous_km", "km_along"), F.col("km")
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("at").cast("timestamp_ntz"))
    steps = (matched.where("previous_at is not null")
             .select("line_code", "shape_id", F.hour(local).alias("hour"), start, end.alias("end"),
                     ((F.unix_micros("at") - F.unix_micros("previous_at")) / 60_000_000).alias("duration"),
                     F.explode(F.sequence(F.floor(start), F.floor(end))).alias("km")))
    run = F.least("end", km + 1) - F.greatest("previous_km", km)
    share = F.when(F.col("end") > start, run / (F.col("end") - start)).otherwise(F.lit(1.0))
    return (steps.withColumn("distance", run).withColumn("spent", share * F.col("duration")).where("spent > 0")
            .groupBy("line_code", "shape_id", "km", "hour").agg(F.sum("distance").alias("distance_km"), F.sum("spent").alias("minutes"))
            .withColumn("speed_kmh", F.col("distance_km") / (F.col("minutes") / 60)))
