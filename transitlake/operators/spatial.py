"""Spatial operators: density grid, bunched buses, off-route positions and
overnight depots.

Proximity searches use a latitude/longitude grid whose cells are at least the
search radius across, so a point is compared only with points in its own and
the eight neighbouring cells of the same group. Nothing pairs every row of a
group with every other row, so a hot line or a crowded terminus costs in
proportion to the nearby points, not to the square of the group.
Longitudes are not wrapped at ±180°.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import EARTH_RADIUS_KM, haversine_km, shift_of_day
from transitlake.operators.graph import connected_components

# Slightly under the length of a degree of latitude (111.19 km), so bands err large.
KM_PER_DEGREE = 111.0


def position_heatmap(positions: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Positions and distinct vehicles per grid cell, date and shift."""
    located = positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (located.select(
        "service_date", shift_of_day("api_time").alias("shift"),
        F.floor(F.col("latitude") * cells_per_degree).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("bigint").alias("cell_lon"),
        "vehicle_id")
        .groupBy("service_date", "shift", "cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("positions"), F.countDistinct("vehicle_id").alias("vehicles")))


def _band_height(radius_km: float) -> float:
    return radius_km / KM_PER_DEGREE


def _lon_width(band: Column, h: float, radius_km: float) -> Column:
    """Longitude width (degrees) of cells in latitude band `band`, wide enough
    that two points within `radius_km` lying in bands band-1..band+1 fall in
    the same or adjacent cells: by the haversine formula their longitudes
    differ by at most 2·asin(sin(r/2R) / cos φ), φ the largest latitude of
    those bands. Where that bound is undefined (near the poles, or radii of
    thousands of km) a band is one cell."""
    lat_far = F.greatest(F.abs((band - 1) * h), F.abs((band + 2) * h))
    cos_far = F.cos(F.radians(F.least(lat_far, F.lit(90.0))))
    ratio = F.lit(math.sin(radius_km / (2 * EARTH_RADIUS_KM))) / cos_far
    return (F.when((cos_far < 0.01) | (ratio >= 0.999), F.lit(720.0))
            .otherwise(F.degrees(2 * F.asin(ratio)) * 1.01))


# The cell of a point without coordinates. Cells that are never null spare a join its null filters, which
# would otherwise move below the shuffle that both of its sides can share.
_NOWHERE = -(1 << 62)


def grid_home(df: DataFrame, radius_km: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add the point's own cell (`_band`, `_cell`)."""
    h = _band_height(radius_km)
    band = F.floor(F.col(lat) / h).cast("bigint")
    return (df.withColumn("_band", F.coalesce(band, F.lit(_NOWHERE)))
            .withColumn("_cell", F.coalesce(F.floor(F.col(lon) / _lon_width(F.col("_band"), h, radius_km)).cast("bigint"), F.lit(_NOWHERE))))


def grid_neighbours(df: DataFrame, radius_km: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One copy of each point per neighbouring cell (`_band`, `_cell`), nine in all."""
    h = _band_height(radius_km)
    own = F.floor(F.col(lat) / h).cast("bigint")
    out = df.withColumn("_band", F.explode(F.array(own - 1, own, own + 1)))
    k = F.floor(F.col(lon) / _lon_width(F.col("_band"), h, radius_km)).cast("bigint")
    return out.withColumn("_cell", F.explode(F.array(k - 1, k, k + 1)))


def grid_forward(df: DataFrame, radius_km: float, cell_km: float | None = None) -> DataFrame:
    """One copy of each point for its own cell, and for each later cell that its radius reaches (later in its band, or in
    the next band); `_own` tells the first. Of two near points in different cells, just one has a copy in the other's
    cell. Cells are made for `cell_km`, by default the radius; the larger they are, the fewer points are so near an edge
    that they need copies."""
    cell_km = cell_km or radius_km
    h = _band_height(cell_km)
    reached = F.floor((F.col("latitude") + _band_height(radius_km)) / h).cast("bigint")
    out = (grid_home(df, cell_km).withColumnsRenamed({"_band": "_home_band", "_cell": "_home_cell"})
           .withColumn("_band", F.explode(F.sequence("_home_band", reached))))
    at_home = F.col("_band") == F.col("_home_band")
    reach, width = _lon_width(F.col("_band"), h, radius_km), _lon_width(F.col("_band"), h, cell_km)
    first = F.when(at_home, F.col("_home_cell")).otherwise(F.floor((F.col("longitude") - reach) / width).cast("bigint"))
    last = F.floor((F.col("longitude") + reach) / width).cast("bigint")
    return (out.withColumn("_cell", F.explode(F.sequence(first, last)))
            .withColumn("_own", at_home & (F.col("_cell") == F.col("_home_cell"))).drop("_home_band", "_home_cell"))


CELL_RADII = 4                  # side of a cell of bunched buses, in search radii


def bus_bunching(positions: DataFrame, max_km: float = 0.2) -> DataFrame:
    """Pairs of vehicles of one line and direction closer than `max_km` in one
    poll, with the smallest distance between their reports there.

    Both sides of the join are the same rows, which Spark shuffles only once;
    so the join's conditions must concern both sides, or one would be filtered
    before the shuffle."""
    keys = ["polled_at", "line_code", "direction"]
    cell = [*keys, "_band", "_cell"]
    pts = (positions.select(*keys, "vehicle_id", "latitude", "longitude")
           .where(F.col("vehicle_id").isNotNull() & F.col("polled_at").isNotNull()
                  & F.col("line_code").isNotNull() & F.col("direction").isNotNull()
                  & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .distinct())
    near = grid_forward(pts, max_km, CELL_RADII * max_km)

    def side(name: str) -> DataFrame:
        return near.select(*cell, F.col("vehicle_id").alias(f"vehicle_{name}"), F.col("latitude").alias(f"lat_{name}"),
                           F.col("longitude").alias(f"lon_{name}"), F.col("_own").alias(f"own_{name}"))

    pairs = (side("a").join(side("b"), cell)
             .where((F.col("vehicle_a") < F.col("vehicle_b")) & (F.col("own_a") | F.col("own_b")))
             .select(*keys, "vehicle_a", "vehicle_b", haversine_km("lat_a", "lon_a", "lat_b", "lon_b").alias("d"))
             .where(F.col("d") < F.lit(max_km)))
    return pairs.groupBy(*keys, "vehicle_a", "vehicle_b").agg(F.min("d").alias("distance_km"))


def nearest_vertex_km(points: DataFrame, vertices: DataFrame, radius_km: float,
                      key: str = "route_id", checkpoint: bool = True,
                      max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Exact distance from each distinct point (key, latitude, longitude) to the
    nearest vertex of the same key, for points farther than `radius_km` from
    every vertex; nearer points are dropped.

    Points with a vertex within the radius go first, before anything is kept
    for each point. Level L then searches cells of size radius·4^L for the few
    others. One whose best candidate at level L lies within radius·4^L has
    found its true nearest vertex (every vertex that close is in the searched
    cells); the rest move to the next, coarser level. The coarsest level spans the globe, so every point
    ends."""
    verts = vertices.select(key, F.col("latitude").alias("v_lat"), F.col("longitude").alias("v_lon")).distinct()
    if checkpoint:
        verts = verts.checkpoint()
    # schedule geometry is small next to the positions: broadcast it when its
    # size is proven, so the points never cross the network
    count = verts.limit(max_broadcast_rows + 1).count()
    small = count <= max_broadcast_rows
    around = (grid_neighbours(verts, radius_km, "v_lat", "v_lon")
              .select(F.col(key).alias("v_key"), F.col("_band").alias("v_band"), F.col("_cell").alias("v_cell"), "v_lat", "v_lon"))
    near = ((F.col(key) == F.col("v_key")) & (F.col("_band") == F.col("v_band")) & (F.col("_cell") == F.col("v_cell"))
            & (haversine_km("latitude", "longitude", "v_lat", "v_lon") <= F.lit(radius_km)))
    pts = (grid_home(points.select(key, "latitude", "longitude"), radius_km)
           .join(F.broadcast(around) if 9 * count <= max_broadcast_rows else around, near, "left_anti")
           .select(key, "latitude", "longitude").distinct())
    if checkpoint:
        pts = pts.checkpoint()
    found = []
    size = 4 * radius_km
    while True:
        probe = grid_neighbours(pts, size)
        home = grid_home(verts.select(key, F.col("v_lat").alias("latitude"), F.col("v_lon").alias("longitude")),
                         size).select(key, "_band", "_cell", F.col("latitude").alias("v_lat"),
                                      F.col("longitude").alias("v_lon"))
        best = (probe.join(F.broadcast(home) if small else home, [key, "_band", "_cell"])
                .groupBy(key, "latitude", "longitude")
                .agg(F.min(haversine_km("latitude", "longitude", "v_lat", "v_lon")).alias("nearest_km")))
        if checkpoint:
            best = best.checkpoint()
        resolved = best.where(F.col("nearest_km") <= F.lit(size))
        found.append(resolved.where(F.col("nearest_km") > F.lit(radius_km)))
        if size >= 2 * math.pi * EARTH_RADIUS_KM:
            break
        pts = pts.join(resolved, [key, "latitude", "longitude"], "left_anti")
        if checkpoint:
            pts = pts.checkpoint()
        if pts.limit(1).count() == 0:
            break
        size *= 4
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def off_route_positions(positions: DataFrame, geometry: DataFrame, max_km: float = 0.3,
                        checkpoint: bool = True) -> DataFrame:
    """Positions farther than `max_km` from every vertex of their line's route
    shapes, with the distance to the nearest vertex. Lines without shapes are
    not judged; repeated positions give repeated rows."""
    verts = (geometry.where(F.col("shape_pt_lat").isNotNull() & F.col("shape_pt_lon").isNotNull())
             .select(F.col("route_id").alias("line_code"), F.col("shape_pt_lat").alias("latitude"),
                     F.col("shape_pt_lon").alias("longitude")))
    cand = (positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .join(verts.select("line_code").distinct(), "line_code", "left_semi"))
    far = nearest_vertex_km(cand, verts, max_km, key="line_code", checkpoint=checkpoint)
    return (cand.join(far, ["line_code", "latitude", "longitude"])
            .select("service_date", "polled_at", "vehicle_id", "line_code", "latitude", "longitude",
                    "nearest_km"))


def rest_points(positions: DataFrame, min_gap_hours: float = 3.0) -> DataFrame:
    """Last located position of each vehicle before a reporting gap of at least
    `min_gap_hours` (a night break), and its last position overall."""
    located = positions.where(F.col("vehicle_id").isNotNull() & F.col("polled_at").isNotNull()
                              & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                              & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    per_poll = located.groupBy("vehicle_id", "polled_at").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct("captured_at", "latitude", "longitude")).alias("p"))
    w = Window.partitionBy("vehicle_id").orderBy("polled_at")
    nxt = F.lead("polled_at").over(w)
    gap = F.timestamp_diff("SECOND", F.col("polled_at"), nxt)
    return (per_poll.withColumn("_gap", gap)
            .where(F.col("_gap").isNull() | (F.col("_gap") >= F.lit(int(min_gap_hours * 3600))))
            .select("vehicle_id", F.col("polled_at").alias("rest_from"),
                    F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude")))


def depot_clusters(positions: DataFrame, cell_km: float = 0.5, min_rests: int = 2,
                   min_gap_hours: float = 3.0, checkpoint: bool = True) -> DataFrame:
    """Garages located from where vehicles rest overnight: rest points are
    binned into cells of `cell_km`; cells holding at least `min_rests` rests
    are dense, and touching dense cells form one depot."""
    rests = grid_home(rest_points(positions, min_gap_hours), cell_km)
    cells = (rests.groupBy("_band", "_cell")
             .agg(F.count(F.lit(1)).alias("rests"))
             .where(F.col("rests") >= min_rests))
    cell_id = F.format_string("%d:%d", F.col("_band"), F.col("_cell"))
    nodes = cells.select(cell_id.alias("id"), cell_id.alias("label"))
    # a dense cell links to each dense neighbour among the eight around it
    nb = (cells.select("_band", "_cell")
          .withColumn("_nb", F.explode(F.array(*[F.array(F.lit(db), F.lit(dc))
                                                  for db in (-1, 0, 1) for dc in (-1, 0, 1)
                                                  if (db, dc) != (0, 0)])))
          .select(cell_id.alias("src"), (F.col("_band") + F.col("_nb")[0]).alias("_b2"),
                  (F.col("_cell") + F.col("_nb")[1]).alias("_c2")))
    edges = (nb.join(cells.select(F.col("_band").alias("_b2"), F.col("_cell").alias("_c2")), ["_b2", "_c2"])
             .select("src", F.format_string("%d:%d", "_b2", "_c2").alias("dst")))
    comp = connected_components(nodes, edges, checkpoint=checkpoint)
    tagged = rests.withColumn("id", cell_id).join(comp, "id")
    return (tagged.groupBy(F.col("component").alias("depot"))
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("rests"), F.countDistinct("vehicle_id").alias("vehicles"),
                 F.countDistinct("id").alias("cells")))
