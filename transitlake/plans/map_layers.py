"""Map-ready layers for vehicle tracks: a centre point, one marker per located
position, the coloured segments of the track's route shapes, and the distance
travelled, as rows `(track key, layer, seq, label, color, geometry)` with
GeoJSON geometry in [longitude, latitude] order.

Segments are numbered once per route and then attached to each track of that
route, so the per-route work does not repeat per track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import shift_of_day
from transitlake.operators import gtfs, tracks

LAYER_COLUMNS = ["vehicle_id", "service_date", "shift", "layer", "seq", "label", "color", "geometry"]


def _point(lon: Column, lat: Column) -> Column:
    return F.to_json(F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")))


def _line(lon1, lat1, lon2, lat2) -> Column:
    return F.to_json(F.struct(F.lit("LineString").alias("type"),
                              F.array(F.array(lon1, lat1), F.array(lon2, lat2)).alias("coordinates")))


def marker_label(vehicle_id: Column, api_time: Column) -> Column:
    """Marker text of one position."""
    return F.format_string("Prefixo ônibus %s - Hora : %s", vehicle_id.cast("string"), api_time)


def vehicle_map_layers(positions: DataFrame, routes: DataFrame, trips: DataFrame, shapes: DataFrame,
                       date, shift: str, vehicle_id: int | None = None) -> DataFrame:
    """Layers for every track of one date and shift (optionally one vehicle)."""
    sel = positions.where((F.col("service_date") == F.lit(str(date)).cast("date"))
                          & (shift_of_day("api_time") == F.lit(shift)))
    if vehicle_id is not None:
        sel = sel.where(F.col("vehicle_id") == F.lit(int(vehicle_id)).cast("bigint"))
    # all layers but the segments come from these rows of one shift; kept, they are worked out once
    steps = tracks.with_steps(tracks.track_points_of(sel)).select(
        *tracks.TRACK_KEY, *tracks.TRACK_ORDER, "line_code", "api_time", "seq", "step_km").checkpoint()
    key = tracks.TRACK_KEY
    located = steps.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    null_s = F.lit(None).cast("string")

    markers = located.select(*key, F.lit("marker").alias("layer"), "seq",
                             marker_label(F.col("vehicle_id"), F.col("api_time")).alias("label"),
                             null_s.alias("color"), _point(F.col("longitude"), F.col("latitude")).alias("geometry"))

    first = F.min_by(F.struct("latitude", "longitude"), F.col("seq"))
    centers = (located.groupBy(*key).agg(first.alias("c"))
               .select(*key, F.lit("center").alias("layer"), F.lit(0).cast("bigint").alias("seq"),
                       null_s.alias("label"), null_s.alias("color"),
                       _point(F.col("c.longitude"), F.col("c.latitude")).alias("geometry")))

    distances = (steps.groupBy(*key).agg(F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("d"))
                 .select(*key, F.lit("distance").alias("layer"), F.lit(0).cast("bigint").alias("seq"),
                         F.format_string("%.2f", F.round(F.col("d"), 2)).alias("label"), null_s.alias("color"),
                         null_s.alias("geometry")))

    line_of_track = (steps.groupBy(*key)
                     .agg(F.min_by("line_code", F.struct(*[F.col(c) for c in tracks.TRACK_ORDER])).alias("line_code")))
    segs = gtfs.shape_segments(trips, shapes)
    w = Window.partitionBy("route_id").orderBy("shape_id", "seg")
    numbered = segs.withColumn("seq", F.row_number().over(w).cast("bigint"))
    coloured = numbered.join(routes.select("route_id", "route_color"), "route_id")
    segments = (line_of_track.join(coloured, line_of_track["line_code"] == coloured["route_id"])
                .select(*key, F.lit("segment").alias("layer"), "seq", null_s.alias("label"),
                        F.concat(F.lit("#"), F.col("route_color")).alias("color"),
                        _line(F.col("from_lon"), F.col("from_lat"), F.col("to_lon"), F.col("to_lat")).alias("geometry")))

    return (centers.unionByName(markers).unionByName(segments).unionByName(distances)
            .select(*LAYER_COLUMNS))
