"""GTFS schedule operators: route lookup, route geometry, shape segments,
shape length and shape quality.

Ids compare as exact text (leading zeros matter). Shape vertices are ordered by
their numeric sequence, never by file order, and a shape is never chained to
another. Window partitions are single shapes, whose size does not grow with
the fleet or the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import haversine_km
from transitlake.sources.gtfs import type_shapes

VERTEX_ORDER = ["shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"]


def route_lookup(routes: DataFrame, line_code: str) -> DataFrame:
    """The route whose id equals the line code: id, long name and colour."""
    return (routes.where(F.col("route_id") == F.lit(line_code))
            .select("route_id", "route_long_name", "route_color"))


def route_shape_pairs(trips: DataFrame) -> DataFrame:
    """Distinct (route_id, shape_id) used by trips."""
    return trips.where(F.col("shape_id").isNotNull()).select("route_id", "shape_id").distinct()


def route_shape_ids(trips: DataFrame, route_id: str) -> DataFrame:
    """The shape id of each trip of one route; duplicates stay."""
    return trips.where(F.col("route_id") == F.lit(route_id)).select("shape_id")


def shape_points(trips: DataFrame, shapes: DataFrame, route_id: str) -> DataFrame:
    """Vertices of every shape the trips of one route use (a semi-join, so a
    shape shared by many trips contributes its vertices once)."""
    ids = trips.where(F.col("route_id") == F.lit(route_id)).select("shape_id")
    return shapes.join(ids, "shape_id", "left_semi")


def route_geometry(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every vertex of every shape a route's trips use, once per (route, shape)
    however many trips share the shape."""
    pairs = route_shape_pairs(trips)
    return (pairs.join(shapes, "shape_id")
            .select("route_id", "shape_id", *VERTEX_ORDER))


def shape_vertices(shapes: DataFrame) -> DataFrame:
    """Distinct valid vertices of each shape."""
    return (shapes.select("shape_id", *VERTEX_ORDER)
            .where(F.col("shape_pt_sequence").isNotNull() & F.col("shape_pt_lat").isNotNull()
                   & F.col("shape_pt_lon").isNotNull())
            .distinct())


def _vertex_window() -> Window:
    return Window.partitionBy("shape_id").orderBy(*[F.col(c).asc() for c in VERTEX_ORDER])


def segments_per_shape(shapes: DataFrame) -> DataFrame:
    """Consecutive vertex pairs of each shape: n vertices give n - 1 segments."""
    w = _vertex_window()
    v = shape_vertices(shapes)
    nxt = v.select(
        "shape_id",
        F.row_number().over(w).cast("bigint").alias("seg"),
        F.col("shape_pt_sequence").alias("from_sequence"),
        F.lead("shape_pt_sequence").over(w).alias("to_sequence"),
        F.col("shape_pt_lat").alias("from_lat"), F.col("shape_pt_lon").alias("from_lon"),
        F.lead("shape_pt_lat").over(w).alias("to_lat"), F.lead("shape_pt_lon").over(w).alias("to_lon"))
    return nxt.where(F.col("to_sequence").isNotNull())


def shape_segments(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Segments of each route's shapes. Segments are computed once per shape
    and then attached to every route using it."""
    segs = segments_per_shape(shapes.join(route_shape_pairs(trips).select("shape_id").distinct(),
                                          "shape_id", "left_semi"))
    return (route_shape_pairs(trips).join(segs, "shape_id")
            .select("route_id", "shape_id", "seg", "from_sequence", "to_sequence",
                    "from_lat", "from_lon", "to_lat", "to_lon"))


def route_length(shapes: DataFrame) -> DataFrame:
    """Length of every shape along its vertices in sequence order; a shape
    without valid vertices has 0 vertices and a null length."""
    w = _vertex_window()
    v = shape_vertices(shapes)
    steps = v.withColumn("_step", haversine_km(F.lag("shape_pt_lat").over(w), F.lag("shape_pt_lon").over(w),
                                               "shape_pt_lat", "shape_pt_lon"))
    lengths = steps.groupBy("shape_id").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("length_km"))
    all_ids = shapes.select("shape_id").distinct()
    return (all_ids.join(lengths, "shape_id", "left")
            .select("shape_id", F.coalesce("vertices", F.lit(0).cast("bigint")).alias("vertices"),
                    "length_km"))


def shape_quality(raw_shapes: DataFrame, typed_shapes: DataFrame) -> DataFrame:
    """Per shape: rows, repeated rows, rows with unreadable coordinates or
    sequence, sequence values shared by different rows, sequence range.
    `typed_shapes` is `raw_shapes` after typing, row for row."""
    text_cols = ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"]
    typed = typed_shapes.select(
        "shape_id",
        (F.col("shape_pt_lat").isNull() | F.col("shape_pt_lon").isNull()).alias("_bad_coord"),
        F.col("shape_pt_sequence").isNull().alias("_bad_seq"),
        "shape_pt_sequence")
    per_shape = typed.groupBy("shape_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_bad_coord"), F.lit(1))).alias("bad_coordinate_rows"),
        F.count(F.when(F.col("_bad_seq"), F.lit(1))).alias("bad_sequence_rows"),
        F.min("shape_pt_sequence").alias("min_sequence"),
        F.max("shape_pt_sequence").alias("max_sequence"))
    distinct_rows = raw_shapes.select(*[F.col(c).cast("string").alias(c) for c in text_cols]).distinct()
    distinct_counts = distinct_rows.groupBy("shape_id").agg(F.count(F.lit(1)).alias("_distinct"))
    shared = (type_shapes(distinct_rows).where(F.col("shape_pt_sequence").isNotNull())
              .groupBy("shape_id", "shape_pt_sequence").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).groupBy("shape_id").agg(F.count(F.lit(1)).alias("shared_sequences")))
    return (per_shape.join(distinct_counts, "shape_id", "left").join(shared, "shape_id", "left")
            .select("shape_id", "rows",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "bad_coordinate_rows", "bad_sequence_rows",
                    F.coalesce("shared_sequences", F.lit(0).cast("bigint")).alias("shared_sequences"),
                    "min_sequence", "max_sequence"))


def pending_routes(routes: DataFrame, registry: DataFrame) -> DataFrame:
    """Routes with no registry row whose LINHA equals the route id exactly,
    ascending."""
    reg = registry.select("LINHA").where(F.col("LINHA").isNotNull()).distinct()
    return (routes.join(reg, routes["route_id"] == reg["LINHA"], "left_anti")
            .select("route_id").orderBy("route_id"))


def track_route(track_lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Each track's line resolved to its route name and colour; null route
    columns when the line has no route."""
    r = routes.select("route_id", "route_long_name", "route_color")
    return (track_lines.join(r, track_lines["line_code"] == r["route_id"], "left")
            .select("vehicle_id", "service_date", "shift", "line_code", "route_id",
                    "route_long_name", "route_color"))
