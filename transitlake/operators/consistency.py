"""Whether tables that belong together agree: silver with the bronze it comes
from, and the feed with the schedule's routes, trips and shapes."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTED_ROWS = 1 << 20          # of both tables in one task, which holds the distinct ones: up to about 850 bytes each


def row_differences(due: DataFrame, found: DataFrame, by: list[str], rows: int = 0) -> DataFrame:
    """Compare two tables of the same columns as multisets (null equals null),
    per group of `by`: rows due and found, due rows that are missing and found
    rows that are surplus. Equal rows meet in one task before they are counted:
    hardly any are equal within one input file, and counting there would hold
    the whole file in memory. `rows` says about how many both tables have
    together; large ones are dealt to more tasks than Spark would use, so that
    no task holds more as they grow."""
    sides = (due.withColumns({"_due": F.lit(1), "_found": F.lit(0)})
             .unionByName(found.withColumns({"_due": F.lit(0), "_found": F.lit(1)})))
    # 0.0 and -0.0 are equal but may be dealt apart, so numbers with fractions don't say where a row goes
    exact = [f.name for f in due.schema if f.dataType not in (T.DoubleType(), T.FloatType())]
    tasks = math.ceil(rows / COUNTED_ROWS)
    more = [tasks] if tasks > int(due.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    copies = sides.repartition(*more, *exact).groupBy(*due.columns).agg(F.sum("_due").alias("_due"), F.sum("_found").alias("_found"))
    return copies.groupBy(*by).agg(
        F.sum("_due").alias("expected"), F.sum("_found").alias("found"),
        F.sum(F.greatest(F.col("_due") - F.col("_found"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("_found") - F.col("_due"), F.lit(0))).alias("surplus"))


def schedule_gaps(feed_lines: DataFrame, routes: DataFrame, trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Broken links that leave a vehicle's map without its route, one row per
    problem and id with the number of rows concerned. Ids compare as exact text."""
    def rows_per(df: DataFrame, column: str) -> DataFrame:
        return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("rows"))

    line, route, shape = rows_per(feed_lines, "line_code"), rows_per(routes, "route_id"), rows_per(shapes, "shape_id")
    trip_route, trip_shape = rows_per(trips, "route_id"), rows_per(trips, "shape_id")
    problems = {
        "line_without_route": line.join(route, "id", "left_anti"),
        "route_without_trips": route.join(trip_route, "id", "left_anti"),
        "trips_without_route": trip_route.join(route, "id", "left_anti"),
        "trips_without_shape": rows_per(trips.where(F.col("shape_id").isNull()), "route_id"),
        "shape_without_points": trip_shape.join(shape, "id", "left_anti"),
        "unused_shape": shape.join(trip_shape, "id", "left_anti"),
    }
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("problem"), "id", "rows") for name, df in problems.items()])
