"""GTFS schedule files: routes, trips and shapes.

Identifiers and colours stay text (inference would strip leading zeros from
shape ids and colours like 006341). Shape coordinates and sequence numbers are
typed strictly: text that is not a plain number becomes null, and no row is
dropped for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import decimal_text_to_double, integer_text_to_long


def _read_text_table(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_routes(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """routes.txt: every column as text."""
    return _read_text_table(spark, path, fmt)


def read_trips(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """trips.txt: every column as text."""
    return _read_text_table(spark, path, fmt)


def read_shapes_raw(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """shapes.txt exactly as stored, every column as text."""
    return _read_text_table(spark, path, fmt)


def type_shapes(raw: DataFrame) -> DataFrame:
    """Typed shape vertices: id as text, coordinates and travelled distance as
    doubles, sequence as bigint. Unreadable values become null."""
    dist = (decimal_text_to_double("shape_dist_traveled") if "shape_dist_traveled" in raw.columns
            else F.lit(None).cast("double"))
    return raw.select(
        F.col("shape_id").cast("string").alias("shape_id"),
        decimal_text_to_double("shape_pt_lat").alias("shape_pt_lat"),
        decimal_text_to_double("shape_pt_lon").alias("shape_pt_lon"),
        integer_text_to_long("shape_pt_sequence").alias("shape_pt_sequence"),
        dist.alias("shape_dist_traveled"),
    )


def read_shapes(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Typed shape vertices (see `type_shapes`)."""
    return type_shapes(read_shapes_raw(spark, path, fmt))
