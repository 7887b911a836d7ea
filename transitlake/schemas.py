"""Declared schemas of the raw inputs and of the silver tables.

Reading with an explicit schema avoids an inference pass over the raw data and
pins the types the rest of the engine relies on.
"""

from pyspark.sql import types as T

VEHICLE = T.StructType([
    T.StructField("p", T.LongType()),     # vehicle id
    T.StructField("ta", T.StringType()),  # capture time, ISO-8601 UTC text
    T.StructField("py", T.DoubleType()),  # latitude
    T.StructField("px", T.DoubleType()),  # longitude
])

_LINE_FIELDS = [
    T.StructField("c", T.StringType()),     # line code, e.g. 1012-10
    T.StructField("cl", T.LongType()),      # line id, one per direction
    T.StructField("sl", T.LongType()),      # direction 1 or 2
    T.StructField("lt0", T.StringType()),   # origin sign
    T.StructField("lt1", T.StringType()),   # destination sign
    T.StructField("qv", T.LongType()),      # vehicles reported
]

LINE = T.StructType(_LINE_FIELDS + [T.StructField("vs", T.ArrayType(VEHICLE))])
LINE_WITHOUT_VEHICLES = T.StructType(list(_LINE_FIELDS))


def snapshot_schema(with_vehicles: bool = True) -> T.StructType:
    """Schema of one poll. Without vehicles the parser skips the `vs` arrays,
    which is most of the text, for jobs that only need line entries."""
    line = LINE if with_vehicles else LINE_WITHOUT_VEHICLES
    return T.StructType([
        T.StructField("hr", T.StringType()),
        T.StructField("data_extracao", T.StringType()),
        T.StructField("l", T.ArrayType(line)),
    ])


def stamp_schema() -> T.StructType:
    """Schema of a poll's header only, for jobs that need just its stamp and
    feed time; the parser skips the line arrays entirely."""
    return T.StructType([
        T.StructField("hr", T.StringType()),
        T.StructField("data_extracao", T.StringType()),
    ])


# Landed bronze as a table: the landing folder and the raw JSON line.
BRONZE = T.StructType([
    T.StructField("extract_date", T.StringType()),
    T.StructField("doc", T.StringType()),
])

# Raw feed responses as received.
PAYLOADS = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

LINE_ACTIVITY_COLUMNS = [
    "service_date", "polled_at", "api_time", "line_code", "line_id",
    "origin_sign", "destination_sign", "vehicle_count",
    "area_code", "consortium", "company",
]

VEHICLE_POSITION_COLUMNS = [
    "service_date", "polled_at", "api_time", "line_code", "line_id",
    "direction", "vehicle_id", "captured_at", "latitude", "longitude",
    "area_code", "consortium", "company",
]

LINE_ACTIVITY = T.StructType([
    T.StructField("service_date", T.DateType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("api_time", T.StringType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("origin_sign", T.StringType()),
    T.StructField("destination_sign", T.StringType()),
    T.StructField("vehicle_count", T.LongType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("consortium", T.StringType()),
    T.StructField("company", T.StringType()),
])

VEHICLE_POSITIONS = T.StructType([
    T.StructField("service_date", T.DateType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("api_time", T.StringType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("direction", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("captured_at", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("consortium", T.StringType()),
    T.StructField("company", T.StringType()),
])

# Registry columns under their wire names, as the scraper writes them.
REGISTRY_WIRE_COLUMNS = ["LINHA", "CODIGO_AREA", "CONSOCIO", "EMPRESA"]
