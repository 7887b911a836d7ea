"""Bronze to silver: parse snapshots, flatten line and vehicle entries, stamp
the poll date and time, and join the line registry.

A document is a poll when it parses as a JSON object; anything else (truncated
text, arrays, `null`, empty text) is set aside. Unknown fields are ignored.
`explode` drops null or empty arrays, so a line with no listed vehicles has an
activity row and no position rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import is_json, parse_stamp, parsed_json
from transitlake.schemas import (
    LINE_ACTIVITY_COLUMNS,
    VEHICLE_POSITION_COLUMNS,
    snapshot_schema,
    stamp_schema,
)


def parse_snapshots(bronze: DataFrame, with_vehicles: bool = True, doc_col: str = "doc",
                    header_only: bool = False) -> DataFrame:
    """Parse each document with the declared schema.

    Adds `hr`, `data_extracao`, `l` and `is_poll` to the bronze columns
    (`l` is null with `header_only`, which parses just the poll's header).
    A text is a poll if it is one JSON object and nothing else. Fields of
    another type than declared are null, and unknown ones are ignored.
    """
    schema = stamp_schema() if header_only else snapshot_schema(with_vehicles)
    parsed, snap = F.col("_parsed"), F.col("_parsed")["value"]
    # The parse sits inside a one-element generator: filters on parsed fields
    # then stay above it, instead of being pushed into the scan with the parse
    # inlined once per predicate, so each document is parsed exactly once.
    # Filters on bronze columns (the landing folder) still reach the scan.
    return (bronze.select("*", F.explode(F.array(parsed_json(doc_col, schema))).alias("_parsed"))
            .select(*[F.col(c) for c in bronze.columns],
                    snap.getField("hr").alias("hr"),
                    snap.getField("data_extracao").alias("data_extracao"),
                    (F.lit(None).cast(snapshot_schema(False)["l"].dataType) if header_only
                     else snap.getField("l")).alias("l"),
                    (is_json(doc_col, parsed) & snap.isNotNull()).alias("is_poll")))


def polls(bronze: DataFrame, with_vehicles: bool = True, header_only: bool = False) -> DataFrame:
    """Parsed documents that are polls."""
    return parse_snapshots(bronze, with_vehicles, header_only=header_only).where(F.col("is_poll"))


def with_poll_time(df: DataFrame) -> DataFrame:
    """Add `polled_at` (the stamp as TIMESTAMP_NTZ) and `service_date` (its date);
    both null when the stamp is unreadable."""
    polled_at = parse_stamp("data_extracao")
    return df.withColumn("polled_at", polled_at).withColumn("service_date", F.to_date("polled_at"))


def flatten_lines(poll_rows: DataFrame) -> DataFrame:
    """One row per element of `l`: feed time, stamp text, line code and id,
    both signs and the reported vehicle count."""
    ln = F.col("ln")
    return (poll_rows.select("hr", "data_extracao", F.explode("l").alias("ln"))
            .select(F.col("hr").alias("api_time"), "data_extracao",
                    ln.getField("c").alias("line_code"), ln.getField("cl").alias("line_id"),
                    ln.getField("lt0").alias("origin_sign"), ln.getField("lt1").alias("destination_sign"),
                    ln.getField("qv").alias("vehicle_count")))


def flatten_vehicles(poll_rows: DataFrame) -> DataFrame:
    """One row per element of `l[].vs`: stamp text, feed time, line code,
    direction, line id, vehicle id, capture time and coordinates."""
    ln, v = F.col("ln"), F.col("v")
    lines = poll_rows.select("hr", "data_extracao", F.explode("l").alias("ln"))
    return (lines.select("hr", "data_extracao", "ln", F.explode(ln.getField("vs")).alias("v"))
            .select("data_extracao", F.col("hr").alias("api_time"),
                    ln.getField("c").alias("line_code"), ln.getField("sl").alias("direction"),
                    ln.getField("cl").alias("line_id"), v.getField("p").alias("vehicle_id"),
                    v.getField("ta").alias("captured_at"), v.getField("py").alias("latitude"),
                    v.getField("px").alias("longitude")))


def registry_attributes(registry: DataFrame) -> DataFrame:
    """Registry rows as join key plus engine-named attributes."""
    return registry.select(
        F.col("LINHA"), F.col("CODIGO_AREA").alias("area_code"),
        F.col("CONSOCIO").alias("consortium"), F.col("EMPRESA").alias("company"))


def join_registry(facts: DataFrame, registry: DataFrame, how: str = "inner") -> DataFrame:
    """Attach area, consortium and company by exact line code. Inner by default:
    unregistered lines drop, and a line registered twice yields two rows."""
    reg = registry_attributes(registry)
    key: Column = facts["line_code"] == reg["LINHA"]
    return facts.join(reg, key, how).drop("LINHA")


def line_activity(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """The line-activity silver table: one row per line entry of each poll and
    matching registry row."""
    rows = with_poll_time(flatten_lines(polls(bronze, with_vehicles=False)))
    return join_registry(rows, registry).select(*LINE_ACTIVITY_COLUMNS)


def vehicle_positions(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """The vehicle-position silver table: one row per listed vehicle of each
    line entry and matching registry row."""
    rows = with_poll_time(flatten_vehicles(polls(bronze)))
    return join_registry(rows, registry).select(*VEHICLE_POSITION_COLUMNS)


def sort_positions(positions: DataFrame) -> DataFrame:
    """Newest poll first, then by line code; for presentation only, as the last step."""
    return positions.orderBy(F.col("polled_at").desc_nulls_last(), F.col("line_code").asc_nulls_first())


def drop_helper_columns(df: DataFrame, names=("_c0", "_c1", "LINHA")) -> DataFrame:
    """Drop CSV index columns and a duplicated join key; absent names are ignored."""
    return df.drop(*names)


def union_all(dfs) -> DataFrame:
    """Concatenate datasets, matching columns by name and keeping duplicates.
    An empty list is an error."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


SILVER_TABLE_COLUMN = "table"


def silver_rows(poll_rows: DataFrame) -> DataFrame:
    """Both silver tables' rows from one pass: per line entry one row tagged
    `line_activity`, plus one row tagged `vehicle_positions` per listed
    vehicle. Columns are the union of both tables' (others null)."""
    ln = F.col("ln")

    def record(table, direction, vehicle_id, captured_at, lat, lon, with_signs):
        null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
        return F.struct(
            F.lit(table).alias(SILVER_TABLE_COLUMN),
            ln.getField("c").alias("line_code"), ln.getField("cl").alias("line_id"),
            (ln.getField("lt0") if with_signs else null_s).alias("origin_sign"),
            (ln.getField("lt1") if with_signs else null_s).alias("destination_sign"),
            (ln.getField("qv") if with_signs else null_l).alias("vehicle_count"),
            direction.alias("direction"), vehicle_id.alias("vehicle_id"), captured_at.alias("captured_at"),
            lat.alias("latitude"), lon.alias("longitude"))

    null_d = F.lit(None).cast("double")
    entry = record("line_activity", F.lit(None).cast("bigint"), F.lit(None).cast("bigint"),
                   F.lit(None).cast("string"), null_d, null_d, True)
    vehicles = F.transform(ln.getField("vs"), lambda v: record(
        "vehicle_positions", ln.getField("sl"), v.getField("p"), v.getField("ta"), v.getField("py"),
        v.getField("px"), False))
    records = F.concat(F.array(entry), F.coalesce(vehicles, F.slice(F.array(entry), 1, 0)))
    return (poll_rows.select("hr", "data_extracao", F.explode("l").alias("ln"))
            .select(F.col("hr").alias("api_time"), "data_extracao", F.explode(records).alias("r"))
            .select("api_time", "data_extracao", "r.*"))


def both_silver_tables(bronze: DataFrame, registry: DataFrame, observation=None) -> DataFrame:
    """Rows of both silver tables, tagged by table, from a single parse. With
    an `Observation`, the number of documents that are not polls is counted
    in the same pass, as `unparseable`."""
    parsed = parse_snapshots(bronze)
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.when(~F.col("is_poll"), F.lit(1))).alias("unparseable"))
    rows = with_poll_time(silver_rows(parsed.where(F.col("is_poll"))))
    cols = [SILVER_TABLE_COLUMN] + [c for c in VEHICLE_POSITION_COLUMNS if c not in ("area_code", "consortium",
                                                                                     "company")]
    cols += ["origin_sign", "destination_sign", "vehicle_count", "area_code", "consortium", "company"]
    return join_registry(rows, registry).select(*cols)
