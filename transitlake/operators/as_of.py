"""Positions with the registry attributes that their line had at the time.

Each stored registry page is a version of its line's attributes, valid until
the next one. Pages that say the same as the one before are dropped first, so a
line has as many versions as it changed operator, however often it is fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators import silver
from transitlake.operators.registry import page_attributes
from transitlake.schemas import VEHICLE_POSITION_COLUMNS

ATTRIBUTES = ["area_code", "consortium", "company"]


def attribute_versions(pages: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """(line_code, since, until, now): the attributes of each line in each stretch of local time.

    A page counts if all three attributes are there, empty ones included. Of
    several fetched at once, the one whose html comes last counts. `until` is
    null for the version that still holds."""
    complete = (pages.select("line_code", "fetched_at", "html", page_attributes(F.col("html"), names=ATTRIBUTES).alias("now"))
                .where(F.col("line_code").isNotNull() & F.col("fetched_at").isNotNull()).where(" and ".join(f"now.{a} is not null" for a in ATTRIBUTES)))
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("fetched_at").cast("timestamp_ntz"))
    fetches = complete.groupBy("line_code", "fetched_at").agg(F.max_by("now", "html").alias("now"))
    history = Window.partitionBy("line_code").orderBy("fetched_at")
    changes = (fetches.withColumn("same", F.lag("now").over(history).eqNullSafe(F.col("now"))).where("not same")
               .select("line_code", local.alias("since"), "now"))
    return changes.withColumn("until", F.lead("since").over(Window.partitionBy("line_code").orderBy("since")))


def positions_as_of(bronze: DataFrame, registry: DataFrame, pages: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """The vehicle-position table with the attributes that each line had at the poll's time.

    Positions from before a line's first version, or without a poll time, have
    the registry's attributes, as in `silver.vehicle_positions`: none if the
    line isn't registered, and several rows if it is registered several times."""
    rows = silver.with_poll_time(silver.flatten_vehicles(silver.polls(bronze)))
    known = attribute_versions(pages, zone).withColumnRenamed("line_code", "page_line")
    held = (F.col("line_code") == F.col("page_line")) & (F.col("polled_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("polled_at") < F.col("until")))
    dated = rows.join(known, held, "left")
    reg = registry.select("LINHA", F.struct(*[F.col(c).alias(a) for c, a in zip(["CODIGO_AREA", "CONSOCIO", "EMPRESA"], ATTRIBUTES)]).alias("registered"))
    found = dated.join(reg, (F.col("line_code") == F.col("LINHA")) & F.col("now").isNull(), "left").where("now is not null or registered is not null")
    return (found.withColumn("attributes", F.coalesce("now", "registered"))
            .select(*[c for c in VEHICLE_POSITION_COLUMNS if c not in ATTRIBUTES], *[F.col("attributes")[a].alias(a) for a in ATTRIBUTES]))
