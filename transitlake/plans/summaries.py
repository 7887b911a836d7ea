"""Stored summaries of the silver tables, kept current date by date.

When dates of silver are rebuilt, only they are summed again, and their old
summaries are replaced in one step (see `versions`)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions import shift_of_day
from transitlake.plans.versions import newest_version, read_dates, refresh_derived
from transitlake.schemas import LINE_ACTIVITY, VEHICLE_POSITIONS

TOTAL_KEYS = ["service_date", "shift", "area_code", "company", "line_code", "origin_sign", "destination_sign"]
TOTALS = T.StructType([T.StructField("service_date", T.DateType()), *[T.StructField(k, T.StringType()) for k in TOTAL_KEYS[1:]],
                       T.StructField("total", T.LongType())])
CHANGES = T.StructType([*TOTALS.fields[:-1], T.StructField("old_total", T.LongType()), T.StructField("new_total", T.LongType())])

AREA_VEHICLES = T.StructType([T.StructField("service_date", T.DateType()), T.StructField("area_code", T.StringType()),
                              T.StructField("vehicles", T.BinaryType())])
SKETCH_BITS = 14                # a standard error of about 0.8 %


def observation_totals(activity: DataFrame) -> DataFrame:
    """Vehicle observations per date, shift, area, company, line and signs."""
    return activity.withColumn("shift", shift_of_day("api_time")).groupBy(*TOTAL_KEYS).agg(F.sum("vehicle_count").alias("total"))


def total_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Combinations whose total differs, with both totals."""
    null = F.lit(None).cast("bigint")
    both = (before.select(*TOTAL_KEYS, F.col("total").alias("old_total"), null.alias("new_total"))
            .unionByName(after.select(*TOTAL_KEYS, null.alias("old_total"), F.col("total").alias("new_total"))))
    merged = both.groupBy(*TOTAL_KEYS).agg(F.max("old_total").alias("old_total"), F.max("new_total").alias("new_total"))
    return merged.where(~F.col("old_total").eqNullSafe(F.col("new_total")))


def refresh_totals(spark: SparkSession, activity_root: str, root: str) -> DataFrame:
    """Bring the totals stored under `root` up to date with the line-activity table; returns what changed.

    Reads only the dates whose files changed. A run that stops leaves the old
    totals, and the next one finds the same changes; without changes there are
    no rows."""
    changes = f"{root}/changes/{uuid.uuid4().hex}"
    refresh_derived(spark, activity_root, LINE_ACTIVITY, root, TOTALS, observation_totals,
                    lambda before, after: total_changes(before, after).write.parquet(changes))
    return spark.read.schema(CHANGES).parquet(changes)


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals as last refreshed."""
    return read_dates(spark, root, TOTALS, newest_version(spark, root))


def refresh_area_vehicles(spark: SparkSession, positions_root: str, root: str) -> None:
    """Keep one small summary of the vehicles seen per date and area, from which their number over any dates can be told."""
    refresh_derived(spark, positions_root, VEHICLE_POSITIONS, root, AREA_VEHICLES,
                    lambda rows: rows.groupBy("service_date", "area_code").agg(F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles")))


def fleet_over_periods(spark: SparkSession, root: str, days: tuple[int, ...] = (2, 7, 30)) -> DataFrame:
    """Approximate number of distinct vehicles per area in the days up to each date, from the stored summaries alone."""
    stored = read_dates(spark, root, AREA_VEHICLES, newest_version(spark, root)).where("service_date is not null")
    ends = stored.select(F.col("service_date").alias("end")).distinct()
    periods = F.explode(F.array(*[F.lit(n) for n in days])).alias("days")
    later = stored.select("*", periods).select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("ago"))
    return (later.join(ends, F.date_add("service_date", F.col("ago")) == F.col("end"))
            .groupBy(F.col("end").alias("service_date"), "days", "area_code")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles")))
