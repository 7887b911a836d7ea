"""How well lines are served: headways at the termini, outages, travel speeds
and the time a bus still needs to its terminus.

A departure is a vehicle's first report on a line that day, or its first report
in the other direction. Repeated reports are removed before anything is
ordered, so a window holds at most one vehicle's or one line's polls of a day,
however many rows a vehicle id or a line has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import haversine_km, iso_instant
from transitlake.operators.ordered import ordered_scan
from transitlake.operators.silver import flatten_lines, polls, with_poll_time

SAO_PAULO = "America/Sao_Paulo"
RUN_KEY = ["service_date", "vehicle_id", "line_code"]
LINE_KEY = ["service_date", "line_code", "direction"]


def _minutes(start, end):
    return F.timestamp_diff("SECOND", start, end) / F.lit(60.0)


def _run_window():
    return Window.partitionBy(*RUN_KEY).orderBy("polled_at", "direction")


def with_departures(positions: DataFrame) -> DataFrame:
    """Each vehicle's distinct polls on a line, with `departs` telling whether
    it leaves a terminus there. Rows that lack any of the columns are left out."""
    cols = [*RUN_KEY, "direction", "polled_at"]
    before = F.lag("direction").over(_run_window())
    return (positions.select(*cols).na.drop().distinct()
            .withColumn("departs", before.isNull() | (before != F.col("direction"))))


def line_headways(positions: DataFrame) -> DataFrame:
    """Departures per date, line and direction, with the mean and longest time
    between them and the mean wait of passengers who arrive at random."""
    times = (with_departures(positions).where("departs").groupBy(*LINE_KEY, "polled_at")
             .agg(F.count(F.lit(1)).alias("n")))
    before = F.lag("polled_at").over(Window.partitionBy(*LINE_KEY).orderBy("polled_at"))
    # departures at the same time are 0 apart, so only the gaps between times add up
    gaps = times.withColumn("gap", F.coalesce(_minutes(before, F.col("polled_at")), F.lit(0.0)))
    total, several = F.sum("gap"), F.sum("n") > 1
    return gaps.groupBy(*LINE_KEY).agg(
        F.sum("n").alias("departures"),
        F.when(several, total / (F.sum("n") - 1)).alias("mean_headway"),
        F.when(several, F.max("gap")).alias("max_headway"),
        F.when(total > 0, F.sum(F.col("gap") * F.col("gap")) / (2 * total)).alias("mean_wait"))


def line_outages(bronze: DataFrame, min_slots: int = 2, slot_minutes: int = 5) -> DataFrame:
    """Stretches of at least `min_slots` successive poll slots in which the feed
    worked but a line that ran before and after had no vehicle."""
    lines = with_poll_time(flatten_lines(polls(bronze, with_vehicles=False)))
    late = F.minute("polled_at") % slot_minutes
    seen = (lines.where(F.col("line_code").isNotNull() & F.col("polled_at").isNotNull())
            .select("service_date", "line_code", F.timestamp_add("MINUTE", -late, F.col("polled_at")).alias("slot"),
                    (F.coalesce("vehicle_count", F.lit(0)) > 0).alias("runs"))
            .groupBy("service_date", "line_code", "slot").agg(F.max("runs").alias("runs")))
    day = Window.partitionBy("service_date").orderBy("slot")
    working = (seen.select("service_date", "slot").distinct()
               .select("service_date", "slot", F.row_number().over(day).alias("n"),
                       F.lag("slot").over(day).alias("slot_before"), F.lead("slot").over(day).alias("slot_after")))
    line_day = Window.partitionBy("service_date", "line_code").orderBy("slot")
    gaps = (seen.where("runs").join(working, ["service_date", "slot"])
            .select("service_date", "line_code", F.lag("slot_after").over(line_day).alias("from_slot"),
                    F.col("slot_before").alias("to_slot"),
                    (F.col("n") - F.lag("n").over(line_day) - 1).cast("bigint").alias("slots")))
    return gaps.where(F.col("slots") >= min_slots)


def line_speeds(positions: DataFrame, max_minutes: float = 15.0, max_kmh: float = 120.0,
                zone: str = SAO_PAULO) -> DataFrame:
    """Average speed per line, direction and local hour, over the steps between
    a vehicle's successive captured positions. Steps that took over
    `max_minutes` or exceed `max_kmh` are left out."""
    vehicle = ["vehicle_id", "line_code", "direction"]
    points = (positions.select(*vehicle, iso_instant("captured_at").alias("at"), "latitude", "longitude").na.drop()
              .groupBy(*vehicle, "at").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
              .select(*vehicle, "at", "p.*"))
    steps = ordered_scan(points, vehicle, "at", [], ["at", "latitude", "longitude"])
    hours = (F.unix_micros("at") - F.unix_micros("prev_at")) / F.lit(3.6e9)
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("at").cast("timestamp_ntz"))
    return (steps.select("line_code", "direction", F.to_date(local).alias("service_date"), F.hour(local).alias("hour"),
                         haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("km"),
                         hours.alias("hours"))
            .where((F.col("hours") <= max_minutes / 60) & (F.col("km") <= F.col("hours") * max_kmh))
            .groupBy("service_date", "hour", "line_code", "direction")
            .agg(F.count(F.lit(1)).alias("steps"), F.sum("km").alias("distance_km"),
                 (F.sum("km") / F.sum("hours")).alias("speed_kmh")))


def terminus_eta(positions: DataFrame, since: str, min_examples: int = 5, slot_minutes: int = 5) -> DataFrame:
    """Minutes that each bus reported from `since` on still needs to its next
    departure: what it took, where known, and a prediction.

    The prediction is the median of what earlier buses still needed after the
    same time on the way: those of the same line and direction if there are
    `min_examples` of them, else those of all lines, else the overall median
    (0 without any finished run). It learns only from runs finished before
    `since`."""
    start = F.lit(since).cast("timestamp_ntz")
    departure = F.when(F.col("departs"), F.col("polled_at"))
    left = F.max(departure).over(_run_window().rowsBetween(Window.unboundedPreceding, 0))
    arrives = F.min(departure).over(_run_window().rowsBetween(1, Window.unboundedFollowing))
    rows = (with_departures(positions).withColumn("arrives", arrives)
            .withColumn("actual_minutes", _minutes(F.col("polled_at"), F.col("arrives")))
            .withColumn("way", F.floor(_minutes(left, F.col("polled_at")) / slot_minutes)))
    known = rows.where(F.col("arrives") < start)
    median = F.percentile_approx("actual_minutes", 0.5, 10000)
    of_line = (known.groupBy("line_code", "direction", "way").agg(median.alias("of_line"), F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_examples).drop("n"))
    of_all = known.groupBy("way").agg(median.alias("of_all"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_examples).drop("n")
    overall = known.agg(median.alias("overall")).scalar()
    return (rows.where(F.col("polled_at") >= start)
            .join(of_line, ["line_code", "direction", "way"], "left").join(of_all, "way", "left")
            .select("service_date", "vehicle_id", "line_code", "direction", "polled_at", "actual_minutes",
                    F.coalesce("of_line", "of_all", overall, F.lit(0.0)).alias("predicted_minutes")))
