"""Next-day forecast of vehicle observations per line and shift.

Daily observations per (line, shift) are smoothed with exponentially decaying
weights by age in days, so recent days count most and missing days simply
carry no weight. The history per (line, shift) is one row per day, so the
work is one aggregation of the activity table plus small windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import shift_of_day


def daily_line_shift(activity: DataFrame) -> DataFrame:
    """Observations per line, shift and service date."""
    return (activity.where(F.col("service_date").isNotNull() & F.col("line_code").isNotNull())
            .withColumn("shift", shift_of_day("api_time")).where(F.col("shift").isNotNull())
            .groupBy("line_code", "shift", "service_date")
            .agg(F.coalesce(F.sum("vehicle_count"), F.lit(0).cast("bigint")).alias("observations")))


def fleet_forecast(activity: DataFrame, half_life_days: float = 2.0, horizon_days: int = 1,
                   as_of=None) -> DataFrame:
    """Forecast observations per line and shift for the day `horizon_days`
    after the last service date (or after `as_of`), from days up to it."""
    daily = daily_line_shift(activity)
    if as_of is not None:
        daily = daily.where(F.col("service_date") <= F.lit(str(as_of)).cast("date"))
    last = daily.agg(F.max("service_date")).first()[0]
    decay = 0.5 ** (1.0 / half_life_days)
    weighted = (daily.withColumn("_last", F.lit(last).cast("date"))
                .withColumn("_age", F.datediff("_last", "service_date"))
                .withColumn("_w", F.pow(F.lit(decay), F.col("_age"))))
    return (weighted.groupBy("line_code", "shift", "_last")
            .agg((F.sum(F.col("_w") * F.col("observations")) / F.sum("_w")).alias("forecast_observations"),
                 F.count(F.lit(1)).alias("history_days"),
                 F.max_by("observations", "service_date").alias("last_observations"))
            .select("line_code", "shift", F.date_add("_last", horizon_days).alias("forecast_date"),
                    "forecast_observations", "history_days", "last_observations"))
