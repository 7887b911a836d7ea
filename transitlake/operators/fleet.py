"""Fleet reports over the line-activity table.

"Vehicles in operation" sums the feed's reported count `vehicle_count` over
every poll, so a bus running a whole shift counts once per poll: these are
vehicle observations, not distinct vehicles. Every report is a partial/final
hash aggregation, so a hot key (one busy line or area) is combined map-side
before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import SHIFTS, ntz_epoch_seconds, shift_of_day


def _as_date(d) -> Column:
    if isinstance(d, (_dt.date, _dt.datetime)):
        d = d.isoformat()[:10]
    return F.lit(d).cast("date")


def observations() -> Column:
    """Sum of reported counts, null counts ignored (null if all are null)."""
    return F.sum("vehicle_count")


def observations_or_zero() -> Column:
    """Sum of reported counts, 0 when every count is null."""
    return F.coalesce(F.sum("vehicle_count"), F.lit(0).cast("bigint"))


def with_shift(df: DataFrame, time_col: str = "api_time") -> DataFrame:
    """Add the shift of the feed time."""
    return df.withColumn("shift", shift_of_day(time_col))


def filter_activity(activity: DataFrame, date, shift: str, line_code: str | None = None) -> DataFrame:
    """Rows of one service date and shift, optionally of one line. The date
    predicate reaches the scan as a partition filter on silver tables."""
    out = activity.where(F.col("service_date") == _as_date(date)).where(shift_of_day("api_time") == F.lit(shift))
    if line_code is not None:
        out = out.where(F.col("line_code") == F.lit(line_code))
    return out


def fleet_totals(activity: DataFrame, date, shift: str, group_cols, order_cols=None,
                 line_code: str | None = None) -> DataFrame:
    """Observations of one date and shift by any grouping, ordered ascending
    with nulls first (text order, so area '10' precedes '2')."""
    group_cols = list(group_cols)
    out = (filter_activity(activity, date, shift, line_code)
           .groupBy(*group_cols).agg(observations().alias("vehicles_in_operation")))
    order_cols = group_cols if order_cols is None else list(order_cols)
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])


def fleet_by_date_area(activity: DataFrame, date, shift: str) -> DataFrame:
    """Dashboard table one: observations per area for one date and shift."""
    return fleet_totals(activity, date, shift, ["service_date", "area_code"], ["area_code"])


def fleet_by_company(activity: DataFrame, date, shift: str) -> DataFrame:
    """Dashboard table two: observations per company for one date and shift."""
    return fleet_totals(activity, date, shift, ["company"])


def fleet_by_line(activity: DataFrame, date, shift: str) -> DataFrame:
    """Dashboard table four: observations per line and signs for one date and
    shift; both directions of a line share signs and merge."""
    return fleet_totals(activity, date, shift, ["line_code", "origin_sign", "destination_sign"], ["line_code"])


def line_fleet_by_area(activity: DataFrame, line_code: str, date, shift: str) -> DataFrame:
    """One line's observations per area for one date and shift."""
    return fleet_totals(activity, date, shift, ["area_code"], line_code=line_code)


def line_fleet_by_company(activity: DataFrame, line_code: str, date, shift: str) -> DataFrame:
    """One line's observations per company for one date and shift."""
    return fleet_totals(activity, date, shift, ["company"], line_code=line_code)


def line_fleet_by_date_company(activity: DataFrame, line_code: str, date, shift: str) -> DataFrame:
    """One line's observations per date and company for one date and shift."""
    return fleet_totals(activity, date, shift, ["service_date", "company"], line_code=line_code)


def line_fleet_by_date(activity: DataFrame, line_code: str, date, shift: str) -> DataFrame:
    """One line's total observations for one date and shift (zero or one row)."""
    return fleet_totals(activity, date, shift, ["service_date"], line_code=line_code)


def fleet_by_date_shift(activity: DataFrame) -> DataFrame:
    """Observations per service date and shift over the whole history."""
    return (with_shift(activity).groupBy("service_date", "shift")
            .agg(observations().alias("vehicles_in_operation")))


def distinct_dates(activity: DataFrame) -> DataFrame:
    """Service dates with activity, ascending."""
    return (activity.select("service_date").where(F.col("service_date").isNotNull())
            .distinct().orderBy("service_date"))


def latest_date(activity: DataFrame) -> DataFrame:
    """The most recent service date with activity (one row, null if none)."""
    return activity.agg(F.max("service_date").alias("service_date"))


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def fleet_rollup_area_company(activity: DataFrame) -> DataFrame:
    """Observations per date at three levels in one pass: (area, company),
    area, and the whole date, labelled by `level`."""
    rolled = (activity.where(F.col("service_date").isNotNull())
              .rollup("service_date", "area_code", "company")
              .agg(observations().alias("vehicles_in_operation"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("area_company"))
             .when(F.col("_gid") == 1, F.lit("area"))
             .when(F.col("_gid") == 3, F.lit("date")))
    return (rolled.where(F.col("_gid") != 7)
            .select("service_date", level.alias("level"), "area_code", "company", "vehicles_in_operation"))


def fleet_pivot_shift(activity: DataFrame) -> DataFrame:
    """Observations per date and area with one column per shift. Conditional
    sums in a single aggregation, so no extra pass to find pivot values."""
    shifted = with_shift(activity.where(F.col("service_date").isNotNull()))
    names = ["madrugada", "manha", "tarde", "noite"]
    cols = [F.sum(F.when(F.col("shift") == F.lit(s), F.col("vehicle_count"))).alias(n)
            for s, n in zip(SHIFTS, names)]
    return shifted.groupBy("service_date", "area_code").agg(*cols)


def company_rank(activity: DataFrame) -> DataFrame:
    """Companies ranked by observations within each date and shift; equal
    values share a rank and ranks have no gaps."""
    per = (with_shift(activity)
           .where(F.col("service_date").isNotNull() & F.col("shift").isNotNull() & F.col("company").isNotNull())
           .groupBy("service_date", "shift", "company").agg(observations_or_zero().alias("observations")))
    w = Window.partitionBy("service_date", "shift").orderBy(F.col("observations").desc())
    return per.withColumn("rank", F.dense_rank().over(w).cast("int"))


def top_lines_by_observations(activity: DataFrame, k: int = 10) -> DataFrame:
    """The k lines with most observations on each date (ties by line code)."""
    per = (activity.where(F.col("service_date").isNotNull() & F.col("line_code").isNotNull())
           .groupBy("service_date", "line_code").agg(observations_or_zero().alias("observations")))
    w = Window.partitionBy("service_date").orderBy(F.col("observations").desc(), F.col("line_code").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("service_date", "rank", "line_code", "observations"))


def fleet_day_over_day(activity: DataFrame) -> DataFrame:
    """Observations per area and date with the change from the area's previous
    date with data."""
    per = (activity.where(F.col("service_date").isNotNull())
           .groupBy("area_code", "service_date").agg(observations_or_zero().alias("observations")))
    w = Window.partitionBy("area_code").orderBy("service_date")
    return (per.withColumn("previous_date", F.lag("service_date").over(w))
            .withColumn("change", F.col("observations") - F.lag("observations").over(w)))


def rolling_line_fleet(activity: DataFrame, minutes: int = 60) -> DataFrame:
    """Per line and poll, the observations at that poll (slices summed) and
    their mean over the polls of the preceding `minutes`, current included.

    Windows are per (line, day), so none grows with the length of the history;
    each day's last `minutes` of polls are copied into the next day as context
    rows, which feed the frames after midnight and are not output."""
    if not 0 < minutes <= 24 * 60:
        raise ValueError("minutes must be within one day")
    per = (activity.where(F.col("line_code").isNotNull() & F.col("polled_at").isNotNull())
           .groupBy("line_code", "polled_at").agg(observations_or_zero().alias("observations"))
           .withColumn("_t", ntz_epoch_seconds("polled_at"))
           .withColumn("_day", F.to_date("polled_at")).withColumn("_ctx", F.lit(False)))
    next_midnight = ntz_epoch_seconds(F.date_add("_day", 1).cast("timestamp_ntz"))
    context = (per.where(F.col("_t") > next_midnight - F.lit(minutes * 60))
               .withColumn("_day", F.date_add("_day", 1)).withColumn("_ctx", F.lit(True)))
    w = Window.partitionBy("line_code", "_day").orderBy("_t").rangeBetween(-(minutes * 60 - 1), 0)
    return (per.unionByName(context)
            .select("line_code", "polled_at", "observations", "_ctx",
                    F.count(F.lit(1)).over(w).alias("polls_last_hour"),
                    F.avg("observations").over(w).alias("avg_last_hour"))
            .where(~F.col("_ctx")).drop("_ctx"))


def peak_poll_per_area(activity: DataFrame) -> DataFrame:
    """For each area and date, the poll with most observations (earliest on ties)."""
    per = (activity.where(F.col("service_date").isNotNull() & F.col("polled_at").isNotNull())
           .groupBy("service_date", "area_code", "polled_at").agg(observations_or_zero().alias("obs")))
    best = F.min_by(F.struct("obs", "polled_at"), F.struct((-F.col("obs")).alias("k"), F.col("polled_at")))
    return (per.groupBy("service_date", "area_code").agg(best.alias("b"))
            .select("service_date", "area_code", F.col("b.polled_at").alias("peak_polled_at"),
                    F.col("b.obs").alias("peak_observations")))


def line_service_span(activity: DataFrame) -> DataFrame:
    """First and last poll that saw each line running on each date, and how
    many distinct polls saw it."""
    return (activity.where((F.col("vehicle_count") > 0) & F.col("service_date").isNotNull()
                           & F.col("polled_at").isNotNull())
            .groupBy("service_date", "line_code")
            .agg(F.min("polled_at").alias("first_polled_at"), F.max("polled_at").alias("last_polled_at"),
                 F.countDistinct("polled_at").alias("polls")))


def preview_rows(df: DataFrame, order_cols, n: int = 33) -> DataFrame:
    """First n rows in a total order, numbered 1..n. The sort is a per-partition
    top-n followed by a merge of n rows per partition, never a full sort."""
    top = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))
