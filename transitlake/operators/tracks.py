"""Vehicle tracks: the positions of one vehicle on one service date and shift.

Track key = (vehicle_id, service_date, shift); track order = (polled_at,
captured_at, line_id, latitude, longitude), ascending with nulls first. Every
operator handles all tracks at once; one track is a filter on the input.
Ordered steps run through `ordered.ordered_scan`, chunked by hour, so no
task has to hold more than one hour of one key or the hourly summary of one
track — even if a vehicle id were shared by many buses. Steps never cross
tracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import haversine_km, iso_instant, shift_of_day
from transitlake.operators.ordered import ordered_scan

TRACK_KEY = ["vehicle_id", "service_date", "shift"]
TRACK_ORDER = ["polled_at", "captured_at", "line_id", "latitude", "longitude"]
# Rows equal in track order differ only when a line is registered twice; these
# columns order such rows so that which one carries the step is deterministic.
TIE_BREAK = ["area_code", "consortium", "company"]


def track_points_of(positions: DataFrame) -> DataFrame:
    """Positions with their shift, keeping only rows with a full track key."""
    return (positions.withColumn("shift", shift_of_day("api_time"))
            .where(F.col("vehicle_id").isNotNull() & F.col("service_date").isNotNull()
                   & F.col("shift").isNotNull()))


def with_steps(points: DataFrame, extra_previous=()) -> DataFrame:
    """Add `seq` (rank in track order from 1) and `step_km` (distance from the
    previous point; 0.0 for the first; null when a coordinate is missing),
    plus `prev_<c>` for each column in `extra_previous`."""
    values = ["latitude", "longitude", *extra_previous]
    out = ordered_scan(points, TRACK_KEY, "polled_at", TRACK_ORDER[1:] + TIE_BREAK, values)
    step = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    return (out.withColumn("step_km", F.when(F.col("seq") == 1, F.lit(0.0)).otherwise(step))
            .drop("prev_latitude", "prev_longitude"))


def step_distance(positions: DataFrame) -> DataFrame:
    """Kilometres from each track point to the previous one, for every track."""
    return with_steps(track_points_of(positions)).select(
        *TRACK_KEY, "seq", "polled_at", "captured_at", "line_code", "latitude", "longitude", "step_km")


def track_distance(positions: DataFrame) -> DataFrame:
    """Kilometres travelled and points observed per track; null steps ignored."""
    return (step_distance(positions).groupBy(*TRACK_KEY)
            .agg(F.count(F.lit(1)).alias("points"),
                 F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("distance_km")))


def _first_in_track_order(value: Column) -> Column:
    """The value of the first row in track order: a partial aggregate, no sort."""
    return F.min_by(value, F.struct(*[F.col(c) for c in TRACK_ORDER]))


def track_line(positions: DataFrame) -> DataFrame:
    """The line of each track: the line code of its first point. Aggregated
    with min_by, so it needs no window sort."""
    return (track_points_of(positions).groupBy(*TRACK_KEY)
            .agg(_first_in_track_order(F.col("line_code")).alias("line_code")))


def track_points(positions: DataFrame) -> DataFrame:
    """Each track as an ordered array of (api_time, latitude, longitude). The
    array holds one vehicle's shift, so its size is bounded by the polls of a shift."""
    pts = track_points_of(positions)
    elem = F.struct(*[F.col(c) for c in TRACK_ORDER], F.col("api_time"))
    return (pts.groupBy(*TRACK_KEY)
            .agg(F.array_sort(F.collect_list(elem)).alias("_pts"))
            .select(*TRACK_KEY, F.transform("_pts", lambda p: F.struct(
                p["api_time"].alias("api_time"), p["latitude"].alias("latitude"),
                p["longitude"].alias("longitude"))).alias("points")))


def map_center(positions: DataFrame) -> DataFrame:
    """Where to centre a track's map: its first point with both coordinates."""
    located = track_points_of(positions).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    first = _first_in_track_order(F.struct("latitude", "longitude"))
    return (located.groupBy(*TRACK_KEY).agg(first.alias("c"))
            .select(*TRACK_KEY, F.col("c.latitude").alias("latitude"), F.col("c.longitude").alias("longitude")))


def multi_line_tracks(positions: DataFrame) -> DataFrame:
    """Tracks whose points carry two or more distinct line codes."""
    lines = F.array_sort(F.collect_set("line_code"))
    return (track_points_of(positions).groupBy(*TRACK_KEY).agg(lines.alias("lines"))
            .withColumn("line_count", F.size("lines").cast("bigint"))
            .where(F.col("line_count") >= 2)
            .select(*TRACK_KEY, "line_count", "lines"))


def vehicle_daily_km(positions: DataFrame) -> DataFrame:
    """Kilometres per vehicle and date, summed over its shift tracks."""
    return (track_distance(positions).groupBy("vehicle_id", "service_date")
            .agg(F.count(F.lit(1)).alias("tracks"), F.sum("points").alias("points"),
                 F.sum("distance_km").alias("distance_km")))


def company_km(positions: DataFrame) -> DataFrame:
    """Kilometres per company and date, each step credited to the company of
    its end point."""
    steps = with_steps(track_points_of(positions))
    return (steps.groupBy("service_date", "company")
            .agg(F.count(F.when(F.col("seq") > 1, F.lit(1))).alias("steps"),
                 F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("distance_km")))


def speed_outliers(positions: DataFrame, max_kmh: float = 120.0) -> DataFrame:
    """Track steps implying a speed above `max_kmh`, from capture times.
    Steps with no positive time difference are not judged."""
    pts = track_points_of(positions).withColumn("_cap", F.unix_seconds(iso_instant("captured_at")))
    steps = with_steps(pts, ["_cap"]).withColumn("seconds", F.col("_cap") - F.col("prev__cap"))
    speed = F.col("step_km") / (F.col("seconds") / F.lit(3600.0))
    return (steps.where((F.col("seq") > 1) & F.col("step_km").isNotNull() & (F.col("seconds") > 0))
            .withColumn("speed_kmh", speed).where(F.col("speed_kmh") > F.lit(max_kmh))
            .select(*TRACK_KEY, "seq", "step_km", "seconds", "speed_kmh"))


def parked_vehicles(positions: DataFrame, min_points: int = 6, max_km: float = 0.5) -> DataFrame:
    """Tracks with many points but almost no distance: reported in operation
    while parked."""
    return (track_distance(positions)
            .where((F.col("points") >= min_points) & (F.col("distance_km") < max_km)))


DAY_KEY = ["vehicle_id", "service_date"]


def track_sessions(positions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each vehicle's day into sessions at reporting gaps longer than
    `gap_minutes`, with start, end, points and distance of each session."""
    rows = positions.where(F.col("vehicle_id").isNotNull() & F.col("service_date").isNotNull()
                           & F.col("polled_at").isNotNull())
    within = TRACK_ORDER[1:]
    rows = ordered_scan(rows, DAY_KEY, "polled_at", within, ["polled_at", "latitude", "longitude"])
    gap = F.timestamp_diff("SECOND", F.col("prev_polled_at"), F.col("polled_at")) > F.lit(gap_minutes * 60)
    rows = (rows.withColumn("_new", F.when(F.col("prev_polled_at").isNull() | gap, F.lit(1)).otherwise(F.lit(0)))
            .withColumn("_step", haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude"))
            .drop("seq", "prev_polled_at", "prev_latitude", "prev_longitude"))
    rows = ordered_scan(rows, DAY_KEY, "polled_at", within, sums=["_new"]).withColumn(
        "session", F.col("run__new").cast("bigint"))
    step_in_session = F.when(F.col("_new") == 0, F.col("_step"))
    return (rows.groupBy("vehicle_id", "service_date", "session")
            .agg(F.min("polled_at").alias("start_at"), F.max("polled_at").alias("end_at"),
                 F.count(F.lit(1)).alias("points"),
                 F.coalesce(F.sum(step_in_session), F.lit(0.0)).alias("distance_km")))


def vehicle_assignments(positions: DataFrame) -> DataFrame:
    """Per vehicle and date, the successive runs of one line code (null equals
    null), with first and last poll of each run."""
    rows = positions.where(F.col("vehicle_id").isNotNull() & F.col("service_date").isNotNull())
    within = TRACK_ORDER[1:]
    rows = ordered_scan(rows, DAY_KEY, "polled_at", within, ["line_code"])
    changed = (F.col("seq") == 1) | ~F.col("prev_line_code").eqNullSafe(F.col("line_code"))
    rows = rows.withColumn("_new", F.when(changed, F.lit(1)).otherwise(F.lit(0))).drop("seq", "prev_line_code")
    rows = ordered_scan(rows, DAY_KEY, "polled_at", within, sums=["_new"]).withColumn(
        "run", F.col("run__new").cast("bigint"))
    # every row of a run carries the same line code, so any row's value is the run's
    return (rows.groupBy("vehicle_id", "service_date", "run")
            .agg(F.first("line_code", ignorenulls=False).alias("line_code"),
                 F.min("polled_at").alias("first_polled_at"), F.max("polled_at").alias("last_polled_at"),
                 F.count(F.lit(1)).alias("points")))


def latest_vehicle_position(positions: DataFrame) -> DataFrame:
    """Last known position of every vehicle over the whole history: a max_by
    aggregation, combined map-side before the shuffle."""
    order = F.struct(*[F.col(c) for c in TRACK_ORDER])
    last = F.max_by(F.struct("polled_at", "captured_at", "line_code", "latitude", "longitude"), order)
    return (positions.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(last.alias("p"))
            .select("vehicle_id", "p.polled_at", "p.captured_at", "p.line_code", "p.latitude", "p.longitude"))


def dedupe_positions(positions: DataFrame) -> DataFrame:
    """One row per (vehicle, capture time): the first report in poll order,
    with how many rows reported that fix."""
    key_order = F.struct(*[F.col(c) for c in ["polled_at", "line_id", "latitude", "longitude"]])
    first = F.min_by(F.struct("polled_at", "line_code", "latitude", "longitude"), key_order)
    return (positions.where(F.col("vehicle_id").isNotNull() & F.col("captured_at").isNotNull())
            .groupBy("vehicle_id", "captured_at").agg(first.alias("f"), F.count(F.lit(1)).alias("reports"))
            .select("vehicle_id", "captured_at", "f.polled_at", "f.line_code", "f.latitude", "f.longitude",
                    "reports"))


def distinct_vehicles(positions: DataFrame) -> DataFrame:
    """Vehicle ids seen, ascending."""
    return (positions.select("vehicle_id").where(F.col("vehicle_id").isNotNull())
            .distinct().orderBy("vehicle_id"))


def filter_track(positions: DataFrame, vehicle_id: int, date, shift: str) -> DataFrame:
    """One vehicle's positions for one date and shift, as a map page selects them."""
    return (positions.where((F.col("vehicle_id") == F.lit(int(vehicle_id)).cast("bigint"))
                            & (F.col("service_date") == F.lit(str(date)).cast("date"))
                            & (shift_of_day("api_time") == F.lit(shift)))
            .select("api_time", "vehicle_id", "line_id", "line_code", "latitude", "longitude"))
