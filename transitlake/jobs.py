"""Entry points: each reads the raw tables from a folder holding
`<table>.parquet` datasets and runs one job, returning its DataFrame.

The folder is the only path argument. Report parameters (date, shift, line,
vehicle, thresholds) have defaults here and can be passed by keyword; every
job reads whole tables, so its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import day_key as day_key_of
from transitlake.functions import haversine_km as haversine
from transitlake.functions import shift_of_day
from transitlake.operators import fleet, forecast, gtfs, graph, quality, registry as registry_ops
from transitlake.operators import consistency, detours, progress, recovery, service, silver, spatial, tracks
from transitlake.operators.route_names import suggest_routes as similar_routes
from transitlake.operators.simplify import simplify_shapes as simplify
from transitlake.plans import landing, layout, map_layers, map_store, registry_job, silver_jobs, summaries
from transitlake.plans.workspace import run_folder
from transitlake.sources import gtfs as gtfs_io
from transitlake.sources.bronze import read_bronze_table
from transitlake.sources.payloads import read_payloads
from transitlake.sources.registry import read_line_pages, read_registry
from transitlake.sources.tables import table_glob, table_path
from transitlake.streaming import bronze_stream, silence, silver_stream, views

# Default report parameters: one evening of one line and one vehicle.
REPORT_DATE = "2024-04-10"
REPORT_SHIFT = "Noite"
REPORT_LINE = "1000-10"
REPORT_VEHICLE = 100001
REPORT_FOLDER = "2024_04_10"


# Computed distances and speeds are reported to 1e-9 (a micrometre in km):
# below that, results differ only by floating-point summation order.
REPORT_DECIMALS = 9


def _rounded(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: F.round(F.col(c), REPORT_DECIMALS) for c in cols})


# ---- inputs -----------------------------------------------------------------

def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze_table(spark, table_path(root, "bronze_snapshots"))


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_registry(spark, table_path(root, "line_registry"), fmt="parquet")


def activity(spark: SparkSession, root: str) -> DataFrame:
    return silver.line_activity(bronze(spark, root), registry(spark, root))


def positions(spark: SparkSession, root: str) -> DataFrame:
    return silver.vehicle_positions(bronze(spark, root), registry(spark, root))


def routes(spark: SparkSession, root: str) -> DataFrame:
    return gtfs_io.read_routes(spark, table_path(root, "gtfs_routes"), fmt="parquet")


def trips(spark: SparkSession, root: str) -> DataFrame:
    return gtfs_io.read_trips(spark, table_path(root, "gtfs_trips"), fmt="parquet")


def raw_shapes(spark: SparkSession, root: str) -> DataFrame:
    return gtfs_io.read_shapes_raw(spark, table_path(root, "gtfs_shapes"), fmt="parquet")


def shapes(spark: SparkSession, root: str) -> DataFrame:
    return gtfs_io.type_shapes(raw_shapes(spark, root))


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_line_pages(spark, table_path(root, "line_pages"))


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_payloads(spark, table_path(root, "feed_payloads"))


# ---- silver -----------------------------------------------------------------

def flatten_lines(spark: SparkSession, root: str) -> DataFrame:
    return silver.flatten_lines(silver.polls(bronze(spark, root), with_vehicles=False))


def flatten_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return silver.flatten_vehicles(silver.polls(bronze(spark, root)))


def enrich_positions(spark: SparkSession, root: str) -> DataFrame:
    return positions(spark, root)


def preview_positions(spark: SparkSession, root: str, n: int = 33) -> DataFrame:
    order = [F.col("polled_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in
        ["line_code", "vehicle_id", "captured_at", "line_id", "direction", "latitude", "longitude",
         "area_code", "consortium", "company"]]
    cols = ["rank", "polled_at", "line_code", "vehicle_id", "captured_at", "line_id", "direction",
            "latitude", "longitude", "area_code", "consortium", "company"]
    return fleet.preview_rows(positions(spark, root), order, n).select(*cols)


# ---- fleet reports ----------------------------------------------------------

def fleet_by_date_area(spark: SparkSession, root: str, date: str = REPORT_DATE,
                       shift: str = REPORT_SHIFT) -> DataFrame:
    return fleet.fleet_by_date_area(activity(spark, root), date, shift)


def fleet_by_company(spark: SparkSession, root: str, date: str = REPORT_DATE,
                     shift: str = REPORT_SHIFT) -> DataFrame:
    return fleet.fleet_by_company(activity(spark, root), date, shift)


def fleet_by_line(spark: SparkSession, root: str, date: str = REPORT_DATE,
                  shift: str = REPORT_SHIFT) -> DataFrame:
    return fleet.fleet_by_line(activity(spark, root), date, shift)


def line_fleet_by_area(spark: SparkSession, root: str, line_code: str = REPORT_LINE,
                       date: str = REPORT_DATE, shift: str = REPORT_SHIFT) -> DataFrame:
    return fleet.line_fleet_by_area(activity(spark, root), line_code, date, shift)


def line_fleet_by_company(spark: SparkSession, root: str, line_code: str = REPORT_LINE,
                          date: str = REPORT_DATE, shift: str = REPORT_SHIFT) -> DataFrame:
    return fleet.line_fleet_by_company(activity(spark, root), line_code, date, shift)


def line_fleet_by_date_company(spark: SparkSession, root: str, line_code: str = REPORT_LINE,
                               date: str = REPORT_DATE, shift: str = REPORT_SHIFT) -> DataFrame:
    return fleet.line_fleet_by_date_company(activity(spark, root), line_code, date, shift)


def line_fleet_by_date(spark: SparkSession, root: str, line_code: str = REPORT_LINE,
                       date: str = REPORT_DATE, shift: str = REPORT_SHIFT) -> DataFrame:
    return fleet.line_fleet_by_date(activity(spark, root), line_code, date, shift)


def fleet_by_date_shift(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_by_date_shift(activity(spark, root))


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    return fleet.distinct_dates(activity(spark, root))


def latest_date(spark: SparkSession, root: str) -> DataFrame:
    return fleet.latest_date(activity(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    return fleet.row_count(activity(spark, root))


def fleet_rollup_area_company(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_rollup_area_company(activity(spark, root))


def fleet_pivot_shift(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_pivot_shift(activity(spark, root))


def company_rank(spark: SparkSession, root: str) -> DataFrame:
    return fleet.company_rank(activity(spark, root))


def top_lines_by_observations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return fleet.top_lines_by_observations(activity(spark, root), k)


def fleet_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_day_over_day(activity(spark, root))


def rolling_line_fleet(spark: SparkSession, root: str) -> DataFrame:
    return fleet.rolling_line_fleet(activity(spark, root))


def peak_poll_per_area(spark: SparkSession, root: str) -> DataFrame:
    return fleet.peak_poll_per_area(activity(spark, root))


def line_service_span(spark: SparkSession, root: str) -> DataFrame:
    return fleet.line_service_span(activity(spark, root))


# ---- tracks -----------------------------------------------------------------

def step_distance(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(tracks.step_distance(positions(spark, root)), "step_km")


def track_distance(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(tracks.track_distance(positions(spark, root)), "distance_km")


def track_line(spark: SparkSession, root: str) -> DataFrame:
    return tracks.track_line(positions(spark, root))


def track_points(spark: SparkSession, root: str) -> DataFrame:
    return tracks.track_points(positions(spark, root))


def map_center(spark: SparkSession, root: str) -> DataFrame:
    return tracks.map_center(positions(spark, root))


def multi_line_tracks(spark: SparkSession, root: str) -> DataFrame:
    return tracks.multi_line_tracks(positions(spark, root))


def vehicle_daily_km(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(tracks.vehicle_daily_km(positions(spark, root)), "distance_km")


def company_km(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(tracks.company_km(positions(spark, root)), "distance_km")


def speed_outliers(spark: SparkSession, root: str, max_kmh: float = 120.0) -> DataFrame:
    return _rounded(tracks.speed_outliers(positions(spark, root), max_kmh), "step_km", "speed_kmh")


def parked_vehicles(spark: SparkSession, root: str, min_points: int = 6, max_km: float = 0.5) -> DataFrame:
    return _rounded(tracks.parked_vehicles(positions(spark, root), min_points, max_km), "distance_km")


def track_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    return _rounded(tracks.track_sessions(positions(spark, root), gap_minutes), "distance_km")


def vehicle_assignments(spark: SparkSession, root: str) -> DataFrame:
    return tracks.vehicle_assignments(positions(spark, root))


def latest_vehicle_position(spark: SparkSession, root: str) -> DataFrame:
    return tracks.latest_vehicle_position(positions(spark, root))


def dedupe_positions(spark: SparkSession, root: str) -> DataFrame:
    return tracks.dedupe_positions(positions(spark, root))


def distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return tracks.distinct_vehicles(positions(spark, root))


def filter_track(spark: SparkSession, root: str, vehicle_id: int = REPORT_VEHICLE,
                 date: str = REPORT_DATE, shift: str = REPORT_SHIFT) -> DataFrame:
    return tracks.filter_track(positions(spark, root), vehicle_id, date, shift)


def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vehicles per date and area (HyperLogLog++, 1% relative error)."""
    return (positions(spark, root).groupBy("service_date", "area_code")
            .agg(F.approx_count_distinct("vehicle_id", rsd=0.01).alias("vehicles")))


def approx_step_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of step length per date and line."""
    steps = tracks.step_distance(positions(spark, root)).where(
        (F.col("seq") > 1) & F.col("step_km").isNotNull())
    q = F.percentile_approx("step_km", [0.5, 0.95], 10000)
    return (steps.groupBy("service_date", "line_code").agg(F.count(F.lit(1)).alias("steps"), q.alias("q"))
            .select("service_date", "line_code", "steps", F.col("q")[0].alias("p50_km"),
                    F.col("q")[1].alias("p95_km")))


def vehicles_in_service(spark: SparkSession, root: str) -> DataFrame:
    return (positions(spark, root).withColumn("shift", shift_of_day("api_time"))
            .groupBy("service_date", "shift", "line_code")
            .agg(F.countDistinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("observations")))


def position_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return spatial.position_heatmap(positions(spark, root))


def bus_bunching(spark: SparkSession, root: str, max_km: float = 0.2) -> DataFrame:
    return _rounded(spatial.bus_bunching(positions(spark, root), max_km), "distance_km")


def off_route_positions(spark: SparkSession, root: str, max_km: float = 0.3) -> DataFrame:
    geometry = gtfs.route_geometry(trips(spark, root), shapes(spark, root))
    return _rounded(spatial.off_route_positions(positions(spark, root), geometry, max_km), "nearest_km")


def depot_clusters(spark: SparkSession, root: str) -> DataFrame:
    return spatial.depot_clusters(positions(spark, root))


def line_vehicle_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.line_vehicle_components(positions(spark, root))


def fleet_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.fleet_forecast(activity(spark, root))


# ---- service quality --------------------------------------------------------

def line_headways(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(service.line_headways(positions(spark, root)), "mean_headway", "max_headway", "mean_wait")


def line_outages(spark: SparkSession, root: str, min_slots: int = 2) -> DataFrame:
    return service.line_outages(bronze(spark, root), min_slots)


def line_speeds(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(service.line_speeds(positions(spark, root)), "distance_km", "speed_kmh")


def terminus_eta(spark: SparkSession, root: str, since: str = f"{REPORT_DATE} 18:00:00") -> DataFrame:
    return service.terminus_eta(positions(spark, root), since)


def matched_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every reported position of a line with a route, placed on one of its shapes."""
    return progress.match_runs(flatten_vehicles(spark, root), trips(spark, root), shapes(spark, root))


def route_progress(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(progress.route_progress(matched_runs(spark, root)), "km_along", "offset_km")


def slow_stretches(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(progress.slow_stretches(matched_runs(spark, root)), "distance_km", "minutes", "speed_kmh")


def recurring_detours(spark: SparkSession, root: str) -> DataFrame:
    """Stretches on which buses of a line leave their route alike on several dates."""
    return detours.recurring_detours(flatten_vehicles(spark, root), trips(spark, root), shapes(spark, root))


# ---- quality ----------------------------------------------------------------

def polls_by_shift(spark: SparkSession, root: str) -> DataFrame:
    return quality.polls_by_shift(bronze(spark, root))


def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Scans every bronze line, keeps the corrupt ones in a folder of their own
    and returns the whole scan."""
    return quality.write_scan(bronze(spark, root), run_folder(spark, "scan_snapshots"))


def recover_truncated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Keeps every corrupt bronze line in a folder of its own and returns the
    line entries saved from those that were cut short."""
    out, lines = run_folder(spark, "recover_truncated_snapshots"), bronze(spark, root)
    recovery.corrupt_documents(lines).write.parquet(out)
    return recovery.entries_before_the_cut(spark.read.schema(lines.schema).parquet(out))


def snapshot_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_quality(bronze(spark, root))


def payload_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.payload_quality(payloads(spark, root))


def reported_vs_listed(spark: SparkSession, root: str) -> DataFrame:
    return quality.reported_vs_listed(bronze(spark, root))


def stale_positions(spark: SparkSession, root: str, max_minutes: int = 4) -> DataFrame:
    return quality.stale_positions(positions(spark, root), max_minutes)


def missed_polls(spark: SparkSession, root: str) -> DataFrame:
    return quality.missed_polls(bronze(spark, root))


def quarantine_bad_positions(spark: SparkSession, root: str) -> DataFrame:
    """Writes clean and quarantined positions apart and returns the quarantined."""
    _, quarantined = quality.write_quarantine(positions(spark, root), run_folder(spark, "quarantine_bad_positions"))
    return (spark.read.parquet(quarantined)
            .select("service_date", "polled_at", "vehicle_id", "line_code", "latitude", "longitude", "reason"))


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return registry_ops.registry_conflicts(registry(spark, root))


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    return registry_ops.registry_coverage(quality.registry_feed_lines(bronze(spark, root)), registry(spark, root))


def dedupe_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Writes deduplicated bronze as JSON lines and returns what it reads back as."""
    out = run_folder(spark, "dedupe_bronze")
    landing.write_dedupe_bronze(bronze(spark, root), out)
    back = landing.read_landed(spark, out)
    return back.select("doc", "extract_date")


# ---- schedule and registry --------------------------------------------------

def route_lookup(spark: SparkSession, root: str, line_code: str = REPORT_LINE) -> DataFrame:
    return gtfs.route_lookup(routes(spark, root), line_code)


def route_shape_ids(spark: SparkSession, root: str, route_id: str = REPORT_LINE) -> DataFrame:
    return gtfs.route_shape_ids(trips(spark, root), route_id)


def shape_points(spark: SparkSession, root: str, route_id: str = REPORT_LINE) -> DataFrame:
    return gtfs.shape_points(trips(spark, root), shapes(spark, root), route_id)


def route_geometry(spark: SparkSession, root: str) -> DataFrame:
    return gtfs.route_geometry(trips(spark, root), shapes(spark, root))


def shape_segments(spark: SparkSession, root: str) -> DataFrame:
    return gtfs.shape_segments(trips(spark, root), shapes(spark, root))


def route_length(spark: SparkSession, root: str) -> DataFrame:
    return _rounded(gtfs.route_length(shapes(spark, root)), "length_km")


def shape_quality(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_shapes(spark, root)
    return gtfs.shape_quality(raw, gtfs_io.type_shapes(raw))


def load_gtfs_shapes(spark: SparkSession, root: str) -> DataFrame:
    return shapes(spark, root)


def simplify_shapes(spark: SparkSession, root: str, most_metres: float = 20.0) -> DataFrame:
    return simplify(shapes(spark, root), most_metres)


def schedule_gaps(spark: SparkSession, root: str) -> DataFrame:
    return consistency.schedule_gaps(quality.registry_feed_lines(bronze(spark, root)), routes(spark, root),
                                     trips(spark, root), raw_shapes(spark, root))


def suggest_routes(spark: SparkSession, root: str, least: float = 0.5) -> DataFrame:
    return similar_routes(flatten_lines(spark, root), routes(spark, root), least)


def pending_routes(spark: SparkSession, root: str) -> DataFrame:
    return gtfs.pending_routes(routes(spark, root), registry(spark, root))


def track_route(spark: SparkSession, root: str) -> DataFrame:
    return gtfs.track_route(tracks.track_line(positions(spark, root)), routes(spark, root))


def extract_line_attributes(spark: SparkSession, root: str) -> DataFrame:
    return registry_ops.extract_line_attributes(pages(spark, root))


def build_registry(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "build_registry")
    return registry_job.build_registry(routes(spark, root), registry(spark, root), pages(spark, root),
                                       f"{out}/registry", f"{out}/failed")


def clean_registry(spark: SparkSession, root: str) -> DataFrame:
    """Writes both silver tables, then cleans the registry and corrects them; returns the clean registry."""
    out = run_folder(spark, "clean_registry")
    silver_jobs.build_silver_one_pass(bronze(spark, root), registry(spark, root), f"{out}/silver")
    return registry_job.correct_registry(bronze(spark, root), registry(spark, root), pages(spark, root), f"{out}/silver", f"{out}/registry",
                                         f"{out}/disputed", f"{out}/corrected")


def vehicle_map_layers(spark: SparkSession, root: str, date: str = REPORT_DATE, shift: str = REPORT_SHIFT,
                       vehicle_id: int | None = None) -> DataFrame:
    return map_layers.vehicle_map_layers(positions(spark, root), routes(spark, root), trips(spark, root),
                                         shapes(spark, root), date, shift, vehicle_id)


# ---- writing jobs -----------------------------------------------------------

def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both silver tables from the bronze table; returns line activity read back."""
    out = run_folder(spark, "bronze_to_silver")
    run = silver_jobs.build_silver_one_pass(bronze(spark, root), registry(spark, root), f"{out}/silver")
    return silver_jobs.read_activity(spark, run.activity_root)


def reprocess_late_day(spark: SparkSession, root: str, folder: str = REPORT_FOLDER) -> DataFrame:
    """Rebuild the dates that documents of one landing folder touch; returns
    their line activity read back."""
    out = run_folder(spark, "reprocess_late_day")
    index_root = f"{out}/folder_dates"
    silver_jobs.append_folder_dates(silver_jobs.folder_dates(bronze(spark, root)), index_root)
    run = silver_jobs.reprocess_late_day(bronze(spark, root), registry(spark, root), folder, f"{out}/silver",
                                         index_root)
    act = silver_jobs.read_activity(spark, run.activity_root)
    return act.where(F.col("service_date").isin([F.lit(d).cast("date") for d in run.dates]))


def land_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land every payload that is a JSON object; returns the landed lines read back."""
    out = run_folder(spark, "land_snapshots")
    landing.land_snapshots(spark, payloads(spark, root), out, idempotent=False)
    return landing.read_landed(spark, out)


def feed_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute refresh over the bronze table plus newly landed payloads;
    returns the line activity of the dates it touched. The folder index is
    seeded from the bronze table, as a first run would."""
    out = run_folder(spark, "feed_to_silver")
    landed_root, index_root = f"{out}/bronze", f"{out}/folder_dates"
    silver_jobs.append_folder_dates(silver_jobs.folder_dates(bronze(spark, root)), index_root)
    run = silver_jobs.refresh(spark, table_glob(root, "feed_payloads"), bronze(spark, root), registry(spark, root), landed_root,
                              index_root, f"{out}/silver", f"{out}/checkpoints", base_path=root)
    act = silver_jobs.read_activity(spark, run.activity_root) if run.dates else activity(spark, root).limit(0)
    return act.where(F.col("service_date").isin([F.lit(d).cast("date") for d in run.dates]))


def write_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Write both silver tables in the year/month/day/shift layout in one
    pass; returns the activity read back."""
    activity_root, _ = layout.write_hierarchy_one_pass(bronze(spark, root), registry(spark, root),
                                                       run_folder(spark, "write_hierarchy"))
    return layout.read_hierarchy_activity(spark, activity_root)


def map_window(spark: SparkSession, root: str, south: float = -23.60, north: float = -23.50, west: float = -46.75,
               east: float = -46.65) -> DataFrame:
    """Stores the position history along a space-filling curve and returns one window of the map read from it."""
    out = run_folder(spark, "map_window")
    map_store.store_for_map(positions(spark, root), out)
    return map_store.read_window(spark, out, south, north, west, east)


def fleet_over_periods(spark: SparkSession, root: str, days: tuple[int, ...] = (2, 7, 30)) -> DataFrame:
    """Writes the position table, summarises its vehicles per date and area, and answers all periods from the summaries."""
    out = run_folder(spark, "fleet_over_periods")
    silver_jobs.write_by_date(positions(spark, root), f"{out}/positions")
    summaries.refresh_area_vehicles(spark, f"{out}/positions", f"{out}/vehicles")
    return summaries.fleet_over_periods(spark, f"{out}/vehicles", days)


# ---- streaming --------------------------------------------------------------

def stream_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the payload table through the streaming job; returns the landed lines."""
    out = run_folder(spark, "stream_bronze")
    q = bronze_stream.stream_bronze(spark, table_glob(root, "feed_payloads"), f"{out}/bronze", f"{out}/checkpoint",
                                    base_path=root)
    q.awaitTermination()
    return bronze_stream.read_stream_bronze(spark, f"{out}/bronze")


def _run_stream_silver(spark: SparkSession, root: str, out: str) -> None:
    qs = silver_stream.stream_silver(spark, table_glob(root, "bronze_snapshots"), registry(spark, root),
                                     f"{out}/line_activity", f"{out}/vehicle_positions", f"{out}/checkpoints",
                                     base_path=root, parse_partitions=spark.sparkContext.defaultParallelism)
    for q in qs:
        q.awaitTermination()


def stream_silver(spark: SparkSession, root: str) -> DataFrame:
    """Run both silver streams over the bronze table; returns streamed line activity."""
    out = run_folder(spark, "stream_silver")
    _run_stream_silver(spark, root, out)
    return silver_jobs.read_activity(spark, f"{out}/line_activity")


def stream_fleet_windows(spark: SparkSession, root: str) -> DataFrame:
    """Silver streams, then the 15-minute window stream over streamed activity."""
    out = run_folder(spark, "stream_fleet_windows")
    _run_stream_silver(spark, root, out)
    views.stream_fleet_windows(spark, f"{out}/line_activity", f"{out}/windows",
                               f"{out}/checkpoints/windows").awaitTermination()
    return views.fleet_windows(spark, f"{out}/windows")


def stream_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Silver streams, then the latest-position upsert stream over streamed positions."""
    out = run_folder(spark, "stream_latest_positions")
    _run_stream_silver(spark, root, out)
    views.stream_latest_positions(spark, f"{out}/vehicle_positions", f"{out}/latest",
                                  f"{out}/checkpoints/latest").awaitTermination()
    return views.latest_positions(spark, f"{out}/latest")


def stream_silent_vehicles(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Follows the bronze table as a stream and returns the silences of its vehicles."""
    out = run_folder(spark, "stream_silent_vehicles")
    silence.stream_silent_vehicles(spark, table_glob(root, "bronze_snapshots"), f"{out}/stretches", f"{out}/checkpoint", minutes,
                                   base_path=root).awaitTermination()
    return silence.silent_vehicles(spark, f"{out}/stretches", minutes)


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per service date: observations, activity rows, lines,
    vehicles, positions and kilometres."""
    zero = F.lit(0).cast("bigint")
    act = (activity(spark, root).where(F.col("service_date").isNotNull()).groupBy("service_date")
           .agg(fleet.observations_or_zero().alias("observations"), F.count(F.lit(1)).alias("activity_rows"),
                F.countDistinct("line_code").alias("lines")))
    pos = positions(spark, root)
    per_pos = (pos.where(F.col("service_date").isNotNull()).groupBy("service_date")
               .agg(F.countDistinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("positions")))
    km = tracks.track_distance(pos).groupBy("service_date").agg(F.sum("distance_km").alias("distance_km"))
    return (act.join(per_pos, "service_date", "full_outer").join(km, "service_date", "left")
            .select("service_date", F.coalesce("observations", zero).alias("observations"),
                    F.coalesce("activity_rows", zero).alias("activity_rows"),
                    F.coalesce("lines", zero).alias("lines"), F.coalesce("vehicles", zero).alias("vehicles"),
                    F.coalesce("positions", zero).alias("positions"),
                    F.round(F.coalesce("distance_km", F.lit(0.0)), REPORT_DECIMALS).alias("distance_km")))


# ---- building blocks, each exposed over the whole tables ----------------------

def scan_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows selected by header name, index columns left out."""
    return registry(spark, root)


def scan_gtfs_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes(spark, root).select("route_id", "route_short_name", "route_long_name", "route_color",
                                      "route_text_color")


def scan_gtfs_trips(spark: SparkSession, root: str) -> DataFrame:
    return trips(spark, root).select("route_id", "trip_id", "shape_id")


def scan_gtfs_shapes(spark: SparkSession, root: str) -> DataFrame:
    return shapes(spark, root).select("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence")


def drop_helper_columns(spark: SparkSession, root: str) -> DataFrame:
    """The raw registry without its unnamed index columns."""
    raw = spark.read.parquet(table_path(root, "line_registry"))
    return silver.drop_helper_columns(raw, ("_c0", "_c1"))


def write_silver(spark: SparkSession, root: str) -> DataFrame:
    """Line activity written partitioned by service date, read back."""
    out = run_folder(spark, "write_silver")
    silver_jobs.write_by_date(activity(spark, root), out, ["line_code", "polled_at"])
    return silver_jobs.read_activity(spark, out)


def scan_silver(spark: SparkSession, root: str) -> DataFrame:
    """Both silver tables written in one pass, then the position history read
    back as one table."""
    out = run_folder(spark, "scan_silver")
    run = silver_jobs.build_silver_one_pass(bronze(spark, root), registry(spark, root), out)
    return silver_jobs.read_positions(spark, run.positions_root)


def enrich_activity(spark: SparkSession, root: str) -> DataFrame:
    """Line entries with their poll date and time and registry attributes."""
    return activity(spark, root)


def join_registry(spark: SparkSession, root: str) -> DataFrame:
    """Line entries joined to the registry by exact line code (inner)."""
    lines = silver.flatten_lines(silver.polls(bronze(spark, root), with_vehicles=False))
    return silver.join_registry(lines, registry(spark, root))


def filter_activity(spark: SparkSession, root: str, date: str = REPORT_DATE, shift: str = REPORT_SHIFT) -> DataFrame:
    """Activity of one date and shift, with the report columns."""
    return (fleet.filter_activity(activity(spark, root), date, shift)
            .select("area_code", "consortium", "company", shift_of_day("api_time").alias("shift"), "service_date",
                    "origin_sign", "destination_sign", "api_time", "line_code", "vehicle_count", "line_id"))


def filter_activity_line(spark: SparkSession, root: str, line_code: str = REPORT_LINE, date: str = REPORT_DATE,
                         shift: str = REPORT_SHIFT) -> DataFrame:
    """Activity of one line, date and shift, with the report columns."""
    return filter_activity(spark, root, date, shift).where(F.col("line_code") == F.lit(line_code))


def fleet_totals(spark: SparkSession, root: str, date: str = REPORT_DATE, shift: str = REPORT_SHIFT) -> DataFrame:
    """Observations of one date and shift by date, area and company."""
    return fleet.fleet_totals(activity(spark, root), date, shift, ["service_date", "area_code", "company"])


def sort_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions, newest poll first, then by line."""
    return silver.sort_positions(positions(spark, root))


def stamp_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every payload that is a JSON object, stamped with its receive minute."""
    return landing.stamp_payloads(payloads(spark, root))


def service_date(spark: SparkSession, root: str) -> DataFrame:
    """Each poll's stamp text with the timestamp and date read from it."""
    p = silver.with_poll_time(silver.polls(bronze(spark, root), header_only=True))
    return p.select("data_extracao", "polled_at", "service_date")


def day_key(spark: SparkSession, root: str) -> DataFrame:
    """Each payload's receive instant with the landing-folder key of its local day."""
    return payloads(spark, root).select("received_at", day_key_of("received_at", "America/Sao_Paulo").alias("day_key"))


def shift_of_day_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct feed time in the polls with its shift."""
    p = silver.polls(bronze(spark, root), header_only=True)
    return p.select(F.col("hr").alias("api_time")).distinct().select("api_time", shift_of_day("api_time").alias("shift"))


def haversine_km(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle length of every route shape segment."""
    segs = gtfs.shape_segments(trips(spark, root), shapes(spark, root))
    return _rounded(segs.select("route_id", "shape_id", "seg",
                                haversine("from_lat", "from_lon", "to_lat", "to_lon").alias("segment_km")),
                    "segment_km")


def cast_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Shape coordinates typed from text; unreadable text gives null."""
    return shapes(spark, root).select("shape_id", "shape_pt_lat", "shape_pt_lon")
