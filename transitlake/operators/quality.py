"""Data-quality audits of the raw feed, the landed bronze and the positions.

Repeats are counted by the texts' SHA-256 values, so no audit shuffles whole
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions import instant_of_local, is_json, iso_instant, parse_stamp, parsed_json, shift_of_day
from transitlake.operators.silver import flatten_lines, parse_snapshots, polls, with_poll_time

SAO_PAULO = "America/Sao_Paulo"

# Default bounding box of the served region (latitude, longitude), inclusive.
DEFAULT_REGION = (-24.1, -23.1, -47.2, -46.1)


def repeated_rows(text_col: str):
    """Aggregate: rows minus distinct texts; a null text counts as one text."""
    digest = F.coalesce(F.sha2(text_col, 256), F.lit(""))
    return F.count(F.lit(1)) - F.countDistinct(digest)


def scan_snapshots(bronze: DataFrame) -> DataFrame:
    """Every bronze row with its parsed header fields, or its text in
    `corrupt_record` when it is not a JSON object."""
    p = parse_snapshots(bronze, with_vehicles=False)
    ok = F.col("is_poll")
    return p.select(
        "extract_date",
        F.when(ok, F.col("hr")).alias("hr"),
        F.when(ok, F.col("data_extracao")).alias("data_extracao"),
        F.when(ok & F.col("l").isNotNull(), F.size("l")).cast("int").alias("line_count"),
        F.when(~ok, F.col("doc")).alias("corrupt_record"))


def write_scan(bronze: DataFrame, root: str) -> DataFrame:
    """Scan bronze once and write the result under `root`, corrupt lines apart
    in `status=corrupt` and the others in `status=sound`; returns the whole
    scan read back. A null line has no text to keep and counts as sound."""
    scan = scan_snapshots(bronze)
    status = F.when(F.col("corrupt_record").isNull(), F.lit("sound")).otherwise(F.lit("corrupt"))
    scan.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(root)
    return bronze.sparkSession.read.schema(scan.schema).parquet(root).select(*scan.columns)


def snapshot_quality(bronze: DataFrame) -> DataFrame:
    """Per landing folder: lines, corrupt, repeated, empty polls, late-landed
    and clock-skewed documents."""
    p = with_poll_time(parse_snapshots(bronze, with_vehicles=False))
    poll = F.col("is_poll")
    late = poll & ~F.date_format("service_date", "yyyy_MM_dd").eqNullSafe(F.col("extract_date"))
    skew = poll & ~F.col("hr").eqNullSafe(F.date_format("polled_at", "HH:mm"))
    empty = poll & (F.col("l").isNull() | (F.size("l") == 0))
    return p.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~poll, F.lit(1))).alias("corrupt"),
        repeated_rows("doc").alias("repeated"),
        F.count(F.when(empty, F.lit(1))).alias("empty_polls"),
        F.count(F.when(late, F.lit(1))).alias("late_landed"),
        F.count(F.when(skew, F.lit(1))).alias("clock_skew"))


# Bodies as any JSON object: field names, and their values as text.
ANY_OBJECT = T.MapType(T.StringType(), T.StringType())


def classify_payload(parsed, body_col: str = "body"):
    """What a body parsed as `ANY_OBJECT` is: object with fields, empty object,
    malformed, other JSON; and whether it already carries a stamp."""
    fields = parsed["value"]
    kind = (F.when(~is_json(body_col, parsed), F.lit("malformed"))
            .when(fields.isNull(), F.lit("non_object"))
            .when(F.size(fields) == 0, F.lit("empty_object"))
            .otherwise(F.lit("object")))
    return kind, (kind == F.lit("object")) & F.map_contains_key(fields, F.lit("data_extracao"))


def payload_quality(payloads: DataFrame, zone: str = SAO_PAULO) -> DataFrame:
    """Per local receive day: payloads by kind, already-stamped ones and repeats."""
    kind, stamped = classify_payload(F.col("parsed"))
    payloads = payloads.select("*", F.explode(F.array(parsed_json("body", ANY_OBJECT))).alias("parsed"))
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone),
                                       F.col("received_at").cast("timestamp_ntz")))
    p = payloads.select(day.alias("day"), "body", kind.alias("kind"), stamped.alias("stamped"))
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("payloads"),
        *[F.count(F.when(F.col("kind") == F.lit(k), F.lit(1))).alias(n) for k, n in
          [("object", "objects"), ("empty_object", "empty_objects"), ("malformed", "malformed"),
           ("non_object", "non_objects")]],
        F.count(F.when(F.col("stamped"), F.lit(1))).alias("stamped"),
        repeated_rows("body").alias("repeated"))


def reported_vs_listed(bronze: DataFrame) -> DataFrame:
    """Line entries whose reported count is null or differs from the vehicles listed."""
    ln = F.col("ln")
    rows = polls(bronze).select("data_extracao", F.explode("l").alias("ln"))
    listed = F.coalesce(F.size(ln.getField("vs")), F.lit(0)).cast("bigint")
    out = rows.select("data_extracao", ln.getField("c").alias("line_code"), ln.getField("cl").alias("line_id"),
                      ln.getField("sl").alias("direction"), ln.getField("qv").alias("vehicle_count"),
                      F.when(ln.getField("vs").isNull(), F.lit(0).cast("bigint")).otherwise(listed).alias("listed"))
    return out.where(F.col("vehicle_count").isNull() | (F.col("vehicle_count") != F.col("listed")))


def stale_positions(positions: DataFrame, max_minutes: int = 4, zone: str = SAO_PAULO) -> DataFrame:
    """Positions captured more than `max_minutes` before the poll that
    reported them; the poll stamp is local time in `zone`."""
    poll_us = F.unix_micros(instant_of_local("polled_at", zone))
    cap_us = F.unix_micros(iso_instant("captured_at"))
    age = ((poll_us - cap_us) / F.lit(1_000_000)).cast("bigint")
    return (positions.withColumn("age_seconds", age)
            .where(F.col("age_seconds") > F.lit(60 * max_minutes))
            .select("service_date", "polled_at", "vehicle_id", "line_code", "captured_at", "age_seconds"))


def quarantine_reason(lat: str = "latitude", lon: str = "longitude", region=DEFAULT_REGION):
    """Why a position is unusable: missing, zero or outside the region; null if clean."""
    lat_min, lat_max, lon_min, lon_max = region
    la, lo = F.col(lat), F.col(lon)
    outside = ~la.between(lat_min, lat_max) | ~lo.between(lon_min, lon_max)
    return (F.when(la.isNull() | lo.isNull(), F.lit("missing"))
            .when((la == 0.0) & (lo == 0.0), F.lit("zero"))
            .when(outside, F.lit("outside")))


def quarantine_bad_positions(positions: DataFrame, region=DEFAULT_REGION) -> DataFrame:
    """Quarantined positions with their reason."""
    return (positions.withColumn("reason", quarantine_reason(region=region))
            .where(F.col("reason").isNotNull())
            .select("service_date", "polled_at", "vehicle_id", "line_code", "latitude", "longitude", "reason"))


def write_quarantine(positions: DataFrame, root: str, region=DEFAULT_REGION) -> tuple[str, str]:
    """Write clean and quarantined positions apart in one pass, as
    `status=clean` and `status=quarantined` folders under `root` (the
    quarantined rows keep their reason). Returns the two folders."""
    reason = quarantine_reason(region=region)
    status = F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    (positions.withColumn("reason", reason).withColumn("status", status)
     .hint("rebalance", "status").write.mode("overwrite").partitionBy("status").parquet(root))
    return f"{root.rstrip('/')}/status=clean", f"{root.rstrip('/')}/status=quarantined"


def clean_positions(positions: DataFrame, region=DEFAULT_REGION) -> DataFrame:
    """Positions with usable coordinates."""
    return positions.where(quarantine_reason(region=region).isNull())


def missed_polls(bronze: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Poll slots with no snapshot between each date's first and last covered slot."""
    stamps = (parse_snapshots(bronze, header_only=True).where(F.col("is_poll"))
              .select(parse_stamp("data_extracao").alias("t")).where(F.col("t").isNotNull()))
    secs = slot_minutes * 60
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    s = F.timestamp_diff("SECOND", epoch, F.col("t"))
    covered = stamps.select(F.to_date("t").alias("service_date"),
                            (F.floor(s / secs) * secs).cast("bigint").alias("slot_s")).distinct()
    bounds = covered.groupBy("service_date").agg(F.min("slot_s").alias("lo"), F.max("slot_s").alias("hi"))
    every = bounds.select("service_date", F.explode(F.sequence("lo", "hi", F.lit(secs).cast("bigint"))).alias("slot_s"))
    missing = every.join(covered, ["service_date", "slot_s"], "left_anti")
    as_time = F.timestamp_add("SECOND", F.col("slot_s"), epoch)
    return missing.select("service_date", F.date_format(as_time, "HH:mm").alias("slot"))


def polls_by_shift(bronze: DataFrame) -> DataFrame:
    """Parsed polls and their line entries per stamp date and feed-time shift."""
    p = with_poll_time(polls(bronze, with_vehicles=False))
    entries = F.coalesce(F.size("l"), F.lit(0))
    return (p.select("service_date", shift_of_day("hr").alias("shift"),
                     F.when(F.col("l").isNull(), F.lit(0)).otherwise(entries).alias("_n"))
            .groupBy("service_date", "shift")
            .agg(F.count(F.lit(1)).alias("polls"), F.sum("_n").cast("bigint").alias("line_entries")))


def registry_feed_lines(bronze: DataFrame) -> DataFrame:
    """Line entries of every poll, before any registry join."""
    return flatten_lines(polls(bronze, with_vehicles=False))
