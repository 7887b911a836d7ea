"""Live views fed by the silver streams: windowed fleet counts and each
vehicle's latest position.

Both are foreachBatch sinks with no streaming state. Fleet windows append
each micro-batch's partial counts under a partition named by the batch id, so
a replayed batch overwrites its own partition instead of adding again; the
view sums the partials, so a late file simply adds to its own windows. Latest
positions are a table of one row per vehicle, of which each batch writes a new
version; old versions are left to retention.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.schemas import LINE_ACTIVITY, VEHICLE_POSITIONS
from transitlake.operators.tracks import TRACK_ORDER
from transitlake.plans.workspace import hadoop_glob

LATEST_COLUMNS = ["vehicle_id", "polled_at", "captured_at", "line_code", "latitude", "longitude"]
# The stored table also keeps line_id, which the order of reports needs.
_STORED = LATEST_COLUMNS + ["line_id"]
LATEST_TABLE = T.StructType([VEHICLE_POSITIONS[c] for c in _STORED])


def silver_stream(spark: SparkSession, root: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A silver table written by a streaming sink, read as a stream."""
    schema = LINE_ACTIVITY if table == "line_activity" else VEHICLE_POSITIONS
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(root)


def window_partials(activity: DataFrame, minutes: int = 15) -> DataFrame:
    """Observations and rows per line and window of poll time."""
    w = F.window("polled_at", f"{minutes} minutes")
    return (activity.where(F.col("line_code").isNotNull() & F.col("polled_at").isNotNull())
            .groupBy(w.alias("w"), "line_code")
            .agg(F.sum("vehicle_count").alias("observations"), F.count(F.lit(1)).alias("rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "line_code", "observations", "rows"))


WINDOW_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("line_code", T.StringType()), T.StructField("observations", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("batch_id", T.LongType())])


def write_window_partials(batch: DataFrame, batch_id: int, partials_root: str, minutes: int = 15) -> None:
    """Write one micro-batch's partial counts under its batch-id partition,
    replacing that partition if the batch is replayed."""
    (window_partials(batch, minutes).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(partials_root))


def stream_fleet_windows(spark: SparkSession, activity_root: str, partials_root: str, checkpoint: str,
                         minutes: int = 15, available_now: bool = True, processing_time: str = "5 minutes",
                         files_per_trigger: int | None = None):
    """Start the windowed-count stream over streamed line activity."""
    # an empty table to read until the first activity arrives, unless one exists
    spark.createDataFrame([], WINDOW_PARTIALS).write.mode("ignore").partitionBy("batch_id").parquet(partials_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_window_partials(batch, batch_id, partials_root, minutes)

    w = (silver_stream(spark, activity_root, "line_activity", files_per_trigger).writeStream
         .foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


WINDOW_TOTALS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("line_code", T.StringType()), T.StructField("observations", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("upto", T.LongType())])


def _sum_partials(df: DataFrame) -> DataFrame:
    return (df.groupBy("window_start", "window_end", "line_code")
            .agg(F.sum("observations").alias("observations"), F.sum("rows").alias("rows")))


def _latest_compaction(spark: SparkSession, compacted_root: str):
    totals = spark.read.schema(WINDOW_TOTALS).parquet(compacted_root)
    upto = totals.agg(F.max("upto")).first()[0]
    return totals, upto


def compact_fleet_windows(spark: SparkSession, partials_root: str, compacted_root: str, upto_batch: int) -> None:
    """Fold the partials of batches up to `upto_batch` into running totals
    under `compacted_root` (partition `upto=<batch>`), starting from the
    latest earlier compaction, so readers no longer scan old partials.
    Nothing is deleted; old partials can be expired by retention."""
    spark.createDataFrame([], WINDOW_TOTALS).write.mode("ignore").partitionBy("upto").parquet(compacted_root)
    totals, prev = _latest_compaction(spark, compacted_root)
    parts = spark.read.parquet(partials_root).where(F.col("batch_id") <= F.lit(upto_batch))
    base = None
    if prev is not None:
        parts = parts.where(F.col("batch_id") > F.lit(prev))
        base = totals.where(F.col("upto") == F.lit(prev)).drop("upto")
    cols = ["window_start", "window_end", "line_code", "observations", "rows"]
    merged = parts.select(*cols) if base is None else base.select(*cols).unionByName(parts.select(*cols))
    (_sum_partials(merged).withColumn("upto", F.lit(upto_batch).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto")
     .parquet(compacted_root))


def fleet_windows(spark: SparkSession, partials_root: str, compacted_root: str | None = None) -> DataFrame:
    """The current windowed counts: the latest compaction (if any) plus the
    partials of later batches, summed."""
    p = spark.read.schema(WINDOW_PARTIALS).parquet(partials_root)
    cols = ["window_start", "window_end", "line_code", "observations", "rows"]
    merged = p.select(*cols)
    if compacted_root is not None:
        totals, upto = _latest_compaction(spark, compacted_root)
        if upto is not None:
            merged = (totals.where(F.col("upto") == F.lit(upto)).select(*cols)
                      .unionByName(p.where(F.col("batch_id") > F.lit(upto)).select(*cols)))
    return (_sum_partials(merged)
            .select("window_start", "window_end", "line_code",
                    F.coalesce("observations", F.lit(0).cast("bigint")).alias("observations"), "rows"))


def _latest(df: DataFrame) -> DataFrame:
    order = F.struct(*[F.col(c) for c in TRACK_ORDER])
    last = F.max_by(F.struct(*[F.col(c) for c in _STORED[1:]]), order)
    return (df.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(last.alias("p"))
            .select("vehicle_id", *[F.col(f"p.{c}").alias(c) for c in _STORED[1:]]))


def _versions(spark: SparkSession, table_root: str) -> list[str]:
    """The complete versions of the latest-position table, oldest first. A version counts once its write has ended."""
    done = hadoop_glob(spark, f"{table_root}/version=*/_SUCCESS")
    return sorted(path.rpartition("/")[0] for path in done)


def merge_latest(spark: SparkSession, batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Merge one batch of positions into the latest-position table, as a new
    version of it: one row per vehicle, a small table whatever the history.
    Readers keep the version before until the new one is complete. A replayed
    batch starts from the same version as the first time."""
    name = f"version={batch_id:012d}"
    before = [v for v in _versions(spark, table_root) if v.rpartition("/")[2] < name]
    rows = batch.select(*_STORED)
    if before:
        rows = rows.unionByName(spark.read.schema(LATEST_TABLE).parquet(before[-1]))
    _latest(rows).write.parquet(f"{table_root}/{name}-{uuid.uuid4().hex}")


def stream_latest_positions(spark: SparkSession, positions_root: str, table_root: str, checkpoint: str,
                            available_now: bool = True, processing_time: str = "1 minute",
                            files_per_trigger: int | None = None):
    """Start the latest-position upsert stream over streamed positions."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, batch_id, table_root)

    w = (silver_stream(spark, positions_root, "vehicle_positions", files_per_trigger).writeStream
         .foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def latest_positions(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest-position table in its newest complete version; empty before the first."""
    versions = _versions(spark, table_root)
    table = spark.read.schema(LATEST_TABLE).parquet(versions[-1]) if versions else spark.createDataFrame([], LATEST_TABLE)
    return table.select(*LATEST_COLUMNS)
