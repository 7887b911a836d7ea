"""Streaming silver: both silver tables kept current as bronze files arrive.

One streaming query and checkpoint per table, each a stream-static join of
parsed snapshots with the registry, appending Parquet partitioned by
service_date. A late file adds rows to its own date. Rows already written are
not restated when the registry changes later (a batch rebuild does that).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import silver
from transitlake.schemas import BRONZE


def bronze_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                  files_per_trigger: int | None = None, base_path: str | None = None,
                  parse_partitions: int | None = None) -> DataFrame:
    """Immutable bronze files as a stream of (extract_date, doc): Parquet
    tables of that shape, or JSON Lines text files. With `parse_partitions`,
    each micro-batch is dealt round-robin over that many tasks before
    parsing, for sources made of a few large unsplittable row groups."""
    reader = spark.readStream
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "parquet":
        out = reader.schema(BRONZE).parquet(source)
    else:
        raw = reader.text(source)
        out = raw.select(F.lit(None).cast("string").alias("extract_date"), F.col("value").alias("doc"))
    return out.repartition(parse_partitions) if parse_partitions else out


def _start(df: DataFrame, root: str, checkpoint: str, available_now: bool, processing_time: str):
    w = (df.writeStream.format("parquet").partitionBy("service_date").option("path", root)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def stream_silver(spark: SparkSession, source: str, registry: DataFrame, activity_root: str,
                  positions_root: str, checkpoint_root: str, fmt: str = "parquet",
                  available_now: bool = True, processing_time: str = "5 minutes",
                  files_per_trigger: int | None = None, base_path: str | None = None,
                  parse_partitions: int | None = None):
    """Start the two silver streams; returns (activity_query, positions_query)."""
    reg = registry.cache()

    def source_rows():
        return bronze_stream(spark, source, fmt, files_per_trigger, base_path, parse_partitions)
    act = silver.line_activity(source_rows(), reg)
    pos = silver.vehicle_positions(source_rows(), reg)
    q1 = _start(act, activity_root, f"{checkpoint_root}/line_activity", available_now, processing_time)
    q2 = _start(pos, positions_root, f"{checkpoint_root}/vehicle_positions", available_now, processing_time)
    return q1, q2
