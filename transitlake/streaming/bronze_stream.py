"""Streaming landing of raw feed responses into bronze JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.landing import SAO_PAULO, stamp_payloads
from transitlake.schemas import PAYLOADS


def payload_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None,
                   base_path: str | None = None) -> DataFrame:
    """Raw payload files (Parquet with body, received_at) under a folder or
    glob, as a stream."""
    reader = spark.readStream.schema(PAYLOADS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def stream_bronze(spark: SparkSession, source: str, bronze_root: str, checkpoint: str,
                  zone: str = SAO_PAULO, available_now: bool = True,
                  processing_time: str = "5 minutes", files_per_trigger: int | None = None,
                  base_path: str | None = None):
    """Stamp arriving payloads and append them as JSON lines under the
    extract_date folder of their receive day. Returns the started query."""
    landed = stamp_payloads(payload_stream(spark, source, files_per_trigger, base_path), zone)
    writer = (landed.select("doc", "extract_date").writeStream.format("text")
              .partitionBy("extract_date").option("path", bronze_root)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Committed landed lines as (extract_date, data_extracao, doc)."""
    raw = spark.read.text(bronze_root)
    return raw.select(F.col("extract_date").cast("string").alias("extract_date"),
                      F.from_json("value", "data_extracao string")["data_extracao"].alias("data_extracao"),
                      F.col("value").alias("doc"))
