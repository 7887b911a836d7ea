"""Vehicles that stop reporting while the feed goes on, as a stream.

What a vehicle has reported is kept as stretches: from a first to a last poll,
with no silence longer than the limit in between. A report inside a stretch
changes nothing, so stretches are all that has to be remembered, and merging
them gives the same result in any order and however often a batch is repeated.
A late report that fills a silence joins two stretches, and its alert is gone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions import ntz_epoch_seconds
from transitlake.operators import silver
from transitlake.plans.workspace import hadoop_glob
from transitlake.streaming.silver_stream import bronze_stream

# The feed's own polls are kept as the stretch of a vehicle without an id.
STRETCHES = "vehicle_id bigint, since timestamp_ntz, until timestamp_ntz, line_code string"


def reports(bronze: DataFrame) -> DataFrame:
    """Each report as a stretch of its own, and each poll as one of the feed."""
    polls = silver.with_poll_time(silver.polls(bronze)).where("polled_at is not null")
    nobody = F.struct(F.lit(None).cast("bigint").alias("vehicle_id"), F.lit(None).cast("string").alias("line_code"))
    seen = F.flatten(F.transform(F.coalesce("l", F.array()), lambda line: F.transform(
        F.coalesce(line["vs"], F.array()), lambda v: F.struct(v["p"].alias("vehicle_id"), line["c"].alias("line_code")))))
    return (polls.select("polled_at", F.explode(F.array_distinct(F.concat(F.array(nobody), F.filter(seen, lambda r: r["vehicle_id"].isNotNull())))).alias("r"))
            .select("r.vehicle_id", F.col("polled_at").alias("since"), F.col("polled_at").alias("until"), "r.line_code"))


def merged_stretches(stretches: DataFrame, minutes: int) -> DataFrame:
    """Join stretches of a vehicle that overlap or lie at most `minutes` apart. The line is that of the last poll, the smallest if several."""
    by_start = Window.partitionBy("vehicle_id").orderBy("since", "until")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    apart = ntz_epoch_seconds("since") - ntz_epoch_seconds(F.max("until").over(before)) > 60 * minutes
    numbered = stretches.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("n", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.struct((-ntz_epoch_seconds("until")).alias("at"), F.col("line_code").isNull().alias("unknown"), F.col("line_code").alias("line_code"))
    return (numbered.groupBy("vehicle_id", "n").agg(F.min("since").alias("since"), F.max("until").alias("until"), F.min(last)["line_code"].alias("line_code"))
            .drop("n"))


def complete_states(spark: SparkSession, root: str) -> list[str]:
    """Stored states whose write has ended, oldest first."""
    return sorted(path.rpartition("/")[0] for path in hadoop_glob(spark, f"{root}/batch=*/_SUCCESS"))


def remember(batch: DataFrame, batch_id: int, root: str, minutes: int) -> None:
    """Merge one batch of bronze rows into the stored stretches, as a new state that readers see once it is complete."""
    spark, name = batch.sparkSession, f"batch={batch_id:012d}"
    earlier = [s for s in complete_states(spark, root) if s.rpartition("/")[2] < name]
    polled = reports(batch).groupBy("vehicle_id", "since", "until").agg(F.min("line_code").alias("line_code"))
    new = merged_stretches(polled, minutes)
    known = new.unionByName(spark.read.schema(STRETCHES).parquet(earlier[-1])) if earlier else new
    merged_stretches(known, minutes).write.parquet(f"{root}/{name}-{uuid.uuid4().hex}")


def stream_silent_vehicles(spark: SparkSession, source: str, root: str, checkpoint: str, minutes: int = 30, fmt: str = "parquet",
                           available_now: bool = True, processing_time: str = "5 minutes", files_per_trigger: int | None = None,
                           base_path: str | None = None):
    """Start following landed bronze files; `silent_vehicles` gives the alerts at any time."""
    writer = (bronze_stream(spark, source, fmt, files_per_trigger, base_path).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: remember(batch, batch_id, root, minutes)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def silent_vehicles(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """(vehicle_id, last_polled_at, line_code, returned_at) of every silence of more than `minutes`; returned_at is null while it lasts."""
    states = complete_states(spark, root)
    stretches = spark.read.schema(STRETCHES).parquet(states[-1]) if states else spark.createDataFrame([], STRETCHES)
    feed = stretches.where("vehicle_id is null").agg(F.max("until").alias("latest"))       # one row
    following = F.lead("since").over(Window.partitionBy("vehicle_id").orderBy("since"))
    return (stretches.where("vehicle_id is not null").withColumn("returned_at", following).join(F.broadcast(feed))
            .where(ntz_epoch_seconds("latest") - ntz_epoch_seconds("until") > 60 * minutes)
            .select("vehicle_id", F.col("until").alias("last_polled_at"), "line_code", "returned_at"))
