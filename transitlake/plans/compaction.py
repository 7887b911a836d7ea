"""Merges the many small files that streams leave in each service date into few large ones.

The stream's own files stay where they are, as its restarts and readers need
them. Compacted dates are written beside them and published in one step, with
the names of the stream's files that they replace; readers take the compacted
dates and whatever files the stream has added since."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.plans.versions import Held, complete_versions, date_text, newest_version, publish, read_dates, write_run
from transitlake.plans.versions import VERSION

FILE_BYTES = 128 << 20
SORTED_ROWS = 1 << 20           # a few hundred bytes each in memory


def files_not_merged(spark: SparkSession, streamed: str, root: str) -> list[str]:
    """Files that the stream has committed and no published version has taken in."""
    # told apart by their names, which Spark makes unique; how it spells a path differs by where it is asked
    files = spark.createDataFrame([(f, f.rpartition("/")[2]) for f in spark.read.parquet(streamed).inputFiles()], "path string, file string")
    versions = complete_versions(spark, root)
    if versions:
        runs = spark.read.schema(VERSION).parquet(*versions).select("run").distinct()
        merged = spark.read.schema("file string, run string").parquet(f"{root}/merged").join(runs, "run", "left_semi")
        files = files.join(merged, "file", "left_anti")
    return [r["path"] for r in files.collect()]


def current_parts(spark: SparkSession, streamed: str, root: str, schema: T.StructType) -> list[DataFrame]:
    """The table as it is: published dates, and newer files of the stream."""
    new = files_not_merged(spark, streamed, root)
    streamed_rows = [spark.read.schema(schema).option("basePath", streamed).parquet(*new)] if new else []
    return [read_dates(spark, root, schema, newest_version(spark, root)), *streamed_rows]


def read_compacted(spark: SparkSession, streamed: str, root: str, schema: T.StructType) -> DataFrame:
    """All rows of a streamed table, from few large files where they have been merged."""
    first, *more = (part.select(*schema.fieldNames()) for part in current_parts(spark, streamed, root, schema))
    return first.unionByName(more[0]) if more else first


def with_files(parts: list[DataFrame], schema: T.StructType) -> DataFrame:
    """Rows with the file that each comes from."""
    file = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).alias("file")
    stored = [part.select(*schema.fieldNames(), file) for part in parts if part.inputFiles()]
    out = stored[0] if stored else parts[0].withColumn("file", F.lit(None).cast("struct<path:string,bytes:bigint>"))
    return out.unionByName(stored[1]) if len(stored) > 1 else out


def date_stats(rows: DataFrame) -> dict:
    """Rows, files and bytes of each date."""
    per_file = rows.groupBy("service_date", "file").agg(F.count(F.lit(1)).alias("rows"))
    per_date = per_file.groupBy("service_date").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file.bytes").alias("bytes"))
    return {r["service_date"]: r for r in per_date.collect()}       # one row per date


def write_merged(rows: DataFrame, root: str) -> str:
    """Write rows of which each task has a single date, in the order in which they come; returns the run.

    Otherwise Spark sorts a task's rows by date first, which holds a whole file's rows in memory."""
    conf, name = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, "1")
    try:
        return write_run(rows, root)
    finally:
        conf.set(name, before)


def merge_files(rows: DataFrame, files: dict, most_rows: int, root: str, order: list[str]) -> str:
    """Write each date of `files` as that many files of equal shares of its rows; returns the run.

    A file can hold far more rows than fit in memory (`most_rows` in the
    largest), so its rows are sorted in parts of about SORTED_ROWS, which
    follow each other in the file."""
    spark, plan, total, parts = rows.sparkSession, [], 0, math.ceil(most_rows / SORTED_ROWS)
    for date, n in files.items():
        plan.append((date, total, n))
        total += n
    dates = F.broadcast(spark.createDataFrame(plan, "date date, first int, n int"))      # one row per date
    columns = [c for c in rows.columns if c != "file"]
    chosen = rows.join(dates, rows["service_date"].eqNullSafe(dates["date"]))
    share = F.pmod(F.xxhash64(*columns), F.col("n") * parts)
    in_parts = (chosen.repartitionById(total * parts, (F.col("first") * parts + share).cast("int"))
                .select(*columns).sortWithinPartitions("service_date", *order))
    # the file is told from the task that sorted the part: Spark drops a sort before a shuffle that doesn't depend on it
    run = write_merged(in_parts.withColumn("file", F.floor(F.spark_partition_id() / parts).cast("int"))
                       .repartitionById(total, "file").select(*columns), root)
    taken = chosen.select(F.substring_index("file.path", "/", -1).alias("file")).distinct()
    taken.write.parquet(f"{root}/merged/run={run}")
    return run


def compact(spark: SparkSession, streamed: str, root: str, schema: T.StructType, order: list[str],
            file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of every date that has more than it needs at `file_bytes` each.

    `streamed` is the stream's table, `root` the folder for its compacted
    dates. Returns (service_date, rows, files_before, files_after). A run that
    stops before it publishes changes nothing; a run without new files writes
    nothing. Dates shrink when merged, so what still has too many files is
    merged again, until every date has as few as it needs."""
    before = None
    while True:
        rows = with_files(current_parts(spark, streamed, root, schema), schema)
        stats = date_stats(rows)
        before = before or stats
        needed = {date: max(1, math.ceil(s["bytes"] / file_bytes)) for date, s in stats.items()}
        many = {date: n for date, n in needed.items() if stats[date]["files"] > n}
        if not many:
            break
        most_rows = max(math.ceil(stats[date]["rows"] / n) for date, n in many.items())
        run = merge_files(rows, many, most_rows, root, order)
        publish(spark, root, newest_version(spark, root) | {date_text(date): Held(run) for date in many})
    return spark.createDataFrame([(date, s["rows"], before[date]["files"], s["files"]) for date, s in stats.items()],
                                 "service_date date, rows bigint, files_before bigint, files_after bigint")
