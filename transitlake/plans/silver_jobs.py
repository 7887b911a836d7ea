"""Silver rebuilds: whole bronze to both silver tables, and rebuilds limited to
the service dates that new or late documents touch.

Both tables are Parquet partitioned by `service_date` and written with dynamic
partition overwrite, so a rebuild replaces exactly the dates it produces and
leaves every other date as it was; running it twice equals running it once.
Each date is rebalanced across tasks before writing, so a busy date becomes
several evenly sized files instead of one huge task.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.operators import silver
from transitlake.operators.consistency import row_differences
from transitlake.schemas import LINE_ACTIVITY, VEHICLE_POSITIONS
from transitlake.sources.bronze import read_bronze
from transitlake.sources.registry import read_registry


@dataclass
class SilverRun:
    """Outcome of a silver write."""
    activity_root: str
    positions_root: str
    unparseable_lines: int | None
    dates: list | None


def write_by_date(df: DataFrame, root: str, sort_cols=()) -> None:
    """Write rows partitioned by service_date, replacing only the dates present."""
    out = df.hint("rebalance", "service_date")
    if sort_cols:
        out = out.sortWithinPartitions("service_date", *sort_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("service_date").parquet(root))


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    """Line-activity silver table with its declared schema."""
    return spark.read.schema(LINE_ACTIVITY).parquet(root).select(*LINE_ACTIVITY.fieldNames())


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle-position silver table with its declared schema."""
    return spark.read.schema(VEHICLE_POSITIONS).parquet(root).select(*VEHICLE_POSITIONS.fieldNames())


def read_daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """All position datasets `<name>.parquet` of a folder as one history, each
    partitioned by service date; other entries are ignored. One scan covers
    them all, however many days there are, so the date comes from the path."""
    stored = VEHICLE_POSITIONS.fieldNames()[1:]
    rows = (spark.read.schema(T.StructType(VEHICLE_POSITIONS.fields[1:])).option("recursiveFileLookup", True)
            .parquet(f"{root.rstrip('/')}/*.parquet"))
    date = F.regexp_extract("_metadata.file_path", "/service_date=([^/]+)/", 1).try_cast("date")
    return rows.select(date.alias("service_date"), *stored)


def _only_dates(df: DataFrame, dates) -> DataFrame:
    if dates is None:
        return df
    return df.where(F.col("service_date").isin([F.lit(d).cast("date") for d in dates]))


def _unparseable(observed: Observation, bronze: DataFrame) -> int:
    """The observed number of documents that are no polls. A write without any row can end before it observes
    anything; the documents' headers are then counted."""
    try:
        return observed.get["unparseable"]
    except (PySparkException, Py4JError, KeyError):
        return silver.parse_snapshots(bronze, header_only=True).where(~F.col("is_poll")).count()


def build_silver(bronze: DataFrame, registry: DataFrame, activity_root: str, positions_root: str,
                 dates=None) -> SilverRun:
    """Write both silver tables from bronze rows; with `dates`, only those
    service dates are produced and replaced."""
    obs = Observation("bronze")
    parsed = silver.parse_snapshots(bronze, with_vehicles=False).observe(
        obs, F.count(F.when(~F.col("is_poll"), F.lit(1))).alias("unparseable"))
    lines = silver.with_poll_time(silver.flatten_lines(parsed.where(F.col("is_poll"))))
    activity = _only_dates(silver.join_registry(lines, registry).select(*silver.LINE_ACTIVITY_COLUMNS), dates)
    write_by_date(activity, activity_root, ["line_code", "polled_at"])
    positions = _only_dates(silver.vehicle_positions(bronze, registry), dates)
    write_by_date(positions, positions_root, ["line_code", "vehicle_id", "polled_at"])
    return SilverRun(activity_root, positions_root, _unparseable(obs, bronze),
                     None if dates is None else list(dates))


def table_root(silver_root: str, table: str) -> str:
    """Folder of one table inside a silver root written in one pass."""
    return f"{silver_root.rstrip('/')}/{silver.SILVER_TABLE_COLUMN}={table}"


def _partition_files(spark: SparkSession, silver_root: str, dates) -> dict[str, tuple]:
    """Each file with rows of `dates`, with its table and date."""
    try:
        rows = spark.read.parquet(silver_root)
    except AnalysisException:  # nothing is written there yet
        return {}
    held = _only_dates(rows, dates).select(silver.SILVER_TABLE_COLUMN, "service_date", F.col("_metadata.file_path").alias("file"))
    return {r["file"]: (r[0], r[1]) for r in held.distinct().collect()}


def _empty_partitions(spark: SparkSession, silver_root: str, partitions) -> None:
    """Replace table and date partitions that a rebuild gave no rows by empty ones."""
    for table, date in partitions:
        root = table_root(silver_root, table)
        columns = spark.read.parquet(root).drop("service_date").schema
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{root}/service_date={date}")


PART_BYTES = 16 << 20           # of shuffled rows that one task sorts; in memory they take about ten times as much
LINE_GROUPS = 8


@contextmanager
def parts_of(spark: SparkSession, size: int):
    """Let rebalanced tasks get `size` bytes of shuffled rows, or fewer if the session says so."""
    conf, name = spark.conf, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = conf.get(name)
    conf.set(name, str(min(size, spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before))))
    try:
        yield
    finally:
        conf.set(name, before)


def write_tables(rows: DataFrame, silver_root: str, mode: str = "overwrite") -> None:
    """Write rows of both silver tables as `table=<name>/service_date=<date>`,
    replacing only the partitions present or, with mode "append", adding to them.

    Spark splits a busy date between input tasks, but never what one of them
    gives it. Landed files hold a single day, so that can be a whole file's
    rows; the lines of a date are therefore dealt out in groups."""
    table = silver.SILVER_TABLE_COLUMN
    sorted_rows = (rows.withColumn("_lines", F.pmod(F.hash("line_code"), F.lit(LINE_GROUPS)))
                   .hint("rebalance", table, "service_date", "_lines")
                   .sortWithinPartitions(table, "service_date", "line_code", "vehicle_id", "polled_at").drop("_lines"))
    with parts_of(rows.sparkSession, PART_BYTES):
        (sorted_rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(table, "service_date").parquet(silver_root))


def build_silver_one_pass(bronze: DataFrame, registry: DataFrame, silver_root: str, dates=None) -> SilverRun:
    """Write both silver tables in one pass over bronze: each document is
    parsed once, its line entries and vehicles come out of one explode, and
    one write lays them out as `table=<name>/service_date=<date>` under
    `silver_root`, each table its own date-partitioned folder. With `dates`,
    only those dates are produced and replaced; one that has no rows any more is emptied."""
    obs = Observation("bronze")
    before = {} if dates is None else _partition_files(bronze.sparkSession, silver_root, dates)
    write_tables(_only_dates(silver.both_silver_tables(bronze, registry, obs), dates), silver_root)
    if before:
        left = _partition_files(bronze.sparkSession, silver_root, dates)
        _empty_partitions(bronze.sparkSession, silver_root, {before[f] for f in before.keys() & left.keys()})
    return SilverRun(table_root(silver_root, "line_activity"), table_root(silver_root, "vehicle_positions"),
                     _unparseable(obs, bronze), None if dates is None else list(dates))


def bronze_to_silver(spark: SparkSession, bronze_path: str, registry_path: str, silver_root: str,
                     bronze_format: str = "json", registry_format: str = "csv") -> SilverRun:
    """Rebuild both silver tables for every date in the given bronze, in one
    pass, under `silver_root` (see `build_silver_one_pass`)."""
    return build_silver_one_pass(read_bronze(spark, bronze_path, bronze_format),
                                 read_registry(spark, registry_path, registry_format), silver_root)


def folder_dates(bronze: DataFrame) -> DataFrame:
    """Which service dates each landing folder holds: distinct (extract_date,
    service_date) of its polls. Parsed from the poll headers only; small (one
    row per folder and date), kept beside bronze and appended on landing."""
    p = silver.with_poll_time(silver.polls(bronze, header_only=True))
    return p.select("extract_date", "service_date").where(F.col("service_date").isNotNull()).distinct()


def append_folder_dates(pairs: DataFrame, index_root: str) -> None:
    """Add folder/date pairs to the index."""
    pairs.select("extract_date", "service_date").write.mode("append").parquet(index_root)


def folders_without(spark: SparkSession, index_root: str, dates) -> list:
    """Indexed landing folders that hold none of `dates` (a short list: folders are days)."""
    idx = spark.read.schema("extract_date string, service_date date").parquet(index_root)
    wanted = F.col("service_date").isin([F.lit(d).cast("date") for d in dates])
    held = idx.groupBy("extract_date").agg(F.max(wanted).alias("held"))
    return [r[0] for r in held.where("extract_date is not null and not held").collect()]


def skip_folders(bronze: DataFrame, folders) -> DataFrame:
    """Bronze rows outside the given landing folders; on a folder-partitioned
    bronze this prunes the scan. Folders that no index knows are read."""
    return bronze.where(~F.col("extract_date").isin(list(folders)) | F.col("extract_date").isNull())


def dates_of(bronze: DataFrame) -> list:
    """Distinct non-null service dates of the polls in `bronze` (a short list:
    one entry per day)."""
    p = silver.with_poll_time(silver.polls(bronze, header_only=True))
    return [r[0] for r in p.select("service_date").where(F.col("service_date").isNotNull())
            .distinct().orderBy("service_date").collect()]


def rebuild_dates(bronze: DataFrame, registry: DataFrame, dates, silver_root: str) -> SilverRun:
    """Rebuild the given service dates from all of `bronze`; other dates stay."""
    if not dates:
        return SilverRun(table_root(silver_root, "line_activity"), table_root(silver_root, "vehicle_positions"),
                         None, [])
    return build_silver_one_pass(bronze, registry, silver_root, dates)


def reprocess_late_day(bronze: DataFrame, registry: DataFrame, folder: str, silver_root: str,
                       index_root: str | None = None) -> SilverRun:
    """After lines land late in `folder`, rebuild just the service dates its
    documents touch, from every bronze row of those dates. With the folder
    index, `folder` is indexed first and folders known to hold none of those
    dates are skipped."""
    late = bronze.where(F.col("extract_date") == F.lit(folder))
    touched = dates_of(late)
    if index_root is not None and touched:
        append_folder_dates(folder_dates(late), index_root)
        bronze = skip_folders(bronze, folders_without(bronze.sparkSession, index_root, touched))
    return rebuild_dates(bronze, registry, touched, silver_root)


def refresh(spark: SparkSession, payload_source: str, history: DataFrame, registry: DataFrame, landed_root: str,
            index_root: str, silver_root: str, checkpoint: str, zone: str = "America/Sao_Paulo",
            base_path: str | None = None) -> SilverRun:
    """The five-minute refresh: land the payload files that arrived since the
    last run under `landed_root`, then rebuild silver for the dates they touch.

    Both steps are streams with checkpoints of their own under `checkpoint`. A
    payload file lands once, however often its responses repeat earlier ones,
    and landed lines count as done only when their dates are rebuilt, so a run
    that stopped anywhere is completed by the next. The bronze is `history`
    (bronze kept elsewhere, possibly empty) plus everything under `landed_root`."""
    from transitlake.streaming.bronze_stream import read_stream_bronze, stream_bronze
    stream_bronze(spark, payload_source, landed_root, f"{checkpoint}/landing", zone, base_path=base_path).awaitTermination()
    rebuilt: set = set()

    def rebuild(lines: DataFrame, batch: int) -> None:
        new = lines.select("extract_date", F.col("value").alias("doc"))
        touched = dates_of(new)
        if touched:
            append_folder_dates(folder_dates(new), index_root)
            landed = read_stream_bronze(spark, landed_root).select("extract_date", "doc")
            others = folders_without(spark, index_root, touched)
            rebuild_dates(skip_folders(history.unionByName(landed), others), registry, touched, silver_root)
            rebuilt.update(touched)

    (spark.readStream.schema("value string, extract_date string").text(landed_root).writeStream.foreachBatch(rebuild)
     .option("checkpointLocation", f"{checkpoint}/silver").trigger(availableNow=True).start().awaitTermination())
    return SilverRun(table_root(silver_root, "line_activity"), table_root(silver_root, "vehicle_positions"), None, sorted(rebuilt))


ENTRY_BYTES = 85                # of a vehicle in a document; a line's entry is longer


def audit_silver(bronze: DataFrame, registry: DataFrame, silver_root: str) -> DataFrame:
    """Compare written silver with what the bronze gives: per table and date,
    rows due and found, missing and surplus."""
    due = silver.both_silver_tables(bronze, registry)
    found = bronze.sparkSession.read.schema(due.schema).parquet(silver_root)
    table = silver.SILVER_TABLE_COLUMN
    # told from the documents' length, as parsing them only to count would take as long as the audit
    entries = (bronze.agg(F.sum(F.octet_length("doc"))).first()[0] or 0) // ENTRY_BYTES
    rows = 2 * max(entries, found.count())
    return row_differences(due, found, [table, "service_date"], rows).withColumnRenamed(table, "table_name")
