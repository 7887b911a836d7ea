"""Tables that are replaced date by date, each change becoming visible in one step.

New rows of some dates go to a folder of their own, `data/run=<id>`. Then one
small file under `versions/` says, for each date, which run holds it. Readers
follow the newest complete version, so a run that stops early changes nothing,
and readers that have begun keep what they see. Nothing is deleted: runs that
no version names any more are left to the storage's retention rules."""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.plans.workspace import hadoop_glob

NULL_DATE = "__HIVE_DEFAULT_PARTITION__"        # how Spark names the folder of rows without a date
VERSION = "service_date string, run string, made_from string"


@dataclass(frozen=True)
class Held:
    """Where the rows of one date are, and what they were made from."""
    run: str | None
    made_from: str | None = None


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all versions whose write has ended, oldest first."""
    return sorted(path.rpartition("/")[0] for path in hadoop_glob(spark, f"{root}/versions/*/_SUCCESS"))


def newest_version(spark: SparkSession, root: str) -> dict[str, Held]:
    """Each date of the newest version, as its folder names it; empty before the first version."""
    versions = complete_versions(spark, root)
    rows = spark.read.schema(VERSION).parquet(versions[-1]).collect() if versions else []       # one row per date
    return {r["service_date"]: Held(r["run"], r["made_from"]) for r in rows}


def publish(spark: SparkSession, root: str, dates: dict[str, Held]) -> None:
    """Make `dates` the newest version."""
    number = len(complete_versions(spark, root))
    rows = [(date, held.run, held.made_from) for date, held in dates.items()]
    spark.createDataFrame(rows, VERSION).coalesce(1).write.parquet(f"{root}/versions/{number:08d}-{uuid.uuid4().hex}")


def date_text(date) -> str:
    """A date as its folder names it."""
    return NULL_DATE if date is None else str(date)


def write_run(rows: DataFrame, root: str) -> str:
    """Write rows by service_date as a new run, which nobody reads until it is published; returns its id."""
    run = uuid.uuid4().hex
    rows.write.partitionBy("service_date").parquet(f"{root}/data/run={run}")
    return run


def read_dates(spark: SparkSession, root: str, schema: T.StructType, dates: dict[str, Held]) -> DataFrame:
    """The rows of some dates of a version. Dates that a run gave no rows are empty."""
    runs = {held.run for held in dates.values() if held.run}
    there = {path for run in runs for path in hadoop_glob(spark, f"{root}/data/run={run}/service_date=*")}
    wanted = {(f"run={held.run}", f"service_date={date}") for date, held in dates.items()}
    paths = sorted(path for path in there if tuple(path.split("/")[-2:]) in wanted)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*paths).select(*schema.fieldNames())


def files_by_date(spark: SparkSession, path: str) -> dict[str, str]:
    """A digest of the file names of each date of a table partitioned by service_date; a rewritten date has another."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:       # nothing is written there yet
        return {}
    names = defaultdict(list)
    for file in files:
        names[unquote(file.rpartition("/service_date=")[2].partition("/")[0])].append(file.rpartition("/")[2])
    return {date: hashlib.sha256("\n".join(sorted(n)).encode()).hexdigest() for date, n in names.items()}


def on_dates(dates) -> Column:
    """Whether service_date is one of the dates, given as their folders name them."""
    known = F.col("service_date").cast("string").isin([d for d in dates if d != NULL_DATE])
    return F.coalesce(known, F.lit(NULL_DATE in dates))


@dataclass
class Refresh:
    """What a refresh has replaced: the dates, and their rows before and after."""
    dates: dict[str, Held]
    before: DataFrame
    after: DataFrame


def refresh_derived(spark: SparkSession, source: str, source_schema: T.StructType, root: str, schema: T.StructType,
                    derive: Callable[[DataFrame], DataFrame], note: Callable[[DataFrame, DataFrame], None] | None = None) -> Refresh:
    """Bring a table derived date by date from another up to date.

    Only dates whose files changed since the last refresh are read and
    replaced; dates that the source has lost become empty. `note(before, after)`
    runs before the new version is published."""
    held, files = newest_version(spark, root), files_by_date(spark, source)
    changed = {d for d in held.keys() | files.keys() if (held[d].made_from if d in held else None) != files.get(d)}
    before = {d: held[d] for d in changed if d in held}
    after = dict.fromkeys(changed, Held(None))
    if changed:
        rows = spark.read.schema(source_schema).parquet(source).where(on_dates(changed))
        run = write_run(derive(rows).select(*schema.fieldNames()), root)
        after = {d: Held(run, files.get(d)) for d in changed}
    result = Refresh(after, read_dates(spark, root, schema, before), read_dates(spark, root, schema, after))
    if note:
        note(result.before, result.after)
    if changed:
        publish(spark, root, held | after)
    return result
