"""Registry building: extract attributes from stored pages for every schedule
route that has no registry row yet; append complete rows to the registry and
report the failures apart, without stopping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import silver
from transitlake.operators.gtfs import pending_routes
from transitlake.operators.registry import DEFAULT_FIELD_IDS, clean_registry, disputed_lines, latest_pages, page_attributes
from transitlake.plans.silver_jobs import read_activity, table_root, write_tables
from transitlake.schemas import REGISTRY_WIRE_COLUMNS
from transitlake.sources.registry import CSV_OPTIONS, read_registry


def extract_pending(routes: DataFrame, registry: DataFrame, pages: DataFrame, ids=DEFAULT_FIELD_IDS) -> DataFrame:
    """One row per pending route: LINHA, CODIGO_AREA, CONSOCIO, EMPRESA and
    status 'ok' when all three were found, else 'failed' (also without a page)."""
    pending = pending_routes(routes, registry)
    latest = latest_pages(pages.join(pending, pages["line_code"] == pending["route_id"], "left_semi"))
    joined = pending.join(latest, pending["route_id"] == latest["line_code"], "left")
    attrs = page_attributes(F.col("html"), ids, ["CODIGO_AREA", "CONSOCIO", "EMPRESA"])
    out = joined.select(F.col("route_id").alias("LINHA"), attrs.alias("a")).select("LINHA", "a.*")
    complete = F.col("CODIGO_AREA").isNotNull() & F.col("CONSOCIO").isNotNull() & F.col("EMPRESA").isNotNull()
    return out.withColumn("status", F.when(complete, F.lit("ok")).otherwise(F.lit("failed")))


def build_registry(routes: DataFrame, registry: DataFrame, pages: DataFrame, registry_root: str,
                   failures_root: str, ids=DEFAULT_FIELD_IDS) -> DataFrame:
    """Extract, append 'ok' rows as CSV shards with a header and no index
    column, write failed routes apart, and return all rows with their status.
    The extraction runs once: its result is checkpointed before both writes."""
    result = extract_pending(routes, registry, pages, ids).checkpoint()
    (result.where(F.col("status") == "ok").select(*REGISTRY_WIRE_COLUMNS)
     .write.mode("append").options(**CSV_OPTIONS).csv(registry_root))
    (result.where(F.col("status") == "failed").select("LINHA")
     .write.mode("append").option("header", True).csv(failures_root))
    return result


def backfill_new_lines(bronze: DataFrame, routes: DataFrame, pages: DataFrame, registry_root: str,
                       silver_root: str) -> DataFrame:
    """Add the lines that stored pages bring to the registry, with their whole
    past in `bronze` to both silver tables; returns their line activity.

    Only files are added. Rows come first and the registry last, so after a
    run that stopped, the next finds the same lines new and adds just the rows
    that are still missing. Once they are registered, a run adds nothing."""
    spark = bronze.sparkSession
    found = extract_pending(routes, read_registry(spark, registry_root), pages)
    new = found.where(F.col("status") == "ok").select(*REGISTRY_WIRE_COLUMNS).checkpoint()
    due = silver.both_silver_tables(bronze, new)
    held = spark.read.schema(due.schema).parquet(silver_root).select(*due.columns)
    write_tables(due.exceptAll(held.join(new, held["line_code"] == new["LINHA"], "left_semi")), silver_root, "append")
    new.write.mode("append").options(**CSV_OPTIONS).csv(registry_root)
    activity = read_activity(spark, table_root(silver_root, "line_activity"))
    return activity.join(new, activity["line_code"] == new["LINHA"], "left_semi")


def merge_registry_shards(spark: SparkSession, shards_root: str, registry_root: str) -> DataFrame:
    """Merge registry shards of different layouts into one registry without
    index columns, text unchanged; returns it read back."""
    read_registry(spark, shards_root).write.options(**CSV_OPTIONS).csv(registry_root)
    return read_registry(spark, registry_root)


def changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Line codes whose registry rows differ, repeats included."""
    before, after = (r.where("LINHA is not null").select(*REGISTRY_WIRE_COLUMNS) for r in (before, after))
    return before.exceptAll(after).unionByName(after.exceptAll(before)).select(F.col("LINHA").alias("changed")).distinct()


def correct_registry(bronze: DataFrame, registry: DataFrame, pages: DataFrame, silver_root: str, registry_root: str, disputes_root: str,
                     corrected_root: str) -> DataFrame:
    """Give every line one registry row, and the silver tables the rows that follow from it; returns the clean registry.

    The registry and the lines with attributes in dispute are written as CSV.
    The silver tables are written anew under `corrected_root`: rows of lines
    whose registry rows changed are made again from bronze, all others are
    copied as they are. The old tables stay, so a run that stops loses nothing."""
    spark = bronze.sparkSession
    clean = clean_registry(registry, pages).checkpoint()
    changed = changed_lines(registry, clean).checkpoint()
    due = silver.both_silver_tables(bronze, clean.join(changed, F.col("LINHA") == F.col("changed"), "left_semi"))
    held = spark.read.schema(due.schema).parquet(silver_root).select(*due.columns)
    write_tables(held.join(changed, F.col("line_code") == F.col("changed"), "left_anti").unionByName(due), corrected_root)
    disputed_lines(registry, clean).select(*REGISTRY_WIRE_COLUMNS).write.options(**CSV_OPTIONS).csv(disputes_root)
    clean.select(*REGISTRY_WIRE_COLUMNS).write.options(**CSV_OPTIONS).csv(registry_root)
    return clean
