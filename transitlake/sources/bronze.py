"""Landed bronze snapshots: one raw JSON document per poll, with its landing
folder `extract_date`.

Bronze is kept as text so that nothing the feed sends is lost; parsing with
the declared schema happens in `transitlake.operators.silver`. Two storage
layouts are supported: JSON Lines files under `extract_date=YYYY_MM_DD`
folders (what the landing jobs write) and a columnar table of
`(extract_date, doc)` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.schemas import BRONZE


def read_bronze_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines bronze under `path` (a root with extract_date folders, one
    folder, or a glob). Each line is one document; the folder name gives
    `extract_date` when present."""
    raw = spark.read.option("recursiveFileLookup", "false").text(path)
    cols = [F.col("value").alias("doc")]
    if "extract_date" in raw.columns:
        cols.insert(0, F.col("extract_date").cast("string").alias("extract_date"))
    else:
        cols.insert(0, F.lit(None).cast("string").alias("extract_date"))
    return raw.select(*cols)


def read_bronze_table(spark: SparkSession, path: str) -> DataFrame:
    """Columnar bronze: a Parquet dataset of `(extract_date, doc)` rows."""
    return spark.read.schema(BRONZE).parquet(path)


def read_bronze(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Bronze in either layout: `fmt` is `parquet` for the columnar table or
    `json` for JSON Lines files."""
    if fmt == "parquet":
        return read_bronze_table(spark, path)
    if fmt in ("json", "jsonl", "text"):
        return read_bronze_lines(spark, path)
    raise ValueError(f"unknown bronze format {fmt!r}")
