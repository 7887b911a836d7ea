"""The scraped line registry: CSV shards with a header row naming LINHA,
CODIGO_AREA, CONSOCIO and EMPRESA, after any number of unnamed index columns.

Columns are selected by header name, never by position, and kept as text: area
codes compare as text and leading zeros matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.schemas import REGISTRY_WIRE_COLUMNS


def select_registry(raw: DataFrame) -> DataFrame:
    """Keep the named registry columns as strings, dropping index columns."""
    return raw.select(*[F.col(c).cast("string").alias(c) for c in REGISTRY_WIRE_COLUMNS])


# How registry CSV is written and read: quotes double inside quoted text, values keep
# their white space, and only an unquoted empty value is null.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_shards(spark: SparkSession, path: str) -> DataFrame:
    """CSV shards that may differ in their index columns: files are grouped by
    their header line, and each group is read with its own. Values may hold
    line breaks."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("line"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    headers = first.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    if not headers:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in REGISTRY_WIRE_COLUMNS))
    # no text holds the null character, so no value is mistaken for a missing one
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=False, nullValue="\0")
    return reduce(DataFrame.unionByName, [select_registry(reader.csv(h["files"])) for h in headers])


def read_registry(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read registry rows with wire names. CSV is read with its header and no
    type inference; a Parquet copy is read as is."""
    if fmt == "csv":
        raw = read_csv_shards(spark, path)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown registry format {fmt!r}")
    return select_registry(raw)


def read_csv_uri(spark: SparkSession, uri: str, header: bool = False,
                 infer_schema: bool = True) -> DataFrame:
    """Read CSV from any Hadoop-compatible URI (s3a://, gs://, abfss://, file://).
    Credentials and endpoints come from the cluster's Hadoop configuration."""
    return (spark.read.option("header", header).option("inferSchema", infer_schema)
            .csv(uri))


def read_line_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored registry pages: `(line_code, fetched_at, html)` rows."""
    return spark.read.parquet(path).select("line_code", "fetched_at", "html")
