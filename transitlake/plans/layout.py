"""The data-lake layout: line activity by year/month/day/shift, ordered by line
inside files, and positions the same way ordered by line and vehicle.

Line and vehicle are sort keys inside files rather than folders: a folder per
line or vehicle would make millions of tiny files. Parquet min/max statistics
on the sorted columns still let readers skip row groups by line or vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions import shift_of_day
from transitlake.operators import silver
from transitlake.schemas import LINE_ACTIVITY, VEHICLE_POSITIONS

HIERARCHY = ["year", "month", "day", "shift"]


def with_hierarchy(df: DataFrame) -> DataFrame:
    """Add year, month, day of service_date and the shift of api_time."""
    return df.select("*", F.year("service_date").alias("year"), F.month("service_date").alias("month"),
                     F.dayofmonth("service_date").alias("day"), shift_of_day("api_time").alias("shift"))


def _write(df: DataFrame, root: str, sort_cols) -> None:
    (with_hierarchy(df).hint("rebalance", *HIERARCHY).sortWithinPartitions(*HIERARCHY, *sort_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*HIERARCHY).parquet(root))


def write_hierarchy_one_pass(bronze: DataFrame, registry: DataFrame, root: str) -> tuple[str, str]:
    """Write both tables in the layout from one parse of bronze, in one job:
    `table=<name>/year=/month=/day=/shift=` under `root`, rows ordered by line
    (and vehicle) inside files. Returns the activity and positions folders."""
    rows = with_hierarchy(silver.both_silver_tables(bronze, registry))
    (rows.hint("rebalance", silver.SILVER_TABLE_COLUMN, *HIERARCHY)
     .sortWithinPartitions(silver.SILVER_TABLE_COLUMN, *HIERARCHY, "line_code", "vehicle_id", "polled_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(silver.SILVER_TABLE_COLUMN, *HIERARCHY).parquet(root))
    base = root.rstrip("/")
    return (f"{base}/{silver.SILVER_TABLE_COLUMN}=line_activity",
            f"{base}/{silver.SILVER_TABLE_COLUMN}=vehicle_positions")


def _schema(base: T.StructType) -> T.StructType:
    return T.StructType(list(base.fields) + [
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("shift", T.StringType())])


def write_hierarchy(activity: DataFrame, positions: DataFrame, activity_root: str, positions_root: str) -> None:
    """Write both tables in the hierarchical layout."""
    _write(activity, activity_root, ["line_code", "polled_at"])
    _write(positions, positions_root, ["line_code", "vehicle_id", "polled_at"])


def read_hierarchy_activity(spark: SparkSession, root: str) -> DataFrame:
    """Line activity read back from the layout, with the four layout columns."""
    s = _schema(LINE_ACTIVITY)
    return spark.read.schema(s).parquet(root).select(*s.fieldNames())


def read_hierarchy_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions read back from the layout, with the four layout columns."""
    s = _schema(VEHICLE_POSITIONS)
    return spark.read.schema(s).parquet(root).select(*s.fieldNames())
