"""A folder of tables, one `<name>.parquet` dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table `name` inside the folder `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def table_glob(root: str, name: str) -> str:
    """A glob naming table `name` whether it is stored as one file or as a
    folder of files. File stream sources take a folder or a glob, never a
    single file, so streams over a table read it through this pattern with
    `root` as their base path."""
    return f"{root.rstrip('/')}/{name}.parque[t]"
