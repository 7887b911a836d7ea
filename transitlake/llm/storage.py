"""Intermediate tables and binary files in the cluster's shared folder.

Long jobs cut their lineage by writing a table and reading it back: the files
outlive any executor, and the shuffle data behind them can go at once."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their own shuffle files when they end."""
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def saved(df: DataFrame, path: str) -> DataFrame:
    """`df` written to the unused folder `path` and read back from there."""
    spark = df.sparkSession
    with shuffles_dropped(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds `path` (a URI or an absolute path), and the path within it."""
    return pafs.FileSystem.from_uri(path)


def write_file(folder: str, name: str, parts: Iterable[bytes]) -> str:
    """Write the parts as one new file in `folder` and return its path.

    The name gets a random end, so a task that runs twice never writes to the
    same file. Readers learn from the rows that the successful run returned
    which files count."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    fs, inner = file_system(path)
    fs.create_dir(inner.rpartition("/")[0], recursive=True)
    with fs.open_output_stream(inner) as out:
        for part in parts:
            out.write(part)
    return path


def mapped_array(path: str, dtype: type) -> np.ndarray:
    """A file's numbers, memory-mapped. From a store that can't be mapped, the file is first copied to this machine."""
    fs, inner = file_system(path)
    if not isinstance(fs, pafs.LocalFileSystem):
        with fs.open_input_stream(inner) as remote, tempfile.NamedTemporaryFile() as local:
            while part := remote.read(1 << 24):
                local.write(part)
            local.flush()
            return np.memmap(local.name, dtype, "r") if os.path.getsize(local.name) else np.empty(0, dtype)
    return np.memmap(inner, dtype, "r") if os.path.getsize(inner) else np.empty(0, dtype)
