"""Shared fixtures: one local Spark session, the table folders named by
TEST_DATA_DIR, and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["bronze_snapshots", "feed_payloads", "line_registry", "line_pages", "gtfs_routes",
          "gtfs_trips", "gtfs_shapes"]


def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    s = (SparkSession.builder.master("local[4]").appName("transitlake-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(scratch)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    d = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if not os.path.isdir(d):
        d = os.path.join(data_dir(), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-rows table folder next to the scale folders")
    return d
