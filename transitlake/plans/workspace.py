"""Where jobs put intermediate and output data when the caller gives no path:
a fresh folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job `name`."""
    return f"{checkpoint_root(spark)}/transitlake/{name}/{uuid.uuid4().hex}"


def hadoop_glob(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern on any file system Spark can reach; none if the folder is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return [f.getPath().toString() for f in found or []]
