"""Raw feed responses: `(body, received_at)` rows as the poller got them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.schemas import PAYLOADS


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read stored payloads with their declared schema."""
    return spark.read.schema(PAYLOADS).parquet(path)
