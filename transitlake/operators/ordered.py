"""Previous-row values, row numbers and running sums over ordered groups,
safe for hot keys.

A plain window partitioned by a key sends every row of that key to one task;
if one key held a large share of all rows (a vehicle id reused by many buses,
a default id), that task would hold it all. Here the order's leading column
(the poll time) cuts each key into hours: rows are windowed per (key, hour),
and a summary of one row per (key, hour) — its row count, running-sum total
and last values — is windowed per key. Joining the two gives each row its
global row number, running sum and previous row, equal to the plain window's
under any partitioning.

Rows travel packed in one column, so both sides of that join read the same
shuffle, and what comes before it runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEFORE_ALL_HOURS = -(1 << 62)      # the chunk of rows without a time, which come first


def _chunk_summary(rows: DataFrame, keys: list[str], order, values: list[str], sums: list[str]) -> DataFrame:
    """One row per (key, chunk): the rows and sums before it and the values of
    the last row before it."""
    row = F.col("_row")
    per_chunk = rows.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("_row", F.struct(*order)).alias("_last"),
        *[F.sum(row[s]).alias(f"_total_{s}") for s in sums])
    across = Window.partitionBy(*keys).orderBy("_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(
        *keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.lag(F.col("_last")[v]).over(across).alias(f"_before_{v}") for v in values],
        *[F.coalesce(F.sum(f"_total_{s}").over(before), F.lit(0)).alias(f"_base_{s}") for s in sums])


def ordered_scan(df: DataFrame, keys: list[str], time: str, within: list[str],
                 values: list[str] = (), sums: list[str] = ()) -> DataFrame:
    """Within each group of `keys` (never null), ordered by the timestamp
    `time` then the columns `within` (all ascending, nulls first), add
    `seq` (row number from 1), `prev_<v>` (value on the previous row, null on
    the first) for each of `values`, and `run_<s>` (running sum including the
    row) for each of `sums`. Among rows tied in the whole order, any may come first."""
    row = F.col("_row")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour = F.coalesce(F.timestamp_diff("HOUR", epoch, F.col(time).cast("timestamp_ntz")), F.lit(BEFORE_ALL_HOURS))
    rows = df.select(*keys, hour.alias("_chunk"), F.struct(*df.columns).alias("_row")).repartition(*keys, "_chunk")
    order = [row[c] for c in [time, *within]]
    local = Window.partitionBy(*keys, "_chunk").orderBy(*[c.asc_nulls_first() for c in order])
    # the default frame of a sum runs to the last row tied with the current one, so
    # rows equal in the whole order get equal sums whatever their tie order
    scanned = rows.select("*", F.row_number().over(local).alias("_place"), F.lag("_row").over(local).alias("_previous"),
                          *[F.sum(row[s]).over(local).alias(f"_sum_{s}") for s in sums])
    joined = scanned.join(_chunk_summary(rows, keys, order, list(values), list(sums)), [*keys, "_chunk"])
    return joined.select(
        *[row[c].alias(c) for c in df.columns], (F.col("_offset") + F.col("_place")).cast("bigint").alias("seq"),
        *[F.when(F.col("_place") == 1, F.col(f"_before_{v}")).otherwise(F.col("_previous")[v]).alias(f"prev_{v}") for v in values],
        *[(F.col(f"_base_{s}") + F.col(f"_sum_{s}")).alias(f"run_{s}") for s in sums])
