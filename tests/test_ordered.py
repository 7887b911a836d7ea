"""The chunked ordered scan equals a plain window, also when one key holds
most rows and many rows tie. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import normalise
from transitlake.operators.ordered import ordered_scan


def _rows():
    rnd = random.Random(7)
    base = dt.datetime(2024, 4, 10, 18, 0)
    out = []
    for poll in range(40):
        t = base + dt.timedelta(minutes=5 * poll + rnd.choice([0, 0, 45]))
        for k in range(60 if poll % 3 else 5):          # one hot key, many rows per poll
            out.append((0, t, rnd.choice([1, 2, 3]), rnd.choice([1.0, 2.0, None]), rnd.choice([0, 1])))
        out.append((1 + poll % 4, t, 1, float(poll), 1))   # a few ordinary keys
    return out


def test_chunked_scan_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k long, t timestamp_ntz, a long, v double, flag int").repartition(7)
    got = ordered_scan(df, ["k"], "t", ["a", "v"], ["v"], ["flag"]).select("k", "t", "a", "v", "seq", "prev_v", "run_flag")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("a").asc_nulls_first(),
                                        F.col("v").asc_nulls_first())
    want = df.select("k", "t", "a", "v", F.row_number().over(w).cast("bigint").alias("seq"),
                     F.lag("v").over(w).alias("prev_v"), F.sum("flag").over(w).alias("run_flag"))
    # rows tied in the whole order may swap seq and prev_v; compare what is tie-invariant exactly
    tie_free = ["k", "t", "a", "v", "run_flag"]
    assert normalise(got.select(*tie_free).collect()) == normalise(want.select(*tie_free).collect())
    assert normalise(got.select("k", "seq").collect()) == normalise(want.select("k", "seq").collect())

    def prev_by_group(d):
        return normalise(d.groupBy("k", "t", "a", "v").agg(
            F.sort_array(F.collect_list(F.coalesce("prev_v", F.lit(-1.0)))).alias("p")).collect())
    assert prev_by_group(got) == prev_by_group(want)


def test_steps_parse_each_poll_once(spark, sf001):
    """Both sides of the join that stitches chunks read one shuffle."""
    from transitlake import jobs
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (jobs.step_distance, jobs.speed_outliers, jobs.approx_step_quantiles, jobs.bus_bunching):
            plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
            assert plan.count("from_json(") == 1 and "ReusedExchange" in plan, job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
