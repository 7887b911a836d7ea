"""Predicted arrivals are made for every running bus, from earlier reports
only, and beat always answering with the median."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from transitlake import jobs
from transitlake.operators import service

SINCE = "2024-04-10 18:00:00"


def test_predicted_arrivals_beat_the_median_and_use_no_later_rows(spark, sf001):
    positions = jobs.positions(spark, sf001).checkpoint()
    rows = service.terminus_eta(positions, SINCE).collect()
    assert len(rows) == service.with_departures(positions).where(F.col("polled_at") >= SINCE).count()
    assert all(r.predicted_minutes is not None and r.predicted_minutes >= 0 for r in rows)
    everything = service.terminus_eta(positions, "2000-01-01 00:00:00").where("actual_minutes is not null")
    past = [r.actual_minutes for r in everything.where(
        F.col("polled_at") + F.make_dt_interval(mins=F.col("actual_minutes").cast("int")) < F.lit(SINCE).cast("timestamp_ntz")).collect()]
    median = statistics.median(past)
    judged = [r for r in rows if r.actual_minutes is not None]
    error = statistics.mean(abs(r.actual_minutes - r.predicted_minutes) for r in judged)
    assert error < statistics.mean(abs(r.actual_minutes - median) for r in judged)
    early = positions.where(F.col("polled_at") < "2024-04-10 19:00:00")
    key = lambda r: (r.vehicle_id, r.line_code, r.direction, r.polled_at)
    later = {key(r): r.predicted_minutes for r in rows}
    assert all(later[key(r)] == r.predicted_minutes for r in service.terminus_eta(early, SINCE).collect())


def test_scan_keeps_corrupt_lines_apart(spark, tmp_path):
    from transitlake.operators import quality
    lines = spark.createDataFrame([("2024_04_10", '{"hr":"9:00"}'), ("2024_04_10", '{"hr":'), ("2024_04_10", '{"hr":')],
                                  "extract_date string, doc string")
    assert quality.write_scan(lines, f"{tmp_path}/scan").count() == 3
    assert [r.corrupt_record for r in spark.read.parquet(f"{tmp_path}/scan/status=corrupt").collect()] == ['{"hr":'] * 2
