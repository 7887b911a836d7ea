"""The next-day forecast, trained on all days but the last, beats the
no-history forecast on the held-out last day."""

from __future__ import annotations

from pyspark.sql import functions as F

from transitlake import jobs
from transitlake.operators import forecast


def test_forecast_held_out_day(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    act = jobs.activity(spark, root)
    daily = forecast.daily_line_shift(act)
    last = daily.agg(F.max("service_date")).first()[0]
    prev = daily.where(F.col("service_date") < F.lit(last)).agg(F.max("service_date")).first()[0]
    pred = forecast.fleet_forecast(act, as_of=prev)
    assert pred.where(F.col("forecast_date") != F.lit(last)).count() == 0
    actual = daily.where(F.col("service_date") == F.lit(last))
    joined = actual.join(pred, ["line_code", "shift"]).collect()
    assert joined, "the held-out day shares lines and shifts with the history"
    mae = sum(abs(r.forecast_observations - r.observations) for r in joined) / len(joined)
    mae_zero = sum(abs(r.observations) for r in joined) / len(joined)
    assert mae < mae_zero
