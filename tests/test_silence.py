"""Silent vehicles: the same alerts in any order of arrival, after a restart and as by definition. Rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from tests.compare import normalise
from transitlake.streaming.silence import silent_vehicles, stream_silent_vehicles

START = dt.datetime(2024, 4, 10, 6)


def document(at, seen):
    lines = [{"c": line, "vs": [{"p": v}]} for v, line in seen] or None
    return json.dumps({"hr": "x", "data_extracao": at.strftime("%Y-%m-%d %H:%M"), "l": lines})


def expected(polls, minutes=30):
    latest, want = max(t for t, _ in polls), []
    for v in {v for _, seen in polls for v, _ in seen if v is not None}:
        times = sorted({t for t, seen in polls if v in {x for x, _ in seen}})
        for t, after in zip(times, [*times[1:], None]):
            if (after or latest) - t > dt.timedelta(minutes=minutes):
                want.append((v, t, min((line for u, seen in polls if u == t for x, line in seen if x == v and line), default=None), after))
    return normalise(want)


def test_alerts_equal_the_definition_in_any_order(spark, tmp_path):
    r = random.Random(5)
    polls = []
    for i in range(60):
        seen = [(v, r.choice(["A", "B", None])) for v in (1, 2, 3, None) if r.random() < 0.3 for _ in range(r.choice([1, 2]))]
        polls += [(START + dt.timedelta(minutes=5 * i), seen)] * r.choice([1, 1, 2])
    r.shuffle(polls)
    source, state, checkpoint = (f"{tmp_path}/{n}" for n in ("bronze", "stretches", "checkpoint"))
    arrived = []
    for part in range(4):               # each run restarts from the checkpoint and finds new files
        new = polls[part::4]
        rows = [("f", document(*p)) for p in new] + [("f", '{"data_extracao":"unreadable","l":[{"c":"A","vs":[{"p":1}]}]}'), ("f", "{")]
        spark.createDataFrame(rows, "extract_date string, doc string").repartition(2).write.mode("append").parquet(source)
        stream_silent_vehicles(spark, source, state, checkpoint, files_per_trigger=1).awaitTermination()
        arrived += new
        assert normalise(silent_vehicles(spark, state).collect()) == expected(arrived)
    stream_silent_vehicles(spark, source, state, checkpoint).awaitTermination()
    assert normalise(silent_vehicles(spark, state).collect()) == expected(polls)


def test_no_alerts_before_the_first_poll(spark, tmp_path):
    assert silent_vehicles(spark, f"{tmp_path}/none").count() == 0
