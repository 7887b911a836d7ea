"""Streams fed file by file, stopped and restarted from their checkpoints,
end with exactly the rows of the batch jobs."""

from __future__ import annotations

import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from transitlake import jobs
from transitlake.operators import silver, tracks
from transitlake.plans import landing, silver_jobs
from transitlake.streaming import bronze_stream, silver_stream, views


def _split(df, folder: str, parts: int) -> list[str]:
    """Write `df` as `parts` separate Parquet folders; returns their paths."""
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths, source: str, upto: int) -> None:
    """Make the first `upto` parts visible in the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(source, f"{i}-{f}")):
                os.link(os.path.join(p, f), os.path.join(source, f"{i}-{f}"))


@pytest.fixture(scope="module")
def work():
    return tempfile.mkdtemp(prefix="stream-")


def test_stream_silver_restart_equals_batch(spark, sf001, work):
    bronze = jobs.bronze(spark, sf001)
    reg = jobs.registry(spark, sf001)
    parts = _split(bronze, os.path.join(work, "bronze_parts"), 4)
    src, out = os.path.join(work, "bronze_src"), os.path.join(work, "silver")
    for upto in (2, 4, 4):   # two files, a restart with two more, a restart with nothing new
        _feed(parts, src, upto)
        for q in silver_stream.stream_silver(spark, src, reg, f"{out}/a", f"{out}/p", f"{out}/ck",
                                             files_per_trigger=1):
            q.awaitTermination()
    got_a = silver_jobs.read_activity(spark, f"{out}/a").collect()
    got_p = silver_jobs.read_positions(spark, f"{out}/p").collect()
    assert normalise(got_a) == normalise(silver.line_activity(bronze, reg).collect())
    assert normalise(got_p) == normalise(silver.vehicle_positions(bronze, reg).collect())


def test_views_over_streamed_silver(spark, sf001, work):
    out = os.path.join(work, "silver")
    if not os.path.isdir(f"{out}/a"):
        pytest.skip("needs the streamed silver tables")
    for _ in range(2):   # the second run finds nothing new and must change nothing
        views.stream_latest_positions(spark, f"{out}/p", f"{work}/latest", f"{work}/ck_latest",
                                      files_per_trigger=1).awaitTermination()
        views.stream_fleet_windows(spark, f"{out}/a", f"{work}/windows", f"{work}/ck_windows",
                                   files_per_trigger=1).awaitTermination()
    pos = jobs.positions(spark, sf001)
    assert normalise(views.latest_positions(spark, f"{work}/latest").collect()) == \
        normalise(tracks.latest_vehicle_position(pos).collect())
    batch = views.window_partials(jobs.activity(spark, sf001)).select(
        "window_start", "window_end", "line_code",
        F.coalesce("observations", F.lit(0).cast("bigint")).alias("observations"), "rows")
    assert normalise(views.fleet_windows(spark, f"{work}/windows").collect()) == normalise(batch.collect())


def test_stream_bronze_restart_equals_landing(spark, sf001, work):
    payloads = jobs.payloads(spark, sf001)
    parts = _split(payloads, os.path.join(work, "payload_parts"), 3)
    src, out = os.path.join(work, "payload_src"), os.path.join(work, "bronze_stream")
    for upto in (1, 3, 3):
        _feed(parts, src, upto)
        bronze_stream.stream_bronze(spark, src, f"{out}/bronze", f"{out}/ck", files_per_trigger=1).awaitTermination()
    got = bronze_stream.read_stream_bronze(spark, f"{out}/bronze").collect()
    want = landing.stamp_payloads(payloads).collect()

    def parsed(rows):
        return sorted((r.extract_date, r.data_extracao, json.dumps(json.loads(r.doc), sort_keys=True)) for r in rows)
    assert parsed(got) == parsed(want)


def test_foreach_batch_sinks_ignore_a_replayed_batch(spark, sf001, work):
    """A batch applied twice (as after a restart between writing and
    committing) leaves both view tables as they were after the first time."""
    pos = jobs.positions(spark, sf001)
    half = pos.where(F.col("vehicle_id") % 2 == 0)
    rest = pos.where(F.col("vehicle_id") % 2 == 1)
    latest_root = os.path.join(work, "replay_latest")
    assert views.latest_positions(spark, latest_root).count() == 0
    views.merge_latest(spark, half, 0, latest_root)
    views.merge_latest(spark, rest, 1, latest_root)
    once = normalise(views.latest_positions(spark, latest_root).collect())
    views.merge_latest(spark, rest, 1, latest_root)
    # a version whose write was cut short is not read
    half.limit(1).write.parquet(f"{latest_root}/version=000000000002-unfinished")
    os.remove(f"{latest_root}/version=000000000002-unfinished/_SUCCESS")
    assert normalise(views.latest_positions(spark, latest_root).collect()) == once
    assert once == normalise(tracks.latest_vehicle_position(pos).collect())

    act = jobs.activity(spark, sf001)
    windows_root = os.path.join(work, "replay_windows")
    for batch_id, part in ((0, act.where(F.col("line_id") % 2 == 0)), (1, act.where(F.col("line_id") % 2 == 1)),
                           (1, act.where(F.col("line_id") % 2 == 1))):
        views.write_window_partials(part, batch_id, windows_root)
    batch = views.window_partials(act).select(
        "window_start", "window_end", "line_code",
        F.coalesce("observations", F.lit(0).cast("bigint")).alias("observations"), "rows")
    assert normalise(views.fleet_windows(spark, windows_root).collect()) == normalise(batch.collect())


def test_compacted_windows_equal_uncompacted(spark, sf001, work):
    act = jobs.activity(spark, sf001)
    root, compacted = os.path.join(work, "compact_partials"), os.path.join(work, "compacted")
    for batch_id in range(4):
        views.write_window_partials(act.where(F.pmod(F.col("line_id"), F.lit(4)) == batch_id), batch_id, root)
    want = normalise(views.fleet_windows(spark, root).collect())
    views.compact_fleet_windows(spark, root, compacted, 1)
    assert normalise(views.fleet_windows(spark, root, compacted).collect()) == want
    views.compact_fleet_windows(spark, root, compacted, 3)
    assert normalise(views.fleet_windows(spark, root, compacted).collect()) == want


def test_fleet_windows_are_empty_before_any_activity(spark, work):
    source = os.path.join(work, "no_activity")
    os.makedirs(source)
    views.stream_fleet_windows(spark, source, f"{work}/no_windows", f"{work}/ck_no_windows").awaitTermination()
    assert views.fleet_windows(spark, f"{work}/no_windows").count() == 0


def test_silver_stream_stopped_midway_equals_batch(spark, sf001, work):
    """Both queries are stopped while files are still waiting, then started again."""
    bronze, reg = jobs.bronze(spark, sf001), jobs.registry(spark, sf001)
    src, out = os.path.join(work, "stopped_src"), os.path.join(work, "stopped")
    _feed(_split(bronze, os.path.join(work, "stopped_parts"), 6), src, 6)
    start = lambda: silver_stream.stream_silver(spark, src, reg, f"{out}/a", f"{out}/p", f"{out}/ck", files_per_trigger=1)
    running = start()
    while not any(q.recentProgress for q in running) and any(q.isActive for q in running):
        time.sleep(0.05)
    for q in running:
        q.stop()
    for q in start():
        q.awaitTermination()
    assert normalise(silver_jobs.read_activity(spark, f"{out}/a").collect()) == normalise(silver.line_activity(bronze, reg).collect())
    assert normalise(silver_jobs.read_positions(spark, f"{out}/p").collect()) == normalise(silver.vehicle_positions(bronze, reg).collect())
