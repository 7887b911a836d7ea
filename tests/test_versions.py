"""Compaction and stored summaries: rows stay, stopped runs change nothing, only changed dates are read."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter, defaultdict

import pytest

from tests.compare import normalise
from transitlake.plans import compaction, summaries, versions
from transitlake.schemas import LINE_ACTIVITY, VEHICLE_POSITIONS

ORDER = ["line_code", "polled_at"]
DAYS = [dt.date(2024, 4, 9), dt.date(2024, 4, 10), None]


def activity(spark, day, lines, count=1):
    """Made-up line activity; one row in three repeats another."""
    polled = day and dt.datetime.combine(day, dt.time(18))
    return spark.createDataFrame([(day, polled, "18:00", f"L{i - i % 3 // 2}", 7, "A", "B", count, "1", "C", None) for i in lines], LINE_ACTIVITY)


def stream_to(df, path, files):
    df.repartition(files).write.mode("append").partitionBy("service_date").parquet(path)


def data_files(root):
    return set(glob.glob(f"{root}/data/**/*.parquet", recursive=True))


def compact(spark, root, **options):
    return {r.service_date: r for r in compaction.compact(spark, f"{root}/streamed", f"{root}/merged", LINE_ACTIVITY, ORDER, **options).collect()}


def current(spark, root):
    return normalise(compaction.read_compacted(spark, f"{root}/streamed", f"{root}/merged", LINE_ACTIVITY).collect())


def test_compaction_keeps_every_row(spark, tmp_path):
    root = str(tmp_path)
    rows = [activity(spark, day, range(40)) for day in DAYS]
    want = sum((normalise(r.collect()) for r in rows), Counter())
    for r in rows:
        stream_to(r, f"{root}/streamed", 5)
    first = compact(spark, root)
    assert {d: (r.rows, r.files_before, r.files_after) for d, r in first.items()} == {d: (40, 5, 1) for d in DAYS}
    assert current(spark, root) == want
    files = data_files(f"{root}/merged")
    again = compact(spark, root)
    assert data_files(f"{root}/merged") == files and all(r.files_before == r.files_after == 1 for r in again.values())

    late = activity(spark, DAYS[0], range(7), count=5)         # the stream adds to a compacted date
    stream_to(late, f"{root}/streamed", 2)
    want += normalise(late.collect())
    assert current(spark, root) == want
    assert compact(spark, root)[DAYS[0]].files_after == 1
    assert current(spark, root) == want


def test_large_dates_keep_several_files(spark, tmp_path):
    root = str(tmp_path)
    stream_to(activity(spark, DAYS[0], range(3000)), f"{root}/streamed", 12)
    size = sum(len(open(f, "rb").read()) for f in glob.glob(f"{root}/streamed/**/*.parquet", recursive=True))
    done = compact(spark, root, file_bytes=size // 6)[DAYS[0]]
    assert 1 < done.files_after <= 6 and done.rows == 3000
    files = data_files(f"{root}/merged")
    compact(spark, root, file_bytes=size // 6)
    assert data_files(f"{root}/merged") == files


def test_a_large_file_is_sorted_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "SORTED_ROWS", 500, raising=False)
    root = str(tmp_path)
    stream_to(activity(spark, DAYS[0], range(3000)).unionByName(activity(spark, DAYS[2], range(9))), f"{root}/streamed", 12)
    want = current(spark, root)
    assert {d: r.files_after for d, r in compact(spark, root).items()} == {DAYS[0]: 1, DAYS[2]: 1}
    assert current(spark, root) == want
    file, = glob.glob(f"{root}/merged/data/*/service_date={DAYS[0]}/*.parquet")
    lines = [r.line_code for r in spark.read.parquet(file).coalesce(1).select("line_code").collect()]
    assert sum(a > b for a, b in zip(lines, lines[1:])) == 5        # six sorted parts; none holds all rows


def test_a_compaction_that_stops_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    stream_to(activity(spark, DAYS[0], range(30)), f"{root}/streamed", 4)
    want = current(spark, root)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        compact(spark, root)
    assert current(spark, root) == want
    monkeypatch.undo()
    compact(spark, root)
    assert current(spark, root) == want


def rebuild(spark, path, day, rows):
    rows.drop("service_date").write.mode("overwrite").parquet(f"{path}/service_date={versions.date_text(day)}")


def whole_totals(spark, path):
    return normalise(summaries.observation_totals(spark.read.schema(LINE_ACTIVITY).parquet(path)).where("total is not null").collect())


def test_totals_follow_corrected_dates(spark, tmp_path, monkeypatch):
    silver, root = f"{tmp_path}/silver", f"{tmp_path}/totals"
    for day in DAYS:
        rebuild(spark, silver, day, activity(spark, day, range(6)))
    stored = lambda: normalise(summaries.stored_totals(spark, root).where("total is not null").collect())
    assert all(r.old_total is None for r in summaries.refresh_totals(spark, silver, root).collect())
    assert stored() == whole_totals(spark, silver)
    assert summaries.refresh_totals(spark, silver, root).count() == 0

    untouched = versions.newest_version(spark, root)[str(DAYS[1])]
    rebuild(spark, silver, DAYS[0], activity(spark, DAYS[0], range(3), count=4))       # fewer lines, larger counts
    rebuild(spark, silver, DAYS[2], activity(spark, DAYS[2], range(0)))                # emptied
    monkeypatch.setattr(versions, "publish", lambda *_: None)                          # as if the run stopped
    stopped = normalise(summaries.refresh_totals(spark, silver, root).collect())
    monkeypatch.undo()
    changes = summaries.refresh_totals(spark, silver, root).collect()
    assert normalise(changes) == stopped
    by_line = {(r.service_date, r.line_code): (r.old_total, r.new_total) for r in changes}
    assert by_line == {(DAYS[0], "L0"): (1, 4), (DAYS[0], "L1"): (2, 8), (DAYS[0], "L3"): (1, None), (DAYS[0], "L4"): (2, None),
                       **{(None, k): (v, None) for k, v in {"L0": 1, "L1": 2, "L3": 1, "L4": 2}.items()}}
    assert stored() == whole_totals(spark, silver)
    assert versions.newest_version(spark, root)[str(DAYS[1])] == untouched
    assert summaries.refresh_totals(spark, silver, root).count() == 0


def test_vehicles_over_periods_are_close_to_exact(spark, tmp_path):
    positions, root = f"{tmp_path}/positions", f"{tmp_path}/vehicles"
    seen = defaultdict(set)
    for at, first in [(0, 0), (1, 1000), (9, 1500)]:
        day = dt.date(2024, 4, 1) + dt.timedelta(at)
        rows = [(day, None, None, "L", 1, 1, v, None, None, None, area, None, None) for v in range(first, first + 2000) for area in ("1", None)]
        rows += [(day, None, None, "L", 1, 1, None, None, None, None, "9", None, None)]
        rebuild(spark, positions, day, spark.createDataFrame(rows, VEHICLE_POSITIONS))
        for r in rows:
            seen[day, r[10]].add(r[6])
    summaries.refresh_area_vehicles(spark, positions, root)
    got = {(r.service_date, r.days, r.area_code): r.vehicles for r in summaries.fleet_over_periods(spark, root).collect()}
    want = defaultdict(set)
    for end, _ in seen:
        for days in (2, 7, 30):
            for (day, area), ids in seen.items():
                if 0 <= (end - day).days < days:
                    want[end, days, area] |= ids - {None}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in want.items())
