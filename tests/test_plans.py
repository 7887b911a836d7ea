"""Physical plans: date filters prune silver partitions, the registry join is
a broadcast, and Python runs only where page parsing needs it."""

from __future__ import annotations

import tempfile

import pytest

from transitlake import jobs
from transitlake.operators import fleet
from transitlake.plans import silver_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver_roots(spark, sf001):
    out = tempfile.mkdtemp(prefix="plans-")
    silver_jobs.build_silver(jobs.bronze(spark, sf001), jobs.registry(spark, sf001), f"{out}/a", f"{out}/p")
    return f"{out}/a", f"{out}/p"


def test_report_on_silver_prunes_partitions(spark, silver_roots):
    act = silver_jobs.read_activity(spark, silver_roots[0])
    df = fleet.fleet_by_date_area(act, "2024-04-10", "Noite")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(service_date" in text and "2024-04-10" in text
    assert "ReadSchema: struct<api_time:string,vehicle_count:bigint,area_code:string>" in text


def test_registry_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(jobs.activity(spark, sf001))
    assert "SortMergeJoin" not in _plan(jobs.positions(spark, sf001))


@pytest.mark.parametrize("name", ["fleet_by_date_area", "enrich_positions", "step_distance", "track_points",
                                  "bus_bunching", "snapshot_quality", "payload_quality", "route_length"])
def test_no_python_in_core_jobs(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_page_extraction_is_arrow_batched(spark, sf001):
    plan = _plan(jobs.extract_line_attributes(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
