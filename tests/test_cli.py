"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

import tempfile

from tests.compare import normalise
from transitlake import jobs
from transitlake.__main__ import main


def test_runner_writes_job_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["fleet_by_line", sf001, "--param", "shift=Tarde", "--out", out])
    got = spark.read.parquet(out).collect()
    assert normalise(got) == normalise(jobs.fleet_by_line(spark, sf001, shift="Tarde").collect())
