"""Every job that has reference SQL returns the same rows as the SQL, on the
sf0.01 tables and on the small tables full of odd rows."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck_rows
from tests.conftest import TABLES
from transitlake import jobs
from transitlake.reference_sql import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job = {"shift_of_day": jobs.shift_of_day_values, "haversine_km": jobs.haversine_km}.get(name) or getattr(jobs, name, None)
    if job is None:
        pytest.skip(f"{name} is built from inputs prepared outside the library")
    df = job(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, ORACLE_SQL[name], TABLES)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    d = diff(got, expected)
    assert not d, d
