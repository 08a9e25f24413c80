"""Every job with reference SQL returns the same rows as the SQL run in
DuckDB over the same tables, on the regular and the odd data."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import data_dir
from tests.rows import duck_rows, same_rows, spark_rows
from venuescope.plans import jobs
from venuescope.streaming import jobs as stream_jobs
from venuescope.plans.reference_sql import REFERENCE_SQL
from venuescope.sources.tables import EXTRA_SCHEMAS, INPUT_TABLES, table_path


def _duck(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in (*INPUT_TABLES, *EXTRA_SCHEMAS):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    con = _duck(folder)
    expected = duck_rows(con, REFERENCE_SQL[name])
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    got = spark_rows(job(spark, folder))
    ok, report = same_rows(got, expected)
    assert ok, f"{name} on {os.path.basename(folder)}: {report}"
