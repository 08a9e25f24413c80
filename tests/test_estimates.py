"""Estimating queries checked against exact answers computed in DuckDB from
the reference SQL of the area-venue pairs, and table shapes against the
Parquet footers."""

from __future__ import annotations

import bisect

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from venuescope.plans import jobs
from venuescope.plans.reference_sql import RADIUS_VENUE_SEARCH
from venuescope.sources.tables import INPUT_TABLES, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def pairs_sql(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    con.sql(f"CREATE TABLE pairs AS {RADIUS_VENUE_SEARCH}")
    return con


def test_distinct_categories_within_five_percent(spark, folder, pairs_sql):
    exact = dict(pairs_sql.sql(
        "SELECT borough, count(DISTINCT venue_category) FROM pairs GROUP BY borough").fetchall())
    got = {r.borough: r.n_categories_est for r in jobs.approx_distinct_categories_by_borough(spark, folder).collect()}
    assert set(got) == set(exact)
    for borough, n in exact.items():
        assert abs(got[borough] - n) <= max(1, round(0.05 * n)), (borough, got[borough], n)


def test_distance_quantiles_within_one_percent_of_rank(spark, folder, pairs_sql):
    rows = pairs_sql.sql("SELECT borough, distance_m FROM pairs").fetchall()
    by_borough: dict = {}
    for borough, d in rows:
        by_borough.setdefault(borough, []).append(d)
    got = {r.borough: r for r in jobs.approx_distance_quantiles(spark, folder).collect()}
    assert set(got) == set(by_borough)
    for borough, values in by_borough.items():
        values.sort()
        n = len(values)
        row = got[borough]
        assert row.n_pairs == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (borough, q, est, lo, hi, n)


def test_top_categories_bounds(spark, folder, pairs_sql):
    exact = dict(pairs_sql.sql(
        "SELECT venue_category, count(*) FROM pairs WHERE venue_category IS NOT NULL GROUP BY 1").fetchall())
    got = {r.venue_category: r.count_est for r in jobs.approx_top_categories(spark, folder).collect()}
    assert len(got) == min(10, len(exact))
    for category, est in got.items():
        assert abs(est - exact[category]) <= 0.01 * exact[category]
    if len(exact) >= 10:
        tenth = sorted(exact.values(), reverse=True)[9]
        must = {c for c, n in exact.items() if n > 1.02 * tenth}
        assert must <= set(got)


def test_table_shapes_match_parquet_footers(spark, folder):
    got = {r.table_name: (r.n_rows, r.n_columns) for r in jobs.table_shapes(spark, folder).collect()}
    for name in INPUT_TABLES:
        meta = pq.ParquetFile(table_path(folder, name))
        assert got[name.lower()] == (meta.metadata.num_rows, len(meta.schema_arrow)), name
