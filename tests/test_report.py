"""The whole-run report: its manifest matches the written outputs, and the
written tables agree with the separate jobs and with reference SQL."""

from __future__ import annotations

import json
import os
import tempfile

import duckdb
import pytest

from tests.rows import duck_rows, same_rows, spark_rows
from venuescope.plans import jobs
from venuescope.plans.reference_sql import RADIUS_VENUE_SEARCH
from venuescope.plans.report import site_selection_report
from venuescope.sources.tables import INPUT_TABLES, Tables, table_path

OUTPUTS = [
    "areas", "venues_current", "area_venues", "area_category_profiles", "area_top_categories",
    "kmeans_area_labels", "segments", "competitor_density", "restaurant_density", "competitor_areas",
    "competitors_by_cluster", "site_recommendation", "area_point_layer", "cluster_point_layer",
    "competitor_overlay_layer",
]


@pytest.fixture(scope="module")
def report(spark, odd_dir):
    folder = os.path.join(tempfile.mkdtemp(prefix="report-test-"), "run")
    return site_selection_report(Tables(spark, odd_dir), folder)


def test_manifest_lists_every_output_with_its_row_count(spark, report):
    manifest = report.manifest().orderBy("position").collect()
    assert [r.output for r in manifest] == OUTPUTS
    for row in manifest:
        assert row.path.startswith(report.folder)
        scan = spark.read.parquet(row.path) if row.format == "parquet" else spark.read.text(row.path)
        assert row.rows == scan.count()


def test_written_pairs_match_reference_sql(spark, report, odd_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(odd_dir, name)}')")
    pairs = spark.read.parquet(os.path.join(report.folder, "area_venues"))
    ok, diff = same_rows(spark_rows(pairs), duck_rows(con, RADIUS_VENUE_SEARCH))
    assert ok, diff


def test_written_segments_match_the_separate_job(spark, report, odd_dir):
    written = spark.read.parquet(os.path.join(report.folder, "segments"))
    ok, diff = same_rows(spark_rows(written), spark_rows(jobs.area_segments(spark, odd_dir)))
    assert ok, diff
    recommended = spark.read.parquet(os.path.join(report.folder, "site_recommendation"))
    ok, diff = same_rows(spark_rows(recommended), spark_rows(jobs.site_recommendation(spark, odd_dir)))
    assert ok, diff


def test_layers_are_geojson_point_features(spark, report):
    for name in ("area_point_layer", "cluster_point_layer", "competitor_overlay_layer"):
        lines = [r.value for r in spark.read.text(os.path.join(report.folder, name)).collect()]
        assert lines, name
        for line in lines:
            feature = json.loads(line)
            assert feature["type"] == "Feature"
            assert feature["geometry"]["type"] == "Point"
            lon, lat = feature["geometry"]["coordinates"]
            assert -180.0 <= lon <= 180.0 and -90.0 <= lat <= 90.0
