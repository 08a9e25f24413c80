"""Streaming jobs: input arriving in several files, out of time order, with a
stop and restart between files; after each file the maintained table equals
the batch result over the rows seen so far."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.rows import same_rows
from venuescope.plans import pipeline
from venuescope.sources.catalog import venue_catalog_current
from venuescope.sources.responses import venues_from_responses
from venuescope.sources.tables import VENUE_RESPONSES, VENUES
from venuescope.streaming import jobs as stream_jobs
from venuescope.streaming.response_stream import response_quarantine


def _split(table, key_columns, parts):
    """Split rows into ``parts`` files by a hash of key and time, so each
    file mixes old and new versions and later files carry older rows."""
    first = np.nan_to_num(table[key_columns[0]].to_numpy(zero_copy_only=False).astype("float64")).astype("int64")
    second = table[key_columns[1]].to_numpy(zero_copy_only=False).astype("int64")
    bucket = pa.array(np.abs(first * 31 + second) % parts)
    return [table.filter(pc.equal(bucket, i)) for i in range(parts)]


@pytest.fixture()
def arriving(tmp_path_factory):
    """A data folder whose venues and responses tables are folders that
    receive one file at a time; the other tables are copied."""
    source = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="arriving-", dir=tmp_path_factory.getbasetemp())
    for name in ("postal_pages", "postcode_points"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    for name in ("venues", "venue_responses"):
        os.makedirs(os.path.join(root, f"{name}.parquet"))
    venues = pq.read_table(os.path.join(source, "venues.parquet"))
    venues = venues.append_column("_t", pc.cast(venues["updated_at"], "int64"))
    responses = pq.read_table(os.path.join(source, "venue_responses.parquet"))
    responses = responses.append_column("_t", pc.cast(responses["requested_at"], "int64"))
    venue_parts = [p.drop(["_t"]) for p in _split(venues, ["venue_id", "_t"], 3)]
    response_parts = [p.drop(["_t"]) for p in _split(responses, ["response_id", "_t"], 3)]
    return root, venue_parts, response_parts


def _add(root, name, part, i):
    pq.write_table(part, os.path.join(root, f"{name}.parquet", f"part-{i}.parquet"))


def test_catalog_upsert_and_refresh_survive_restarts(spark, arriving):
    root, venue_parts, _ = arriving
    run_catalog = tempfile.mkdtemp(prefix="catalog-")
    run_refresh = tempfile.mkdtemp(prefix="refresh-")
    for i, part in enumerate(venue_parts):
        _add(root, "venues", part, i)
        seen = spark.read.schema(VENUES).parquet(os.path.join(root, "venues.parquet"))
        current = venue_catalog_current(seen)
        got = stream_jobs.venue_catalog_stream_upsert(spark, root, run_catalog)
        ok, report = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in current.collect()])
        assert ok, f"catalog after file {i}: {report}"

        expected = pipeline.search_pairs(pipeline.directory(pipeline.Tables(spark, root)), current)
        refreshed = stream_jobs.area_venues_incremental_refresh(spark, root, run_refresh)
        ok, report = same_rows([tuple(r) for r in refreshed.collect()], [tuple(r) for r in expected.collect()])
        assert ok, f"area venues after file {i}: {report}"

    again = stream_jobs.venue_catalog_stream_upsert(spark, root, run_catalog)
    assert again.count() == venue_catalog_current(seen).count()


def test_response_tables_survive_restarts(spark, arriving):
    root, _, response_parts = arriving
    run = tempfile.mkdtemp(prefix="responses-")
    for i, part in enumerate(response_parts):
        _add(root, "venue_responses", part, i)
        seen = spark.read.schema(VENUE_RESPONSES).parquet(os.path.join(root, "venue_responses.parquet"))
        got = stream_jobs.response_stream_area_venues(spark, root, run)
        ok, report = same_rows(
            [tuple(r) for r in got.collect()], [tuple(r) for r in venues_from_responses(seen).collect()]
        )
        assert ok, f"responses after file {i}: {report}"
    quarantined = response_quarantine(spark, os.path.join(run, "tables")).count()
    assert quarantined == seen.filter("http_status <> 200 OR body IS NULL").count() + seen.filter(
        "http_status = 200 AND body IS NOT NULL AND json_object_keys(body) IS NULL").count() + seen.filter(
        "http_status = 200 AND json_object_keys(body) IS NOT NULL"
        " AND json_array_length(get_json_object(body, '$.response.groups')) IS NULL").count()
