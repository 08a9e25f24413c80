"""Merged tables on small rows made up for the tests: repeats, late versions
and stops at the worst moments."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from venuescope.session import new_run_dir
from venuescope.sources import catalog, merged_tables
from venuescope.sources.tables import VENUE_RESPONSES, VENUES
from venuescope.streaming import refresh, response_stream


def _versions(spark, *rows):
    """Venue rows from (venue_id, day, latitude, closed)."""
    return spark.createDataFrame(
        [(i, f"r{i}", f"venue {i}", lat, -80.0, None, None, None, None, None, None, closed, datetime(2025, 1, day))
         for i, day, lat, closed in rows], VENUES)


def _counted(spark, rows):
    """``rows`` with a counter of how often one of them is read."""
    reads = spark.sparkContext.accumulator(0)

    def count(row):
        reads.add(1)
        return row

    return spark.createDataFrame(rows.rdd.map(count), rows.schema), reads


def _files(table):
    return sorted(os.path.join(folder, f) for folder, _, files in os.walk(table) for f in files if f.endswith(".parquet"))


def _open(spark, table):
    return {r.venue_id: r.latitude for r in catalog.written_catalog(spark, table).collect()}


def test_late_and_repeated_versions_change_nothing(spark):
    table = new_run_dir(spark, "merged")
    batch = _versions(spark, (1, 5, 42.0, False), (1, 5, 42.0, False), (2, 6, 42.1, True), (3, 1, 42.2, False))
    catalog.merge_versions(batch, table)
    assert _open(spark, table) == {1: 42.0, 3: 42.2}
    before = _files(table)
    catalog.merge_versions(batch, table)
    catalog.merge_versions(_versions(spark, (2, 2, 42.9, False), (1, 4, 42.9, True)), table)
    assert _files(table) == before
    catalog.merge_versions(_versions(spark, (2, 7, 42.5, False)), table)
    assert _open(spark, table) == {1: 42.0, 2: 42.5, 3: 42.2}
    assert len(set(before) - set(_files(table))) == 1


def test_a_batch_is_read_once(spark):
    points = spark.createDataFrame([(42.0, -80.0)], "latitude double, longitude double")
    out = new_run_dir(spark, "refresh")
    for day in (1, 2):
        batch, reads = _counted(spark, _versions(spark, (1, day, 42.0, False), (2, day, 42.001, day == 2), (3, 1, None, False)))
        refresh.refresh_batch(batch, points, out, 500.0)
        assert reads.value == 3
    assert _open(spark, os.path.join(out, "catalog")) == {1: 42.0, 3: None}


def test_a_batch_of_responses_is_read_once(spark):
    out = new_run_dir(spark, "responses")

    def merge(batch_id, *rows):
        """Merge responses made up from (response_id, postcode, day, status, body)."""
        batch = spark.createDataFrame(
            [(i, postcode, "n", 42.0, -80.0, 500, 100, datetime(2025, 1, day), datetime(2025, 1, day), status, body)
             for i, postcode, day, status, body in rows], VENUE_RESPONSES)
        batch, reads = _counted(spark, batch)
        response_stream.merge_responses(batch, batch_id, out)
        assert reads.value == len(rows)
        found = response_stream.current_response_venues(spark, out).collect()
        return sorted((r.postcode or "", r.item_pos, r.venue) for r in found)

    def body(*names):
        items = ",".join('{"venue":{"name":"%s"}}' % name for name in names)
        return '{"response":{"groups":[{"items":[%s]}]}}' % items

    # Two unusable responses are newer than A's usable ones; one of them comes twice.
    first = merge(0, (1, "A", 1, 200, body("old")), (2, "A", 2, 200, body("x", "y")), (3, "A", 3, 500, body("z")),
                  (4, "A", 4, 200, "{bad"), (4, "A", 4, 200, "{bad"), (5, None, 1, 200, body("w")), (6, "B", 1, None, None))
    assert first == [("", 0, "w"), ("A", 0, "x"), ("A", 1, "y")]
    assert merge(1, (7, "A", 1, 200, body("late")), (8, "C", 1, 200, "[]")) == first
    unusable = response_stream.response_quarantine(spark, out).collect()
    assert sorted((r.response_id, r.postcode, r.reason) for r in unusable) == [
        (3, "A", "http_status"), (4, "A", "bad_json"), (6, "B", "http_status"), (8, "C", "bad_json")]


def test_a_version_of_the_same_time_changes_the_table_only_if_greater(spark):
    table = new_run_dir(spark, "merged")
    catalog.merge_versions(_versions(spark, (1, 5, 42.0, False), (2, 5, None, False), (3, 5, 0.0, False)), table)
    before = _files(table)
    catalog.merge_versions(_versions(spark, (1, 5, 41.0, False), (1, 5, None, False), (2, 5, None, False), (3, 5, -0.0, False)), table)
    assert _files(table) == before
    catalog.merge_versions(_versions(spark, (1, 5, 43.0, False), (2, 5, 41.0, False)), table)
    assert _open(spark, table) == {1: 43.0, 2: 41.0, 3: 0.0}


def test_a_stop_while_parts_are_replaced_loses_no_row(spark, monkeypatch):
    table = new_run_dir(spark, "merged")
    catalog.merge_versions(_versions(spark, *[(i, 1, 42.0, False) for i in range(40)]), table)
    update = _versions(spark, (1, 2, 43.0, False))
    replace = merged_tables._replace_parts

    def stop_half_way(rows, target):
        # The part's old rows are gone, the new ones aren't in place yet.
        replace(rows.limit(1), target)
        raise RuntimeError("stopped")

    monkeypatch.setattr(merged_tables, "_replace_parts", stop_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        catalog.merge_versions(update, table)
    monkeypatch.undo()
    catalog.merge_versions(update, table)
    assert _open(spark, table) == {i: 43.0 if i == 1 else 42.0 for i in range(40)}


def test_a_stop_between_pairs_and_catalog_is_repeated_right(spark, monkeypatch):
    out = new_run_dir(spark, "refresh")
    areas = spark.createDataFrame([("A", "B", "n", 42.0, -80.0), ("C", "B", "m", 43.0, -80.0)],
                                  "postcode string, borough string, neighbourhood string, latitude double, longitude double")
    points = areas.select("latitude", "longitude")

    def pairs():
        return {(r.postcode, r.venue_id) for r in refresh.refreshed_area_venues(spark, out, areas, limit=2).collect()}

    first = _versions(spark, (1, 1, 42.0, False), (2, 1, 42.001, False), (3, 1, 42.002, False))
    refresh.refresh_batch(first, points, out, 500.0)
    assert pairs() == {("A", 1), ("A", 2)}

    merge = refresh.merge_rows

    def stop_before_catalog(rows, table, *more):
        if table.endswith("catalog"):
            raise RuntimeError("stopped")
        merge(rows, table, *more)

    # Venue 1 moves to the other area, so the third nearest comes in.
    moved = _versions(spark, (1, 2, 43.0, False))
    monkeypatch.setattr(refresh, "merge_rows", stop_before_catalog)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_batch(moved, points, out, 500.0)
    monkeypatch.undo()
    refresh.refresh_batch(moved, points, out, 500.0)
    assert pairs() == {("A", 2), ("A", 3), ("C", 1)}

    refresh.refresh_batch(_versions(spark, *[(i, 3, 42.0, True) for i in (1, 2, 3)]), points, out, 500.0)
    assert pairs() == set()


def test_content_restored_after_a_stop_never_undoes_later_loads(spark, monkeypatch):
    table = new_run_dir(spark, "merged")
    catalog.merge_versions(_versions(spark, (1, 1, 42.0, False), (2, 1, 42.0, False)), table)
    update = _versions(spark, (1, 2, 43.0, False))
    replace = merged_tables._replace_parts

    def stop_after(rows, target):
        replace(rows, target)
        raise RuntimeError("stopped")

    monkeypatch.setattr(merged_tables, "_replace_parts", stop_after)
    with pytest.raises(RuntimeError, match="stopped"):
        catalog.merge_versions(update, table)
    monkeypatch.undo()
    catalog.merge_versions(update, table)
    catalog.merge_versions(_versions(spark, (1, 3, 44.0, False)), table)
    catalog.merge_versions(_versions(spark, (2, 4, 45.0, False)), table)
    assert _open(spark, table) == {1: 44.0, 2: 45.0}
