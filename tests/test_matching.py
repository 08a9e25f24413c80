"""Matching response venues to the catalog: made-up rows, and the shares of right
matches on regular data, judged by the ids that the matching doesn't read."""

from __future__ import annotations

from pyspark.sql import functions as F

from venuescope.functions.geo import haversine_m
from venuescope.operators.spatial import CellGrid
from venuescope.plans import pipeline
from venuescope.plans.matching import _candidates, _named_places, match_response_venues
from venuescope.sources.catalog import trusted_venues
from venuescope.sources.tables import Tables

FOUND = "venue_ref string, venue string, venue_latitude double, venue_longitude double"
CURRENT = "venue_id long, venue string, latitude double, longitude double"
METRE = 1 / 111_195  # in degrees of latitude


def _match(spark, found, current):
    rows = match_response_venues(spark.createDataFrame(found, FOUND), spark.createDataFrame(current, CURRENT)).collect()
    assert len(rows) == len({r.venue_ref for r in rows})
    return {r.venue_ref: r.venue_id for r in rows}


def test_names_and_places_decide(spark):
    at = 43.0
    found = [
        ("same", "Blue Fox", at, 10.0), ("same", "Blue Fox", at, 10.0),
        ("grown", "Café Lotus", at, 11.0),
        ("shorter", "Old Mill Inn & Bar", at, 12.0),
        ("other name", "Red Door", at, 13.0),
        ("far", "Green Owl", at, 14.0),
        ("no name", None, at, 10.0), ("blank", " ", at, 10.0), ("no point", "Blue Fox", None, 10.0), ("zero", "Blue Fox", 0.0, 0.0),
        ("symbols", "***", at, 15.0),
        (None, "Blue Fox", at, 10.0),
    ]
    current = [
        (1, "Blue Fox", at + 5 * METRE, 10.0), (2, "CAFÉ LOTUS (new location)", at + 60 * METRE, 11.0), (3, "Old Mill Inn", at, 12.0),
        (4, "Red Gate", at, 13.0), (5, "Green Owl", at + 120 * METRE, 14.0), (6, None, at, 10.0), (7, "Blue Fox", 0.0, 0.0), (8, "***", at, 15.0),
    ]
    got = _match(spark, found, current)
    assert {k: v for k, v in got.items() if v} == {"same": 1, "grown": 2, "shorter": 3, "symbols": 8}
    assert set(got) == {row[0] for row in found} - {None}


def test_a_closed_outlet_does_not_take_its_neighbour(spark):
    # b moved by 40 m, past c's place; a closed.  Each venue is matched once.
    found = [("a", "Bean Bar", 43.0, 10.0), ("b", "Bean Bar", 43.0 + 50 * METRE, 10.0), ("c", "Bean Bar", 43.0 + 80 * METRE, 10.0)]
    current = [(2, "Bean Bar", 43.0 + 90 * METRE, 10.0), (3, "Bean Bar", 43.0 + 80 * METRE, 10.0)]
    assert _match(spark, found, current) == {"a": None, "b": 2, "c": 3}


def test_equal_name_and_point_and_empty_tables(spark):
    twins = [("a", "Bean Bar", 43.0, 10.0), ("b", "Bean Bar", 43.0, 10.0)]
    assert _match(spark, twins, [(5, "Bean Bar", 43.0, 10.0), (4, "Bean Bar", 43.0, 10.0)]) == {"a": 4, "b": None}
    assert _match(spark, twins, []) == {"a": None, "b": None}
    assert _match(spark, [], [(5, "Bean Bar", 43.0, 10.0)]) == {}


def test_shares_of_right_matches(spark, small_dir):
    t = Tables(spark, small_dir)
    found, current = pipeline.response_venues(t), pipeline.current_venues(t)
    matched = match_response_venues(found, current)
    usable = trusted_venues(current).filter("venue is not null").select("venue_id", "venue", F.col("venue_ref").alias("its_ref"))
    places = found.select("venue_ref", F.col("venue").alias("asked"), F.col("venue_latitude").alias("latitude"), F.col("venue_longitude").alias("longitude"))
    places = trusted_venues(places.filter("venue_ref is not null and asked is not null")).dropDuplicates(["venue_ref"])
    right = usable.select(F.col("its_ref").alias("venue_ref"), F.col("venue_id").alias("right_id"), "venue")
    judged = places.join(matched, "venue_ref").join(right, "venue_ref", "left")
    hit = F.coalesce((F.col("venue_id") == F.col("right_id")).cast("int"), F.lit(0))
    precision = judged.filter("venue_id is not null").agg(F.avg(hit)).first()[0]
    recall = judged.filter("right_id is not null").agg(F.avg(hit)).first()[0]
    renamed = judged.filter("right_id is not null and asked <> venue").agg(F.avg(hit)).first()[0]
    print(f"precision {precision:.4f}, recall {recall:.4f}, renamed {renamed}")
    assert precision >= 0.99 and recall >= 0.99 and (renamed is None or renamed >= 0.8)


def test_few_copies_of_a_venue_are_compared(spark):
    # Around one place, in steps of 13 and 17 m.
    at = [(f"v{i}{j}", "Old Mill Inn", 43.0 + 13 * i * METRE, 10.0 + 17 * j * METRE) for i in range(20) for j in range(20)]
    asked = _named_places(spark.createDataFrame(at, "venue_ref string, venue string, latitude double, longitude double"), "venue_ref", "asked")
    known = _named_places(spark.createDataFrame([(1, "Old Mill", 43.0, 10.0)], CURRENT), "venue_id", "known")
    plan = _candidates(asked, known, 100.0)
    near = {r.venue_ref for r in plan.collect()}
    assert near == {r.venue_ref for r in asked.filter(haversine_m("asked_latitude", "asked_longitude", F.lit(43.0), F.lit(10.0)) <= 100).collect()}
    grid = CellGrid(100.0, cell_m=200.0)
    copies = asked.select(F.avg(F.size(grid.covering_cells(F.col("asked_latitude"), F.col("asked_longitude"))))).first()[0]
    assert copies < 5  # cells as small as the reach make it about nine
