"""Site comparisons on small rows made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from venuescope.plans.sites import cluster_demographics, competitors_missed_by_search
from venuescope.sources.tables import AREA_DEMOGRAPHICS, CATEGORY_RESPONSES, VENUE_CATEGORIES, VENUE_RESPONSES


def _body(*venues):
    items = [{"venue": {"id": i, "name": i, "categories": [{"name": c}] if c else []}} for i, c in venues]
    return json.dumps({"response": {"groups": [{"items": items}]}})


def test_competitors_missed_by_search(spark):
    at = datetime(2025, 5, 1)

    def row(i, postcode, limit, body, *more):
        return (i, postcode, "n", 42.0, -80.0, 500, limit, at, at, 200, body, *more)

    general = spark.createDataFrame([
        row(1, "A", 3, _body(("x", "Thai Restaurant"), ("x", "Thai Restaurant"), ("y", "Bar"))),
        row(2, "B", 5, json.dumps({"response": {"groups": []}})),
        row(3, "C", 5, _body(("z", "Bar"))),
    ], VENUE_RESPONSES)
    restricted = spark.createDataFrame([
        row(1, "A", 9, _body(("x", "Thai Restaurant"), ("y", "Bar"), ("w", None)), 7),
        row(2, "B", 9, _body(("v", "Thai Restaurant")), 7),
        row(9, "B", 9, _body(("u", "Sushi Restaurant")), 8),
        row(3, "C", 9, "no JSON", 7),
    ], CATEGORY_RESPONSES)
    kinds = spark.createDataFrame([(7, "Thai Restaurant", "", 1, 2), (8, "Sushi Restaurant", "", 1, 2)], VENUE_CATEGORIES)
    got = {tuple(r) for r in competitors_missed_by_search(general, restricted, kinds).collect()}
    assert got == {("A", 1, 3, 1, True), ("B", 0, 1, 1, False)}


def test_cluster_demographics(spark):
    segments = spark.createDataFrame(
        [("A", "n", 0), ("A", "n", 0), ("B", "n", 0), ("A", "m", 1), ("C", "o", None)],
        "postcode string, neighbourhood string, cluster_label int")
    pairs = spark.createDataFrame([("n", "Thai Restaurant"), ("n", "Restaurant"), ("n", None), ("o", "Restaurant")],
                                  "neighbourhood string, venue_category string")
    surveys = spark.createDataFrame([
        ("A", 2016, 9, 9, 9.0, 9.0), ("A", 2021, 10, 1, 100.0, None), ("A", 2021, 10, 1, 100.0, None),
        ("B", 2021, None, 3, 200.0, 8.0)], AREA_DEMOGRAPHICS)
    got = {r.cluster_label: r for r in cluster_demographics(segments, pairs, surveys).collect()}
    assert tuple(got[0]) == (0, 1, 2, 10, 4, 175.0, 8.0)
    assert tuple(got[1]) == (1, 1, 0, 10, 1, 100.0, None)
    assert set(got) == {0, 1}
