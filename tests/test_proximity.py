"""Hotspots, neighbouring areas and search ages against plain Python, on places
made up for the test."""

from __future__ import annotations

import json
import random
import statistics
from datetime import datetime, timedelta

import pytest

from tests.test_nearest import distance
from venuescope.operators import density
from venuescope.plans import proximity
from venuescope.sources import sinks
from venuescope.sources.tables import VENUE_RESPONSES, VENUES

CURRENT = "venue_id long, venue string, latitude double, longitude double, venue_category string"
AREAS = "postcode string, borough string, neighbourhood string, latitude double, longitude double"


def places(seed, n, spread):
    rng = random.Random(seed)
    found = [(42 + rng.gauss(0, spread), -81 + rng.gauss(0, spread)) for _ in range(n)]
    return found + found[: n // 10]  # some points are shared


def test_hotspots_equal_a_plain_density_clustering(spark):
    points = places(1, 150, 0.02) + [(43 + i * 0.004, -80.0) for i in range(30) for _ in range(2)]  # a long chain
    rows = [(i * 7 % 1009, "v", *p, "Thai Restaurant") for i, p in enumerate(points)]
    rows += [(2000, "v", 42.0, -81.0, "Bar"), (2001, "v", 0.0, 0.0, "Thai Restaurant"), (2002, "v", None, 1.0, "Thai Restaurant")]
    found = {r.venue_id: (r.is_core, r.hotspot) for r in proximity.competitor_hotspots(spark.createDataFrame(rows, CURRENT)).collect()}

    where = {r[0]: r[2:4] for r in rows[: len(points)]}
    near = {i: {j: d for j in where if (d := distance(where[i], where[j])) <= 500} for i in where}
    cores = {i for i in where if len(near[i]) >= 5}
    spot = {}
    for start in sorted(cores):
        todo = [start] if start not in spot else []
        while todo:
            i = todo.pop()
            if i not in spot:
                spot[i] = start
                todo += [j for j in near[i] if j in cores]
    for i in where:
        nearest = min(((round(d, 3), j) for j, d in near[i].items() if j in cores), default=None)
        assert found.pop(i) == (i in cores, spot[nearest[1]] if nearest else None)
    assert not found and len(set(spot.values())) > 1


def test_crowds_are_linked_by_their_closest_members_without_all_pairs(spark, monkeypatch):
    # Three crowds in a row, each 300 m long; 499 m and then 501 m lie between them.
    metre, write, written = 1 / 111_194.927, sinks.write_table, []

    def counted(frame, name):
        table = write(frame, name)
        written.append(table.count())
        return table

    for module in (proximity, density):
        monkeypatch.setattr(module, "write_table", counted)
    starts = (0, 799, 1600)
    rows = [(1000 * c + i, "v", 42 + (start + i * 300 / 399) * metre, -81.0, "Thai Restaurant") for c, start in enumerate(starts) for i in range(400)]
    found = proximity.competitor_hotspots(spark.createDataFrame(rows, CURRENT)).collect()
    assert {(r.venue_id // 1000, r.is_core, r.hotspot) for r in found} == {(0, True, 0), (1, True, 0), (2, True, 2000)}
    assert len(found) == len(rows) and max(written) < 5 * len(rows)


def test_autocorrelation_equals_the_formula(spark):
    points = places(2, 40, 0.01) + [(50.0, 0.0)]
    areas = [(f"P{i}", "B", None, *p) for i, p in enumerate(points)] * 2 + [("X", "B", None, None, 1.0), ("Y", "B", None, 91.0, 1.0)]
    rng = random.Random(3)
    there = {p: rng.randint(0, 6) for p in points}
    pairs = [(*p, i, "Greek Restaurant") for p, n in there.items() for i in range(n) for _ in range(2)] + [(*points[0], 99, "Bar")]
    pairs = spark.createDataFrame(pairs, "latitude double, longitude double, venue_id long, venue_category string")
    found = proximity.restaurant_autocorrelation(spark.createDataFrame(areas, AREAS), pairs).collect()
    assert len(found) == len(points)
    count = [there[p] for p in points]
    mean, variance = statistics.fmean(count), statistics.pvariance(count)
    local = {}
    for i, p in enumerate(points):
        others = [count[j] for j, q in enumerate(points) if i != j and distance(p, q) <= 1000]
        local[f"P{i}"] = (len(others), (count[i] - mean) * (statistics.fmean(others) - mean) / variance if others else None)
    for r in found:
        assert (r.n_neighbours, r.local_i) == (local[r.postcode][0], pytest.approx(local[r.postcode][1]))
        assert r.city_i == pytest.approx(statistics.fmean(x for _, x in local.values() if x is not None))
    alike = proximity.restaurant_autocorrelation(spark.createDataFrame(areas, AREAS), pairs.limit(0)).first()
    assert (alike.local_i, alike.city_i) == (None, None)


def test_search_age_by_versions_inside_the_radius(spark):
    asked = datetime(2026, 5, 2, 12)
    body = json.dumps({"response": {"groups": [{"items": []}]}})
    responses = [(i, f"P{i}", "n", lat, -81.0, radius, 100, asked, asked, 200, body)
                 for i, (lat, radius) in enumerate([(42.0, 500), (42.0, 50), (50.0, 500)])]
    versions = [(1, 42.001, 1, False), (1, 42.001, 1, False), (2, 42.0, -3, True), (2, 42.0, -9, False), (3, 42.01, 20, False), (4, None, 30, False)]
    venues = [(i, "r", "v", lat, -81.0, None, None, None, None, None, None, closed, asked + timedelta(hours=hours)) for i, lat, hours, closed in versions]
    found = proximity.search_freshness(spark.createDataFrame(responses, VENUE_RESPONSES), spark.createDataFrame(venues, VENUES))
    assert {r.postcode: r.age_hours for r in found.collect()} == {"P0": 1.0, "P1": -3.0, "P2": None}


def test_competitor_distance_and_chain_names(spark):
    rows = [(1, "Harbour Lane Coffee", 42.0, -81.0, "Thai Restaurant"), (2, "Harbour Lane Coffee Pier", 42.0, -81.0, "Café"),
            (3, "Harbour Lane Coffeehouse", 42.0, -81.0, "Café"), (4, None, 42.0, -81.0, "Café"), (5, "Harbour Lane Coffee", 43.0, -81.0, "Café")]
    current = spark.createDataFrame(rows, CURRENT)
    spacing = {r.venue_id: r.nearest_m for r in proximity.chain_outlet_spacing(current, "^Harbour Lane Coffee( |$)").collect()}
    assert spacing == {1: 0.0, 2: 0.0, 5: pytest.approx(111_195, abs=5)}
    areas = spark.createDataFrame([("A", "B", "n", -42.0, 99.0), ("A", "B", "m", -42.0, 99.0), ("C", "B", "n", None, None)], AREAS)
    far = proximity.nearest_competitor_distance(areas, current).collect()
    assert [(r.postcode, r.venue_id) for r in far] == [("A", 1)] and far[0].distance_m > 2e7
    assert [tuple(r)[4:] for r in proximity.nearest_competitor_distance(areas, current.where("venue_id > 1")).collect()] == [(None, None)]
