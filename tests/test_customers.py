"""Joint site selection against all pairs of sites, and revenue worked out by
hand, on places and residents made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest

from tests.test_nearest import distance
from venuescope.plans import customers

AREAS = "postcode string, borough string, neighbourhood string, latitude double, longitude double"
HOMES = "postcode string, venue_latitude double, venue_longitude double, population long, households long, restaurant_spending double"


def test_two_sites_reach_as_many_as_the_best_pair(spark):
    rng = random.Random(2)
    for _ in range(2):
        sites = {f"S{i}": (42 + rng.gauss(0, 0.01), -81 + rng.gauss(0, 0.01)) for i in range(30)}
        homes = {f"H{i}": (42 + rng.gauss(0, 0.012), -81 + rng.gauss(0, 0.012), rng.randint(0, 900)) for i in range(60)}
        areas = spark.createDataFrame([(s, "B", "n", *p) for s, p in sites.items()] * 2, AREAS)
        people = spark.createDataFrame([(h, *p, 1, 1.0) for h, p in homes.items()] + [("none", 42.0, -81.0, None, None, None)], HOMES)
        found = customers.joint_site_selection(areas, people).orderBy("rank").collect()

        reach = {s: {h for h, (*q, _) in homes.items() if distance(p, q) <= 1000} for s, p in sites.items()}
        def total(*chosen):
            return sum(homes[h][2] for h in set().union(*(reach[s] for s in chosen)))

        one, two = (r.postcode for r in found)
        assert [r.rank for r in found] == [1, 2] and sum(r.residents_added for r in found) == total(one, two)
        assert [(r.residents, r.residents_added) for r in found] == [(total(one), total(one)), (total(two), total(one, two) - total(one))]
        assert total(one, two) >= 0.95 * max(total(*pair) for pair in itertools.combinations(sites, 2))


def test_fewer_candidates_than_sites(spark):
    areas = spark.createDataFrame([("S", "B", "n", 42.0, -81.0), ("T", "B", "n", None, None)], AREAS)
    people = spark.createDataFrame([], HOMES)
    assert [tuple(r) for r in customers.joint_site_selection(areas, people).collect()] == [(1, "S", "B", 42.0, -81.0, 0, 0)]
    assert customers.joint_site_selection(areas.limit(0), people).count() == 0


def test_spending_is_shared_among_restaurants_in_reach(spark):
    areas = spark.createDataFrame([("A", "B", "n", 42.0, -81.0), ("C", "B", "n", 10.0, 10.0)], AREAS)
    people = spark.createDataFrame([("H", 42.001, -81.0, 5, 100, 30.0), ("I", 42.008, -81.0, 5, 10, 60.0), ("J", 42.0, -81.0, 5, None, 9.0)], HOMES)
    venues = [(1, "v", 42.001, -81.0, "Thai Restaurant"), (2, "v", 42.001, -81.0, "Restaurant"), (3, "v", 41.993, -81.0, "Restaurant"), (4, "v", 42.0, -81.0, "Bar")]
    current = spark.createDataFrame(venues, "venue_id long, venue string, latitude double, longitude double, venue_category string")
    found = {r.postcode: (r.n_postcodes, r.potential) for r in customers.site_revenue_potential(areas, people, current).collect()}
    assert found == {"A": (3, pytest.approx(3000 / 4 + 600 / 3)), "C": (0, 0.0)}
