"""The radius join equals a brute-force comparison of every pair, anywhere on
the sphere, and its plan never compares all pairs."""

from __future__ import annotations

import math
import random

import pytest

from venuescope.functions.geo import EARTH_RADIUS_M
from venuescope.operators.spatial import radius_join


def _dist(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def _brute(areas, venues, radius, limit):
    out = []
    for a in areas:
        if a[1] is None or a[2] is None:
            continue
        near = []
        for v in venues:
            if v[2] is None or v[3] is None:
                continue
            d = _dist(a[1], a[2], v[2], v[3])
            if d <= radius:
                near.append((round(d, 3), v[0], d))
        near.sort()
        out.extend((a[0], vid) for _, vid, _ in near[:limit])
    return sorted(out)


def _cloud(rng, centre, n, spread_deg):
    lat0, lon0 = centre
    pts = []
    for _ in range(n):
        lat = max(-90.0, min(90.0, lat0 + rng.uniform(-spread_deg, spread_deg)))
        lon = lon0 + rng.uniform(-spread_deg * 3, spread_deg * 3)
        lon = (lon + 180.0) % 360.0 - 180.0
        pts.append((lat, lon))
    return pts


CENTRES = [(42.0, -80.9), (0.0, 180.0), (89.998, 0.0), (-89.999, 120.0), (0.0, 0.0)]


@pytest.fixture(params=["10m", "-1"])
def broadcast_threshold(spark, request):
    """Spark's own limit for broadcast sides: joins with and without them."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_radius_join_equals_brute_force(spark, broadcast_threshold):
    rng = random.Random(7)
    areas, venues = [], []
    for c in CENTRES:
        for lat, lon in _cloud(rng, c, 6, 0.004):
            areas.append((f"a{len(areas)}", lat, lon))
        for lat, lon in _cloud(rng, c, 150, 0.006):
            venues.append((len(venues), "v", lat, lon, "c"))
    areas.append(("dup", areas[0][1], areas[0][2]))
    areas.append(("nopoint", None, 1.0))
    venues.append((99999, "v", None, None, None))
    adf = spark.createDataFrame(areas, "postcode string, latitude double, longitude double")
    vdf = spark.createDataFrame(
        venues, "venue_id long, venue string, venue_latitude double, venue_longitude double, venue_category string"
    )
    for radius, limit in ((500.0, 100), (500.0, 7), (150.0, None)):
        got = sorted(
            (r.postcode, r.venue_id)
            for r in radius_join(adf, vdf, radius, limit).collect()
        )
        assert got == _brute(areas, venues, radius, limit if limit else 10**9)


def test_boundary_and_antimeridian_cases(spark):
    areas = spark.createDataFrame(
        [("eq", 0.0, 0.0), ("am", 0.0, 179.999), ("pole", 89.999, 0.0)],
        "postcode string, latitude double, longitude double",
    )
    venues = spark.createDataFrame(
        [(1, "in", 0.00449, 0.0, None), (2, "out", 0.00450, 0.0, None),
         (3, "across", 0.0, -179.999, None), (4, "over", 89.999, 180.0, None)],
        "venue_id long, venue string, venue_latitude double, venue_longitude double, venue_category string",
    )
    got = sorted((r.postcode, r.venue_id) for r in radius_join(areas, venues, 500.0, 100).collect())
    assert ("eq", 1) in got and ("eq", 2) not in got
    assert ("am", 3) in got and ("pole", 4) in got


def test_plan_has_no_cartesian_or_nested_loop(spark, broadcast_threshold):
    areas = spark.createDataFrame([("a", 42.0, -80.0)], "postcode string, latitude double, longitude double")
    venues = spark.createDataFrame(
        [(1, "v", 42.001, -80.0, "c")],
        "venue_id long, venue string, venue_latitude double, venue_longitude double, venue_category string",
    )
    plan = radius_join(areas, venues, 500.0, 100)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
