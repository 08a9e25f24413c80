"""The nearest search without a radius against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from venuescope.operators.nearest import nearest_others, nearest_targets

PLACES = "target_id long, latitude double, longitude double"


def distance(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(h, 1)))


def made_up_places(rng, n):
    """A crowded city, shared points, and places all over the globe."""
    city = [(42 + rng.gauss(0, 0.02), -81 + rng.gauss(0, 0.02)) for _ in range(n)]
    globe = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n // 8)]
    return city + globe + city[:5] + [(90.0, 0.0), (90.0, 50.0), (-89.99, 179.99), (10.0, 180.0), (10.0, -179.999), (0.0, 0.0)]


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    targets = [(i, *p) for i, p in enumerate(made_up_places(rng, 300))]
    points = made_up_places(rng, 80) + [t[1:] for t in targets[:20]]
    found = nearest_targets(
        spark.createDataFrame(points, "latitude double, longitude double"), spark.createDataFrame(targets, PLACES)
    ).collect()
    assert len(found) == len(set(points))
    where = {i: (la, lo) for i, la, lo in targets}
    for r in found:
        point = (r.latitude, r.longitude)
        assert r.distance_m == pytest.approx(min(distance(point, t[1:]) for t in targets), abs=1e-3)
        assert distance(point, where[r.target_id]) == pytest.approx(r.distance_m, abs=1e-3)


def test_nearest_other_of_one_set(spark):
    targets = [(i, *p) for i, p in enumerate(made_up_places(random.Random(9), 200))]
    found = {r.target_id: r.nearest_m for r in nearest_others(spark.createDataFrame(targets, PLACES)).collect()}
    assert len(found) == len(targets)
    for i, *p in targets:
        assert found[i] == pytest.approx(min(distance(p, q) for j, *q in targets if i != j), abs=1e-3)


def test_one_target_and_none(spark):
    one = spark.createDataFrame([(7, 1.0, 2.0)], PLACES)
    assert [tuple(r) for r in nearest_others(one).collect()] == [(7, None)]
    far = spark.createDataFrame([(-1.0, -178.0)], "latitude double, longitude double")
    assert nearest_targets(far, one).first().target_id == 7
    assert nearest_targets(far, one.limit(0)).count() == 0


def test_plan_compares_no_pairs(spark):
    one = spark.createDataFrame([(7, 1.0, 2.0)], PLACES)
    plan = nearest_targets(one, one)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def _joined_rows(plan):
    """Rows that the joins of a finished query made."""
    name, below = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return _joined_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _joined_rows(plan.plan())
    made = plan.metrics().apply("numOutputRows").value() if name.endswith("Join") else 0
    return made + sum(_joined_rows(below.apply(i)) for i in range(below.size()))


def test_a_crowded_town_is_not_compared_cube_by_cube(spark):
    """A town of 4,900 targets, about 350 m apart."""
    side = 70
    number = F.col("id") % side, F.floor(F.col("id") / side)
    town = spark.range(side * side).select(
        F.col("id").alias("target_id"), (42 + number[0] * 0.003).alias("latitude"), (number[1] * 0.004 - 80).alias("longitude")
    )
    found = nearest_others(town)
    metres = [row.nearest_m for row in found.collect()]
    assert len(metres) == side * side and all(320 < m < 335 for m in metres)
    assert 0 < _joined_rows(found._jdf.queryExecution().executedPlan()) < 100 * side * side
