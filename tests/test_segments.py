"""K-means segmentation by its invariants, and the competition rules on
planted labels."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from venuescope.operators.clustering import _fitted, _settled, centre_weights, kmeans_segments
from venuescope.plans.competition import (
    competitor_areas,
    competitors_by_cluster,
    site_recommendation,
    west_candidates,
)
from venuescope.plans.stability import cluster_stability, compare_runs, most_shared, segment_count_choice

FEATURES = "neighbourhood string, features array<double>"


def _sq(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def test_planted_groups_are_recovered_and_renumbered(spark):
    rng = random.Random(3)
    rows = []
    for group, (size, centre) in enumerate([(5, [1.0, 0.0, 0.0]), (3, [0.0, 1.0, 0.0]), (2, [0.0, 0.0, 1.0])]):
        for i in range(size):
            rows.append((f"g{group}_{i}", [c + rng.uniform(-0.01, 0.01) for c in centre]))
    seg = kmeans_segments(spark.createDataFrame(rows, FEATURES), k=3)
    labels = {r.neighbourhood: r.cluster_label for r in seg.labels.collect()}
    assert {labels[f"g0_{i}"] for i in range(5)} == {0}
    assert {labels[f"g1_{i}"] for i in range(3)} == {1}
    assert {labels[f"g2_{i}"] for i in range(2)} == {2}
    assert seg.sizes == [5, 3, 2]


def test_result_is_a_fixed_point(spark):
    rng = random.Random(11)
    rows = [(f"n{i}", [rng.random() for _ in range(4)]) for i in range(60)]
    seg = kmeans_segments(spark.createDataFrame(rows, FEATURES), k=5)
    labels = {r.neighbourhood: (r.cluster_label, r.distance) for r in seg.labels.collect()}
    vectors = dict(rows)
    for name, (label, distance) in labels.items():
        d = [_sq(vectors[name], c) for c in seg.centres]
        assert d[label] <= min(d) + 1e-9
        assert abs(distance ** 2 - d[label]) < 1e-9
    for label, centre in enumerate(seg.centres):
        members = [vectors[n] for n, (lab, _) in labels.items() if lab == label]
        mean = [sum(col) / len(members) for col in zip(*members)]
        assert _sq(mean, centre) < 1e-12
    sizes = [sum(1 for lab, _ in labels.values() if lab == i) for i in range(len(seg.centres))]
    assert sizes == sorted(sizes, reverse=True)


def test_fewer_distinct_vectors_than_k(spark):
    rows = [("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0])]
    seg = kmeans_segments(spark.createDataFrame(rows, FEATURES), k=5)
    labels = {r.neighbourhood: r.cluster_label for r in seg.labels.collect()}
    assert labels == {"a": 0, "b": 0, "c": 1}
    weights = [tuple(r) for r in centre_weights(seg, ["x", "y"]).orderBy("cluster_label", "rank").collect()]
    assert weights == [(0, 2, 1, "x", 1.0), (1, 1, 1, "y", 1.0)]


SEGMENTS = "postcode string, neighbourhood string, cluster_label int"


def test_shared_names_count_once_and_site_rule(spark):
    segments = spark.createDataFrame(
        [("P1", "shared", 0), ("P2", "shared", 0), ("P3", "a", 1), ("P4", "b", 1), ("P5", "c", 1),
         ("P6", "lonely", None)],
        SEGMENTS,
    )
    competitors = spark.createDataFrame([("shared", 2), ("a", 3)], "neighbourhood string, count long")
    restaurants = spark.createDataFrame([("a", 9), ("b", 4), ("c", 1), ("shared", 5)], "neighbourhood string, count long")
    assert competitor_areas(segments, competitors).filter(F.col("neighbourhood") == "shared").count() == 2
    by_cluster = {r.cluster_label: (r.areas, r.competitors) for r in competitors_by_cluster(segments, competitors).collect()}
    assert by_cluster == {0: (1, 2), 1: (3, 3)}
    picks = [(r.rank, r.neighbourhood, r.competitors, r.restaurants)
             for r in site_recommendation(segments, competitors, restaurants, 2).collect()]
    assert picks == [(1, "c", 0, 1), (2, "b", 0, 4)]


AREAS = "postcode string, neighbourhood string, latitude double, longitude double"


def test_west_candidates_and_filtered_site_rule(spark):
    areas = spark.createDataFrame(
        [("P1", "far_west", 0.0, -3.0), ("P2", "west", 0.0, -1.0), ("P3", "east", 0.0, 1.0),
         ("P4", "far_east", 0.0, 3.0), ("P5", "split", 0.0, -2.0), ("P6", "split", 0.0, 4.0),
         ("P7", "nowhere", None, None), ("P2", "west", 0.0, -1.0)],
        AREAS,
    )
    # Distinct points -3, -2, -1, 1, 3, 4 have median -1 (lower middle); the
    # split name averages 1.0, so only far_west lies west of it.
    assert sorted(r.neighbourhood for r in west_candidates(areas).collect()) == ["far_west"]
    empty = spark.createDataFrame([("P9", "x", None, None)], AREAS)
    assert west_candidates(empty).count() == 0

    segments = spark.createDataFrame(
        [("P1", "far_west", 1), ("P2", "west", 1), ("P3", "east", 1), ("P4", "far_east", 0)], SEGMENTS
    )
    competitors = spark.createDataFrame([("west", 2), ("east", 1)], "neighbourhood string, count long")
    restaurants = spark.createDataFrame([("far_west", 7)], "neighbourhood string, count long")
    candidates = spark.createDataFrame([("far_west",), ("west",), ("far_east",)], "neighbourhood string")
    picks = [(r.rank, r.neighbourhood, r.competitors, r.restaurants)
             for r in site_recommendation(segments, competitors, restaurants, 2, candidates=candidates).collect()]
    assert picks == [(1, "far_west", 0, 7), (2, "west", 2, 0)]


def test_equal_vectors_form_one_group(spark):
    seg = kmeans_segments(spark.createDataFrame([("a", [0.5, 0.5]), ("b", [0.5, 0.5])], FEATURES), k=5)
    assert {(r.neighbourhood, r.cluster_label, r.distance) for r in seg.labels.collect()} == {("a", 0, 0.0), ("b", 0, 0.0)}
    assert (seg.sizes, seg.centres) == ([2], [[0.5, 0.5]])


def test_ties_go_to_the_lower_label(spark):
    # "m" is as far from the mean of its own group as from that of the other one.
    rows = [(f"a{i}", [0.0]) for i in range(3)] + [("m", [4.0])] + [(f"b{i}", [7.0]) for i in range(2)] + [(None, [7.0])]
    labelled, centres, sizes = _settled(spark.createDataFrame(rows, FEATURES), "neighbourhood", [[1.0], [7.0]])
    labels = {r.neighbourhood: (r.cluster_label, r.distance) for r in labelled.collect()}
    assert (centres, sizes, labels["m"], labels[None]) == ([[1.0], [7.0]], [4, 3], (0, 3.0), (1, 0.0))


def test_centres_are_numbered_by_size(spark):
    rows = [("a", [0.0]), ("b", [7.0]), ("c", [8.0]), ("d", [-1.0]), ("e", [1.0])]
    _, centres, sizes = _settled(spark.createDataFrame(rows, FEATURES), "neighbourhood", [[7.5], [0.5]])
    assert (centres, sizes) == ([[0.0], [7.5]], [3, 2])


def test_groupings_are_matched_as_by_all_permutations(spark):
    rng = random.Random(4)
    for _ in range(30):
        n, m = rng.randint(1, 5), rng.randint(1, 5)
        overlap = [[rng.randint(0, 9) for _ in range(m)] for _ in range(n)]
        wide = [row + [0] * n for row in overlap]
        assert most_shared(overlap) == max(sum(row[j] for row, j in zip(wide, p)) for p in itertools.permutations(range(n + m), n))
    names = ["a", "b", "c", "d", None]
    runs = {0: [0, 0, 0, 1, 1], 1: [1, 1, 1, 0, 0], 2: [0, 0, 1, 1, 2]}
    labelled = [(run, name, label) for run, labels in runs.items() for name, label in zip(names, labels)]
    found = compare_runs(spark.createDataFrame(labelled, "run int, neighbourhood string, cluster_label int"), [0, 1, 2])
    assert [tuple(r) for r in found.orderBy("run_a", "run_b").collect()] == [
        (0, 1, 5, 0, [[0, 3], [2, 0]]), (0, 2, 5, 2, [[2, 1, 0], [0, 1, 1]]), (1, 2, 5, 2, [[0, 1, 1], [2, 1, 0]]),
    ]


def test_segment_counts_on_planted_groups(spark):
    rng = random.Random(5)
    points = {f"n{g}{i}": [g * 5 + rng.random(), rng.random()] for g in range(3) for i in range(4)}
    found = {r.k: r for r in segment_count_choice(spark.createDataFrame(list(points.items()), FEATURES), range(2, 5)).collect()}
    assert [k for k, r in found.items() if r.best] == [3]
    groups = [[p for n, p in points.items() if n[1] == g] for g in "012"]
    scores = []
    for own in groups:
        for p in own:
            a = sum(_sq(p, q) for q in own) / (len(own) - 1)
            b = min(sum(_sq(p, q) for q in other) / len(other) for other in groups if other is not own)
            scores.append((b - a) / max(a, b))
    assert abs(found[3].silhouette - sum(scores) / len(scores)) < 1e-9
    means = [[sum(x) / len(own) for x in zip(*own)] for own in groups]
    assert abs(found[3].cost - sum(_sq(p, m) for own, m in zip(groups, means) for p in own)) < 1e-9


def test_all_starts_step_together(spark):
    rng = np.random.default_rng(8)
    points = rng.random((120, 3))
    context = spark.sparkContext
    blocks = context.parallelize(np.split(points, 4), 4)
    starts = [points[rng.choice(120, k, replace=False)] for k in (2, 3, 4, 5, 5)]

    def fitted(name, some):
        context.setJobGroup(name, name)
        try:
            return _fitted(blocks, some), len(context.statusTracker().getJobIdsForGroup(name))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)

    alone = [fitted(f"start {i}", [start]) for i, start in enumerate(starts)]
    together, jobs = fitted("all starts", starts)
    assert jobs == max(steps for _, steps in alone) > 1
    for (cost, centres), (((own_cost, own_centres),), _) in zip(together, alone):
        assert abs(cost - own_cost) < 1e-9 and np.allclose(centres, own_centres)
        squares = ((points[:, None] - centres) ** 2).sum(axis=2)
        assert abs(squares.min(axis=1).sum() - cost) < 1e-9
        assert np.allclose(centres, [points[squares.argmin(axis=1) == j].mean(axis=0) for j in range(len(centres))])


def test_runs_are_fitted_with_seeds_of_their_own(spark):
    rng = random.Random(8)
    features = spark.createDataFrame([(f"n{i}", [rng.random() for _ in range(3)]) for i in range(60)], FEATURES)
    found = cluster_stability(features, 4, runs=3).collect()
    assert [(r.run_a, r.run_b) for r in found] == [(0, 1), (0, 2), (1, 2)]
    assert all(r.n_names == 60 == sum(map(sum, r.overlap)) for r in found)
