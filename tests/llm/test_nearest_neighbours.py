"""Neighbours against a full comparison, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from venuescope.llm.nearest_neighbours import chi_square_limit, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def full_search(rows, k, step):
    sound = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, q in sound:
        if i % step == 0:
            scored = sorted((-float((v * q).sum()), j) for j, v in sound if j != i and len(v) == len(q))
            out[i] = [(j, -s) for s, j in scored[:k]]
    return out


def test_recall_ranks_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] + 0.4 * rng.standard_normal(24)).tolist()) for i in range(1500)]
    expected = full_search(rows, 20, 20)
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), block_rows=400).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    assert found.keys() == expected.keys() and all(len(x) == 20 for x in found.values())
    hits = sum(len({j for j, _ in found[q]} & {j for j, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    assert all(s == pytest.approx(float(vectors[q] @ vectors[j]), abs=1e-12) for q, x in found.items() for j, s in x)


def test_copies_tie_by_id_and_unsound_vectors_take_no_part(spark):
    rows = [(i, [1.0, 0.1, 0.3]) for i in range(60)] + [(60, None), (80, [0.0, 0.0, 0.0]), (100, [float("nan"), 1.0, 1.0]), (120, [None, 1.0, 1.0]), (140, []), (None, [9.0, 9.0, 9.0]), (160, [1.0, 2.0]), (161, [1.0, 1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), block_rows=16).orderBy("query_id", "rank").collect()
    expected = full_search(rows, 20, 20)
    assert [(r.query_id, r.vec_id) for r in found] == [(q, j) for q in sorted(expected) for j, _ in expected[q]]


def test_empty_table_and_the_stopping_limit(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0
    assert chi_square_limit(0.05, 8) == pytest.approx(15.507, abs=1e-3)
