"""Source budgets and the documents taken, on rows made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from venuescope.llm.source_mix import mixed_documents, mixed_sizes, targets


def test_targets_share_the_excess_of_full_sources():
    assert targets([100, 100, 100]) == pytest.approx([200.0, 500 / 3, 250 / 3])
    assert targets([10, 1000], (1,), 1.5, 2) == pytest.approx([20, 1495])
    assert sum(targets([5, 70, 900, 3, 0, 44])) == pytest.approx(1.5 * 1022)
    assert targets([0, 0]) == [0, 0] and targets([]) == []


def made_up_documents():
    rng = random.Random(6)
    rows = [(i, "w " * min(3000, int(rng.paretovariate(1) * 20)), rng.choice(["a", "a", "a", "b", "é", "Z", None])) for i in range(3000)]
    return rows + [(9000, None, "a"), (9001, "", "only empty"), (9002, " x\n", "one")]


def test_each_source_comes_near_its_target(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, source string").repartition(5)
    found = mixed_sizes(docs).collect()
    assert sorted(found) == sorted(mixed_sizes(docs.repartition(3)).collect())  # a rerun agrees
    assert {r.doc_id: r["size"] for r in found} == {i: len((t or "").split()) for i, t, _ in made_up_documents()}
    taken, size, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        longest[r.source] = max(longest[r.source], r["size"])
        assert r.taken in (0, r["size"], 2 * r["size"])
    names = sorted(size, key=lambda s: (s is None, s or ""))
    for name, target in zip(names, targets([size[n] for n in names]), strict=True):
        assert abs(taken[name] - target) <= longest[name] / 2 + 1e-6
        assert {(r.source_size, round(r.target, 3)) for r in found if r.source == name} == {(size[name], round(target, 3))}


def test_documents_are_repeated_with_all_their_columns(spark):
    docs = spark.createDataFrame([(i, "a b", "s", i, 0.5) for i in range(100)], "doc_id long, text string, source string, hash long, copies double")
    found = mixed_documents(docs.drop("copies"))
    assert found.columns == ["doc_id", "text", "source", "hash"] and found.count() == 150 and all(r.hash == r.doc_id for r in found.collect())


def test_empty_table(spark):
    assert mixed_sizes(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
