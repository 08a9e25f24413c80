"""Near-duplicate groups against all-pairs comparison on rows made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from venuescope.operators.components import _large_star, _small_star, connected_components
from venuescope.llm.near_duplicates import _buckets, _still_apart, near_duplicate_groups


def all_pairs(rows, shingle, percent):
    """id -> (size of its set, smallest id reached)."""
    sets = {}
    for i, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(w[k : k + shingle]) for k in range(len(w) - shingle + 1)} or ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(s), least[i]) for i, s in sets.items()}


def made_up_documents(seed):
    rng = random.Random(seed)
    words = [f"W{i}é" if i % 9 == 0 else f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([2, 3, 30, 80, 200]))]
        for _ in range(rng.choice([1, 1, 2, 5, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy) if rng.random() < 0.8 else "\n ".join(copy).upper())
    rows += ["", None, "  ", "", "one", "One"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("seed", "bucket_size"), [(1, 1000), (2, 7)])
def test_same_groups_as_comparing_all_pairs(spark, seed, bucket_size):
    rows = made_up_documents(seed)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4, bucket_size=bucket_size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, 4, 80)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_work_on_a_large_group_grows_with_its_size(spark):
    sketches = spark.createDataFrame([(i, [1, 2]) for i in range(400)], "doc_id long, bands array<long>")
    buckets = _buckets(sketches, 10).cache()
    sizes = [len(r.members) for r in buckets.collect()]
    assert sum(sizes) == 2 * 400 and max(sizes) < 30
    linked = spark.createDataFrame([(i, 0) for i in range(400)], "node long, component long")
    assert _still_apart(buckets, linked, 10).count() == 0
    # Document 7 is in no component: it meets each other one once in each band.
    pairs = _still_apart(buckets, linked.where("node <> 7"), 10).where("doc_id <> 7")
    assert pairs.count() == 2 * 399 and pairs.select("doc_id").distinct().count() == 399


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "A B C D E F"), (None, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [("2", "2", True), ("3", "2", False), ("3", "2", False), ("None", "None", True), ("None", "None", True)]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star + [(5, 5)], "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_components_are_not_joined_in_the_driver(spark, capsys):
    edges = spark.createDataFrame([(i, 0) for i in range(1, 50)], "a long, b long")
    for step in (_large_star, _small_star):
        step(edges).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
