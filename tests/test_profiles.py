"""Profiles, rankings, wide layouts and the area rules on small rows."""

from __future__ import annotations

import pytest

from venuescope.operators.profiles import (
    category_frequency,
    distinct_category_count,
    feature_vectors,
    one_hot,
    profiles_wide,
    top_n_per_group,
    top_n_wide,
    vocabulary,
)
from venuescope.plans.areas import all_areas, combine_postal_rows, drop_sentinel

PAIRS = "neighbourhood string, venue_category string"


def test_shares_count_nulls_in_divisor(spark):
    pairs = spark.createDataFrame([("n", "x"), ("n", "x"), ("n", "y"), ("n", None)], PAIRS)
    shares = {r.venue_category: r.frequency for r in category_frequency(pairs).collect()}
    assert shares == {"x": 0.5, "y": 0.25}
    counts = distinct_category_count(pairs).first()
    assert (counts.n_categories, counts.n_non_null) == (3, 2)


def test_ranking_pads_and_breaks_ties(spark):
    pairs = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "z")], PAIRS)
    vocab = vocabulary(pairs)
    assert vocab == ["x", "y", "z"]
    profiles = category_frequency(pairs)
    ranked = {(r.neighbourhood, r.rank): r.venue_category for r in top_n_per_group(profiles, vocab, 2).collect()}
    assert ranked == {("a", 1): "x", ("a", 2): "y", ("b", 1): "z", ("b", 2): "x"}
    bare = {(r.neighbourhood, r.rank): r.venue_category
            for r in top_n_per_group(profiles, vocab, 2, include_zero=False).collect()}
    assert bare == {("a", 1): "x", ("a", 2): "y", ("b", 1): "z"}
    wide = {r.neighbourhood: (r.top_1, r.top_2) for r in top_n_wide(top_n_per_group(profiles, vocab, 2), 2).collect()}
    assert wide == {"a": ("x", "y"), "b": ("z", "x")}
    few = top_n_per_group(profiles, vocab, 5).filter("neighbourhood = 'b'").count()
    assert few == 3


def test_wide_forms_and_name_clashes(spark):
    pairs = spark.createDataFrame([("n", "Dept. Store"), ("n", "Neighborhood"), ("m", "Dept. Store")], PAIRS)
    vocab = vocabulary(pairs)
    wide = profiles_wide(category_frequency(pairs), vocab)
    assert wide.columns == ["neighbourhood", "Dept. Store", "Neighborhood"]
    rows = {r["neighbourhood"]: (r["Dept. Store"], r["Neighborhood"]) for r in wide.collect()}
    assert rows == {"n": (0.5, 0.5), "m": (1.0, 0.0)}
    flags = one_hot(pairs, vocab)
    assert flags.columns == ["neighbourhood", "Dept. Store", "Neighborhood"]
    clash = spark.createDataFrame([("n", "Spa"), ("n", "spa")], PAIRS)
    with pytest.raises(ValueError):
        one_hot(clash, vocabulary(clash))
    assert category_frequency(clash).count() == 2


def test_one_hot_mean_equals_profile(spark):
    pairs = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", None), ("b", "y")], PAIRS)
    vocab = vocabulary(pairs)
    means = {r[0]: tuple(r[1:]) for r in one_hot(pairs, vocab).groupBy("neighbourhood").mean().collect()}
    features = {r.neighbourhood: tuple(r.features) for r in feature_vectors(category_frequency(pairs), vocab).collect()}
    assert {k: tuple(round(x, 12) for x in v) for k, v in means.items()} == \
        {k: tuple(round(x, 12) for x in v) for k, v in features.items()}


ROWS = "url string, row_pos int, postcode string, borough string, neighbourhood string"


def test_area_rules(spark):
    # Made-up postal rows covering the sentinel and ordering rules.
    rows = spark.createDataFrame(
        [
            ("u", 1, "P1", "East", "B"), ("u", 2, "P1", "East", "A"), ("u", 3, "P1", "East", "B"),
            ("u", 4, "P2", "East", "Not assigned"),
            ("u", 5, "P3", "East", "A"), ("u", 6, "P3", "East", "Not assigned"),
            ("u", 7, "P4", "Not assigned", "Not assigned"),
            ("u", 8, "P5", None, "Z"),
            ("u", 9, None, "East", "Q"),
        ],
        ROWS,
    )
    kept = {r.postcode for r in drop_sentinel(rows).collect()}
    assert "P4" not in kept and "P5" in kept
    names = {r.postcode: r.neighbourhood for r in combine_postal_rows(rows).collect()}
    assert names["P1"] == "B,A,B" and names["P2"] == "East" and names["P3"] == "A,Not assigned"
    points = spark.createDataFrame(
        [("P1", 1.0, 2.0), ("P1", 1.5, 2.5), ("P3", 3.0, 4.0)], "postal_code string, latitude double, longitude double"
    )
    located = all_areas(rows, points)
    assert located.filter("postcode = 'P1'").count() == 2
    assert located.filter("postcode = 'P2'").first().latitude is None


def test_names_without_any_category_and_a_large_vocabulary(spark):
    pairs = spark.createDataFrame([("a", f"c{i:05}") for i in range(10_500)] + [("bare", None), ("bare", None)], PAIRS)
    vocab = vocabulary(pairs)
    assert len(vocab) == 10_500 and vocabulary(pairs, first=2) == ["c00000", "c00001"]
    profiles = category_frequency(pairs)
    ranked = top_n_per_group(profiles, vocab, 2, names=pairs).filter("neighbourhood = 'bare'").orderBy("rank").collect()
    assert [(r.venue_category, r.frequency) for r in ranked] == [("c00000", 0.0), ("c00001", 0.0)]
    features = {r.neighbourhood: r.features for r in feature_vectors(profiles, vocab, names=pairs).collect()}
    assert features["bare"] == [0.0] * 10_500 and abs(sum(features["a"]) - 1) < 1e-9


def test_an_area_without_a_name_keeps_its_own_shares(spark):
    pairs = spark.createDataFrame([(None, "Bar"), (None, "Bar"), (None, "Café"), ("a", "Zoo")], "neighbourhood string, venue_category string")
    shares, vocab = category_frequency(pairs), vocabulary(pairs)
    ranked = top_n_per_group(shares, vocab, 3, names=pairs).orderBy("neighbourhood", "rank").collect()
    assert [r.venue_category for r in ranked] == ["Bar", "Café", "Zoo", "Zoo", "Bar", "Café"]
    features = {r.neighbourhood: r.features for r in feature_vectors(shares, vocab, names=pairs).collect()}
    assert features == {None: [2 / 3, 1 / 3, 0.0], "a": [0.0, 0.0, 1.0]}
