"""Approximate address look-up against edit distances of all pairs, on texts made
up for the test."""

from __future__ import annotations

import random

from venuescope.sources.gazetteer import fuzzy_geocode

ENTRIES = "address string, latitude double, longitude double, priority long, source string"


def edits(text):
    """All texts at one edit of ``text``."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    for c in "abéß":
        found |= {a + c + b for a, b in cuts} | {a + c + b[1:] for a, b in cuts if b}
    return found - {text}


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = sorted({"".join(rng.choice("abéß") for _ in range(rng.randint(1, 6))) for _ in range(400)})
    keys = {k: (i % 3, float(i)) for i, k in enumerate(rng.sample(texts, 120))}
    entries = [(f" {k.upper()} " if k.isascii() else k, lat, 1.0, priority, None) for k, (priority, lat) in keys.items()]
    entries += [(e[0], 99.0, 1.0, 9, None) for e in entries] + [("aaaaaaaaa", None, 1.0, 0, None), (None, 1.0, 1.0, 0, None)]
    requests = spark.createDataFrame([(t,) for t in [*texts, texts[0], None, "aaaaaaaab"]], "request string")
    found = {r.request: tuple(r)[1:] for r in fuzzy_geocode(requests, spark.createDataFrame(entries, ENTRIES)).collect()}
    expected = {}
    for text in texts:
        near = [(keys[k][0], k) for k in edits(text) & set(keys)]
        key = text if text in keys else min(near)[1] if near else None
        if key:
            expected[text] = (key, keys[key][1], 1.0, int(key != text))
    assert found == expected and len(expected) > 150
