"""Spelling variants against a comparison of all pairs, on words made up for
the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from venuescope.llm.spelling_variants import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(count, times=10):
    near = {w: sorted((v for v in count if one_edit(w, v)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] if v and count[v[0]] >= times * count[w] else None for w, v in near.items()}
    rows = set()
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, count[w], len(near[w]), count[form[w]] if form[w] else None))
    return rows


def made_up_words(rng, letters, least, most, n):
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(least, most))) for _ in range(n)]
    for _ in range(n):
        w = rng.choice(words)
        at = rng.randrange(len(w) + 1)
        words.append(w[:at] + rng.choice(["", rng.choice(letters)]) + w[at + rng.randint(0, 1):])
    return {w for w in words if len(w) >= least}


@pytest.mark.parametrize("letters, least, most", [("ab", 7, 10), ("abcdefé÷ÿÀ", 7, 9), ("aq", 2, 5)])
def test_near_words_equal_all_pairs(spark, letters, least, most):
    rng = random.Random(most)
    words = sorted(made_up_words(rng, letters, least, most, 300))
    count = {w: rng.randint(1, 9) for w in words}
    rows = spark.createDataFrame(list(count.items()), "word string, n long")
    found = {tuple(r) for r in near_words(rows, group_words=8, index_words=500).collect()}
    best = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-count[v], v)) for w in words}
    assert found == {(w, len(v), v[0], count[v[0]]) for w, v in best.items() if v}


def test_many_words_with_one_beginning(spark):
    words = {"abcdefgh" + a + b + c for a in "stuvwxyz" for b in "stuvwxyz" for c in "stuvwxyz"}
    rows = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    found = near_words(rows, group_words=30).collect()
    assert {r.n_near for r in found} == {21} and len(found) == len(words)


def test_forms_and_roots_of_whole_texts(spark):
    texts = ["Spelling " * 300, "SPELING speling " * 10, "spelin spelinK spelingg, spelingg; " * 2, "x" * 50_000 + "× " + "x" * 50_001, "x" * 50_000 + "×", None, "", "short word_words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = letter_runs(docs, 7)
    seen = [r.run for r in runs.collect()]
    count = {w: n for w, n in Counter(seen).items() if n >= 2}
    assert count["spelling"] == 300 and count["speling"] == 20 and len(count) == 5
    assert {tuple(r) for r in spelling_variants(runs).collect()} == expected(count)


def test_no_words_and_null_runs(spark):
    runs = spark.createDataFrame([(None,), ("once upon",), ("alonely",)], "run string")
    assert spelling_variants(runs).count() == 0
