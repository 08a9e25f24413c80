"""Held-out accuracy on text made up of each language's common words."""

from __future__ import annotations

import random

import numpy as np

from venuescope.llm.language_id import document_languages, train
from venuescope.llm.quality_rules import COMMON_WORDS


def test_held_out_accuracy_and_texts_without_letters(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = rng.choice(sorted(COMMON_WORDS))
        rows.append((i, " ".join(rng.choice(COMMON_WORDS[lang]) for _ in range(rng.randint(15, 60))), lang if i % 7 else None, lang))
    odd = [(1000, None, "en", None), (1001, "", "en", None), (1002, "12 %", "de", None), (None, "the of and", None, None), (3, rows[3][1], rows[3][2], None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = document_languages(docs).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    held_out = [(r.lang_pred, rows[r.doc_id][3]) for r in found if r.held_out and r.doc_id < 400]
    assert 40 < len(held_out) < 120 and sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert {r.lang_pred for r in found if r.doc_id in (1000, 1001, 1002)} == {"und"}


def test_without_labels_or_rows(spark):
    schema = "doc_id long, text string, lang string"
    assert document_languages(spark.createDataFrame([(1, "the", None)], schema)).first().lang_pred == "und"
    assert document_languages(spark.createDataFrame([], schema)).count() == 0


def test_rare_languages_are_learned(spark):
    # Languages made up for the test, each with one document among many others.
    rare = [(1000 + i, f"{c}{c}a {c}o{c} " * 20, f"x{c}") for i, c in enumerate("bcdfghjk")]
    common = [(i, " ".join(COMMON_WORDS["en"]), "en") for i in range(600)]
    model = train(spark.createDataFrame(common + rare, "doc_id long, text string, lang string"), most_labelled=60)
    assert model.labels == ["en", *sorted(lang for *_, lang in rare)]
    assert all(np.abs(model.weights).sum(0) > 0)
