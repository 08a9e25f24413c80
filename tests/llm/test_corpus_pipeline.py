"""The stages from documents to packed sequences, on documents made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, quality string, n_words string, `a.b` string"
EXTRA = ("kept", "good", "many", "dot")


def prose(rng, letters, common, n=120):
    """Words of a language with sentences, so that no two texts are alike."""
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) if rng.random() < 0.6 else rng.choice(common) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def rows_of(docs):
    return {r.doc_id: r for r in docs.collect()}


def test_stages_keep_clean_documents_once_and_their_columns(spark):
    rng = random.Random(7)
    english = [prose(rng, "etaoinshrdlu", ["the", "of", "and", "to", "in", "is"]) for _ in range(12)]
    greek = [prose(rng, "αβγδεηικλμνοπρστ", ["και", "το", "να"]) for _ in range(12)]
    texts = {i: (t, "en") for i, t in enumerate(english)} | {100 + i: (t, "el") for i, t in enumerate(greek)}
    rows = [(i, t, lang, "web", 0, *EXTRA) for i, (t, lang) in texts.items()]
    odd = [(500, None, None, None, 0, *EXTRA), (501, "", "en", "web", 0, *EXTRA), (502, "$$ %% " * 80, "en", "web", 0, *EXTRA)]
    copies = [rows[3], (600, english[4] + " end", "en", "web", 0, *EXTRA)]
    docs = spark.createDataFrame(rows + odd + copies, SCHEMA)

    kept = pipeline.keep_prose(spark, docs, "")
    assert set(rows_of(kept)) == {*texts, 600} and kept.columns == docs.columns
    single = pipeline.keep_one_of_each_group(spark, kept, "")
    assert Counter(r.doc_id for r in single.collect()) == Counter(list(texts))

    shared = [(700, english[5], "en", "web", 0, *EXTRA), (701, english[5] + " " + greek[0].replace("α", "ω"), None, None, 0, *EXTRA)]
    whole = single.union(spark.createDataFrame(shared, SCHEMA))
    left = pipeline.remove_shared_passages(spark, whole, "")
    found = rows_of(left)
    assert set(found) == {*texts, 701} and found[701].text == greek[0].replace("α", "ω")
    assert all(r.n_chars == len(r.text) and tuple(r)[5:] == EXTRA for r in found.values())

    mixed = pipeline.mix_sources(spark, left, "")
    assert mixed.columns == docs.columns and max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2
    assert pipeline.pack_sequences(spark, mixed, "").count() > 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
