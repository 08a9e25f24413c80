"""Counts and base scores against plain Python, and a gain on held-out text,
on documents made up for the test."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from venuescope.llm.language_model import CELLS, CLASSES, END_CODE, LEVELS, ROWS, _log_model, _priors, _tokens, document_scores, score_texts

SCHEMA = "doc_id long, text string"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]


def made_up_documents():
    rng = random.Random(9)
    kinds = [["the", "house", "of", "É", "Green"], ["der", "grüne", "haus", "und", "zu"], ["X!!", "YY!!", "z!!"]]
    rows = []
    for i in range(400):
        words = rng.choice(kinds)
        rows.append((i, " ".join(rng.choice(words) + (str(rng.randint(0, 99)) if rng.random() < 0.1 else "") for _ in range(rng.randint(0, 120)))))
    return rows + [(1000, None), (1001, " \n"), (1002, "the " * 20000)]


def test_base_scores_and_held_out_gain(spark):
    rows = made_up_documents()
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    count = Counter(t for i, text in rows if not held_out[i] for t in tokens(text))
    total = sum(count.values())
    found = document_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(count[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score <= 0
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_probabilities_of_all_next_tokens_sum_to_one():
    weights = np.random.default_rng(0).standard_normal((LEVELS, ROWS, CLASSES)).astype(np.float32)
    priors = _priors(np.random.default_rng(1).integers(0, 50, (2, CELLS)))
    codes, kinds, counts = _tokens(pa.array(["a bb", None, "c"]))
    assert counts.tolist() == [3, 1, 2] and kinds[[2, 3, 5]].tolist() == [CLASSES - 1] * 3
    total = 0.0
    within = CELLS // CLASSES
    for cell in range(CELLS - within + 1):  # each last subclass, and the end
        kind, code = divmod(cell, within)
        next_code = np.uint64(code) if kind < CLASSES - 1 else END_CODE
        total += 10 ** _log_model(weights, priors, np.array([*codes[:2], next_code]), np.array([*kinds[:2], kind], np.uint8), np.array([3]))[2]
    assert total == pytest.approx(1, abs=1e-4)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    found = document_scores(spark.createDataFrame([(None, "a b"), (3, "a"), (3, "a")], SCHEMA)).collect()
    assert sorted(r.n_tokens for r in found) == [2, 2, 3] and not any(r.held_out for r in found if r.doc_id is None)
    assert document_scores(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_word_depends_on_the_words_before(spark):
    rng = random.Random(4)
    pairs = ["the cat", "my pat"]  # one class for both nouns, as often each
    rows = [(i, " ".join(rng.choice(pairs) for _ in range(30)), False) for i in range(200)]
    rows += [(1000, "the cat my pat " * 5, True), (1001, "the pat my cat " * 5, True)]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert score[1000] > score[1001] + 5
