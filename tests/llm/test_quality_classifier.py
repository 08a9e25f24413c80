"""Word vectors against plain Python, and accuracy on documents held out.  All
documents are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from venuescope.llm import quality_classifier as quality

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def made_up(n=600):
    rng = random.Random(3)
    words = ["the", "house", "of", "green", "à", "river", "under", "stone", "is", "9"]
    rows, labels = [], []
    for i in range(n):
        good = rng.random() < 0.7
        text = " ".join(rng.choice(words) + ("" if good else rng.choice(["!!", "***", "$$"])) for _ in range(rng.randint(5, 80)))
        rows.append((i, text, "replaced"))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_documents_and_odd_rows(spark):
    rows, labels = made_up()
    rows += [(1000, None, None), (1001, "", None), (1002, "the house " * 40_000, None), (7, rows[7][1], None), (None, "stone of", None)]
    labels += [(5, None), (6, 7), (None, 1), (labels[9][0], labels[9][1])]
    found = quality.document_quality_scores(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    truth = dict(labels[:600])
    unseen = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(unseen) > 80 and sum((r.score >= 0.5) == truth[r.doc_id] for r in unseen) > 0.97 * len(unseen)
    score = {r.doc_id: r.score for r in found}
    assert score[1000] == score[1001] and score[1002] > 0.5


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_labels_of_one_kind_or_none(spark, labels):
    docs = spark.createDataFrame([(1, "a b", None), (2, "c", None)], DOCS)
    found = quality.document_quality_scores(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert [r.score for r in found] == [0.5, 0.5]
    assert quality.document_quality_scores(docs.limit(0), spark.createDataFrame(labels, LABELS)).count() == 0


def test_contexts_equal_plain_sums():
    texts = ["one two!! three  one", None, "é|x", ""]
    codes, counts = quality.tokens(pa.array(texts))
    plain = [re.findall(r"\w+|[^\w\s]+", t or "") for t in texts]
    assert counts.tolist() == [len(t) for t in plain]
    assert codes[0] == codes[4] and len(set(codes.tolist())) == 7
    total = np.zeros(quality.ROWS * quality.SIZE, np.int64)
    quality._add_contexts(total, codes, counts)
    expected, begin = np.zeros((quality.ROWS, quality.SIZE), np.int64), 0
    for t in plain:
        for i in range(len(t)):
            for j in range(max(0, i - 2), min(len(t), i + 3)):
                if i != j:
                    for sign in range(quality.SIGNS):
                        bits = int(codes[begin + j]) >> 8 * sign & 255
                        expected[int(codes[begin + i]) >> 64 - quality.ROW_BITS, bits % quality.SIZE] += 1 if bits & 128 else -1
        begin += len(t)
    assert (total.reshape(expected.shape) == expected).all()


def test_document_vectors_are_means():
    vectors = np.random.default_rng(0).standard_normal((quality.ROWS, quality.SIZE)).astype(np.float32)
    texts = ["a b b", None, " ", "c!"]
    found = quality.pooled(pa.array(texts), vectors)
    for text, mean in zip(texts, found, strict=True):
        codes, _ = quality.tokens(pa.array([text], pa.string()))
        rows = [vectors[int(c) >> 64 - quality.ROW_BITS] for c in codes]
        assert mean == pytest.approx(np.mean(rows, 0) if rows else np.zeros(quality.SIZE), abs=1e-5)
