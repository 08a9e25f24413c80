"""Passage removal against a brute-force version on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from venuescope.llm.substring_dedup import passage_digests, remove_repeated_passages


def brute_force(rows, window):
    """id -> (words, removed, text left), by comparing every window."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            first[tuple(w[k : k + window])] = min(i, first.get(tuple(w[k : k + window]), i))
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(k, k + window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def made_up_documents(seed, n=120):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "é", "ß x", "a", "b", "|", "Zu", "zu"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 40))] for _ in range(6)]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [rng.choice(vocabulary) for _ in range(rng.randint(0, 12))] for _ in range(rng.randint(0, 6))]
        text = "".join(w + rng.choice([" ", "\n", "\t ", "  "]) for part in parts for w in part)
        rows.append((i * 7 % n, text if rng.random() < 0.5 else text.rstrip()))
    return rows + [(n, ""), (n + 1, None), (n + 2, " \n "), (n + 3, "x " * 3000), (n + 4, "x " * 3000)]


@pytest.mark.parametrize("window", [4, 7, 12])
def test_same_words_are_removed_as_by_comparing_every_window(spark, window):
    rows = made_up_documents(window)
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text or "") for r in found.collect()) == brute_force(rows, window)


def test_digests_of_fifty_word_windows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(5, f"before {passage} after"), (3, passage), (9, " ".join(passage.split()[:49])), (7, None)]
    found = {r.doc_id: r for r in passage_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, n, removed, left in brute_force(rows, 50):
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (n, removed, hashlib.sha256(left.encode()).hexdigest())
    assert found[5].n_removed == 60 and found[9].n_removed == 0


def test_other_columns_nulls_and_repeated_rows_pass_through(spark):
    text = "a b c d e f g h"
    rows = [(1, text, "x", 4), (1, text, "x", 4), (None, text, None, None), (2, None, "y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string, n_words int")
    found = sorted((str(r.doc_id), str(r.text), str(r.bucket), r.n_words) for r in remove_repeated_passages(docs, 4).collect())
    assert found == [("1", text, "x", 8), ("1", text, "x", 8), ("2", "None", "y", 0), ("None", "", "None", 8)]


def test_empty_table(spark):
    assert passage_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
