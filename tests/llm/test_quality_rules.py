"""Counts of the quality rules against plain Python, and verdicts on made-up text."""

from __future__ import annotations

import random
import re

from venuescope.llm.quality_rules import quality_verdicts


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    twice = {w for w in windows if windows.count(w) > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
        len({j for k, w in enumerate(windows) if w in twice for j in range(k, k + 3)}),
    )


def test_counts_match_plain_python(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "the", "é", "𝔘x", "#|", "\n", "\n", " ", "\x0b", "\r", "\xa0", "0", "a b\n", "a b\n"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(0, 150))) for _ in range(150)]
    texts += [None, "", " \n", "a b c a b c", "x " * 5000]
    found = quality_verdicts(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()
    for r in found:
        expected = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (not r.base_failed)  # no language, no reference


def test_prose_is_kept_and_tables_and_shouting_are_not(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choice(["the", "of", "and", "to", *["".join(rng.choices("aeinrst", k=6)) for _ in range(8)]]) for _ in range(200)) for _ in range(40)]
    rows = [(i, t, "en") for i, t in enumerate(prose)]
    rows += [(100, " | ".join(f"c{i}" for i in range(80)), "en"), (101, " ".join(w.upper() + "!!" for w in prose[0].split()), "en"), (102, prose[1], None)]
    found = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found == {i: i not in (100, 101) for i in found} and len(found) == 43


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
