"""Conversation repair against all possible edits of short conversations.  All
turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from venuescope.llm import conversation_repair as repair

GAPS = ["", *"ua", *map("".join, itertools.product("ua", repeat=2))]


def every_repair(rows):
    """Cost and edits of all repairs of up to two inserts between rows."""
    choices = []
    for initial, must_go, cut_off in rows:
        some = [("D", "", 3)]
        if not must_go:
            some += [("K", initial, cut_off), ("R", "u", 2 + cut_off), ("R", "a", 2 + cut_off)]
        choices.append(some)
    for edits in itertools.product(*choices):
        for gaps in itertools.product(GAPS, repeat=len(rows) + 1):
            roles = gaps[0] + "".join(e[1] + g for e, g in zip(edits, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(gaps[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(edits, gaps[1:]))
                yield sum(e[2] for e in edits) + 2 * sum(map(len, gaps)), audit


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])  # with 3, most hashes collide
def test_equals_the_best_of_all_repairs(monkeypatch, prime):
    monkeypatch.setattr(repair, "_PRIME", prime)
    rng = random.Random(5)
    for _ in range(40):
        rows = [(rng.choice("uuaasx"), rng.random() < 0.2, int(rng.random() < 0.3)) for _ in range(rng.randint(0, 3))]
        best = repair.begin()
        for row in rows:
            best = repair.after_row(best, *row)
        assert repair.cheapest(best) == min(every_repair(rows)), rows


def test_chains_compare_like_their_texts():
    rng = random.Random(6)
    chains = [repair.Edits(None, "")]
    for _ in range(300):
        chains.append(repair.Edits(rng.choice(chains[-40:]), rng.choice("DIKR")))
    for a, b in (rng.sample(chains, 2) for _ in range(2000)):
        assert a.text()[: b.length // 2] == a.first(min(a.length, b.length // 2)).text()
        if a.text() != b.text():
            assert repair.comes_first(a, b) == (a.text() < b.text())


def test_faults_repaired_texts_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 3, "assistant", "Good day"), (1, 3, "assistant", "Good day"),
        (1, 4, "user", " \n"), (2, None, None, None), (None, 1, "user", "Who?"), (None, 1, "assistant", "Me!  "), (3, 7, "user", "x" * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "left aside") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (1, 1, 1, 1, 1, 7, "KKKDD", sha("system:Be kind.", "user:Hello.", "assistant:Good day")),
        2: (0, 1, 0, 0, 0, 3, "D", sha("")),
        3: (0, 0, 0, 0, 0, 2, "KI", sha("user:" + "x" * 100_000 + ".", "assistant:")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 4, "IKKI", sha("user:", "assistant:Me!  ", "user:Who?", "assistant:")),
    }
    repaired, _ = repair.repair_conversations(turns.where("conv_id = 1"))
    assert [tuple(r) for r in repaired.orderBy("step").select("edit", "role", "text").collect()] == [
        ("K", "system", "Be kind."), ("K", "user", "Hello."), ("K", "assistant", "Good day"),
    ]


def test_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(turns, turns).count() == 0
