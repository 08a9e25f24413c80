"""Packing is an exact round trip of what the tokenizer gives for whole texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from venuescope.llm.packing import packed_sequences, piece_digests
from venuescope.llm.tokens import default_tokenizer


def made_up_documents(special):
    rng = random.Random(8 + special)
    words = ["the%", "THE%!", "ß,", "íà.", "x9.", "9.", "é...", "“a”.", "dé'", "a'.", "A.b.", "~", "nein.'s", "e\u0301x.", "÷a", "ﬁ.", *special * ["<|endoftext|>", "a<|endoftext|>.", "<|ENDOFTEXT|>", "<|"],"The", "don't", "it's,", "houses!!", "|>", "Éáb", "ΑΣ", "x1y22", "a\xa0b", "'s", "o'LL've", "&&&", "_a", "zürich%%%", "𝔘", "İ", "ofherean", "\x1f"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", " \t"]) for _ in range(rng.choice([0, 1, 20, 200, 1500]))) for _ in range(80)]
    return [(i, t) for i, t in enumerate(texts)] + [(100, None), (101, " "), (102, "word " * 30000)]


@pytest.mark.parametrize("special", [0, 1])
def test_pieces_give_back_every_document(spark, special):
    rows = made_up_documents(special)
    pieces = packed_sequences(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length, p.window, p.step_group))
    for i, text in rows:
        joined = [token for _, ids, _ in sorted(parts[i]) for token in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(total == len(joined) for _, _, total in parts[i])
    for members in sequences.values():
        members.sort()
        assert [m[0] for m in members] == [sum(m[1] for m in members[:k]) for k in range(len(members))]
        length = sum(m[1] for m in members)
        assert length <= 2048 and length & (length - 1) == 0  # full, without padding
        assert {m[2] for m in members} == {length} and len({m[3] for m in members}) == 1


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    assert sum(r.length for r in piece_digests(docs).collect()) == 3 + 3 + 2
    assert piece_digests(docs.where("doc_id = 5")).count() == 0
