"""Totals after inserts, revisions and deletions, against counting anew."""

from __future__ import annotations

from collections import Counter

from venuescope.llm.token_rollups import TokenLedger, corpus_token_totals

CHANGES = "doc_id long, source string, lang string, tokenizer string, tokens long"


def totals(ledger):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in ledger.totals().collect()}


def test_batches_of_changes_and_replays(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    assert totals(ledger) == {}
    batches = [
        [(i, f"s{i % 3}", "en" if i % 2 else None, "v1", i) for i in range(20)],
        [(1, "s1", "en", "v1", 100), (2, "s0", None, "v1", 2), (3, "s0", "en", "v1", None), (50, None, "de", "v1", 7), (99, "s1", "en", "v1", None)],
        [(1, "s1", "en", "v2", 11), (50, None, "de", "v1", 8), (50, None, "de", "v1", 8), (3, "s9", "fr", "v1", 0)],
    ]
    now = {}
    for number, rows in enumerate(batches):
        changes = spark.createDataFrame(rows, CHANGES)
        assert ledger.apply(f"b{number}", changes)
        assert not ledger.apply(f"b{number}", changes)  # a replay changes nothing
        for doc, source, lang, version, tokens in rows:
            now[doc, version] = (source, lang, tokens)
        documents, tokens = Counter(), Counter()
        for (_, version), (source, lang, n) in now.items():
            if n is not None:
                documents[source, lang, version] += 1
                tokens[source, lang, version] += n
        assert totals(ledger) == {k: (n, tokens[k]) for k, n in documents.items()}


def test_totals_of_a_corpus(spark):
    docs = spark.createDataFrame([(1, "a b c.", "x", "en"), (2, None, "x", "en"), (3, "a", None, None), (None, "a", None, None)], "doc_id long, text string, source string, lang string")
    found = {(r.source, r.tokenizer): (r.documents, r.tokens) for r in corpus_token_totals(docs).collect()}
    assert found == {("x", "words"): (2, 3), ("x", "word_bpe_49k"): (2, 4), (None, "words"): (2, 2), (None, "word_bpe_49k"): (2, 2)}
    assert corpus_token_totals(docs.limit(0)).count() == 0


def test_each_row_without_an_id_counts(spark):
    rows = [(None, "a b", "x", "en"), (None, "a b", "x", "en"), (None, "a", "y", "de"), (None, None, "y", None), (1, "a", "x", "en"), (1, "a", "x", "en")]
    found = corpus_token_totals(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).where("tokenizer = 'words'")
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in found.collect()} == {("x", "en"): (3, 5), ("y", "de"): (1, 1), ("y", None): (1, 0)}
