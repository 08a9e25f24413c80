"""Language-model scores by a hashed maximum-entropy model.

Words lie in a tree of classes.  The probability of a token is that of its class,
given the tokens before it, times those of its subclasses on the way down, times the
token's share of its last subclass in the corpus.  Each level has a softmax of its
own.  It starts from the branches' shares of the corpus, and moves them by hashed
features of the context: the word before, the word two before (a skip), and the
classes of the two as a pair.  A class follows from a
word's last two bytes and a subclass from its hash, so unseen words have them too,
and share one unit of smoothing in each last subclass.  The probabilities of all
tokens sum to one.

Training runs in rounds over the whole corpus.  In each, every task updates a
copy of the weights by the gradients of its documents, and the changes are
averaged by tokens.  The counts of the corpus's tokens, as many as it has, are
looked up through packed hash buckets (``exchange``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.exchange import CHUNK, bucket_slices, pack_planes, part_count, unpack, unpack_planes, with_chunk
from venuescope.llm.language_id import fold
from venuescope.llm.words import blocks, mix, split_words
from venuescope.sources.sinks import write_table

#: Levels of the tree, and branches of each class; the last class of the first level
#: holds the end of a text alone.
LEVELS, CLASSES, CLASS_BITS = 3, 16, 4
END_CLASS, END_CODE = CLASSES - 1, np.uint64(0x0E0F7E87)
CELLS = CLASSES**LEVELS
#: Features of a token, and rows of the weight table of a level.
FEATURES, ROW_BITS = 3, 14
ROWS = 1 << ROW_BITS
ROUNDS, BATCH, STEP = 3, 8192, 1.5
#: Rows of the weight tables that travel as one packed row.
SLICE = 1024


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, and tokens of each text: its words with
    A-Z lower-cased, then an end."""
    words = split_words(text, lower=True)
    last = words.data[words.ends - 1].astype(np.uint32)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint32)
    kind = ((last * np.uint32(40503) + before * np.uint32(60493)) >> np.uint32(7)) % np.uint32(END_CLASS)
    ends = words.first_words()[1:]
    return np.insert(words.codes(), ends, END_CODE), np.insert(kind, ends, END_CLASS).astype(np.uint8), words.counts + 1


def _cells(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The last subclass of each token; its digits to the base ``CLASSES`` are the
    class and the subclasses on the way."""
    return kinds.astype(np.int64) * (CELLS // CLASSES) + (codes & np.uint64(CELLS // CLASSES - 1)).astype(np.int64)


def _contexts(codes: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The hashes of each token's features, one row a feature."""
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    word = [np.where(place >= back, np.roll(codes, back), np.uint64(back)) for back in (1, 2)]
    kind = [np.where(place >= back, np.roll(kinds, back), CLASSES + back).astype(np.uint64) for back in (1, 2)]
    return np.stack([mix(word[0] + np.uint64(1)), mix(word[1] + np.uint64(2)), mix(kind[0] * np.uint64(64) + kind[1])])


def _priors(sums: np.ndarray) -> list[np.ndarray]:
    """For each level the logarithm of what each branch of each class holds, less
    that of the largest."""
    held = [_cell_totals(sums).reshape(CLASSES**level, CLASSES, -1).sum(2) for level in range(LEVELS)]
    return [np.log(h / h.max(1, keepdims=True)).astype(np.float32) for h in held]


def _cell_totals(sums: np.ndarray) -> np.ndarray:
    """The tokens of each last subclass, smoothed as the token counts are."""
    return sums[0] + 0.5 * (sums[1] + 1)


def _choices(codes: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level the class above of every token, the weight rows of its
    features, which follow from its context and that class, and the branch that it
    takes.  Rows are small numbers, which sort fast."""
    contexts, cells = _contexts(codes, kinds, counts), _cells(codes, kinds)
    for level in range(LEVELS):
        below = cells >> CLASS_BITS * (LEVELS - 1 - level)
        above = below >> CLASS_BITS
        place = above.astype(np.uint64) + np.uint64(1 << CLASS_BITS * level)
        hashed = (contexts ^ place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        yield above, (hashed >> np.uint64(64 - ROW_BITS)).astype(np.uint16), below & (CLASSES - 1)


def _weigh(prior: np.ndarray, above: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each of one level's branches by its score, and their sum."""
    scores = np.take(prior, above, axis=0)
    for row in rows:
        scores += np.take(weights, row, axis=0)
    np.minimum(scores, 80, out=scores)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(CLASSES, np.float32) + np.float32(1e-30)


def _step(prior: np.ndarray, above: np.ndarray, weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> None:
    """Move ``weights`` along the gradient of the log probabilities of what was
    ``chosen``."""
    gradient, total = _weigh(prior, above, weights, rows)
    gradient *= (-1 / total)[:, None]
    gradient[np.arange(len(chosen)), chosen] += 1
    for row in rows:
        order = np.argsort(row, kind="stable")
        row = row[order]
        first = np.flatnonzero(np.diff(row.astype(np.int32), prepend=-1))
        total = np.add.reduceat(np.take(gradient, order, axis=0), first, axis=0)
        row = row[first]
        squares[row] += np.einsum("ij,ij->i", total, total)
        total *= (STEP / FEATURES / np.sqrt(squares[row]))[:, None]
        weights[row] += total


def _learn(batches: Iterator[pa.RecordBatch], weights: np.ndarray, priors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """This task's changes of the weights by its documents, times its tokens."""
    own, squares, seen = weights.copy(), np.ones(weights.shape[:2], np.float32), 0
    for batch in batches:
        for _, _, text in blocks(batch["text"]):
            codes, kinds, counts = _tokens(text)
            for level, (above, rows, chosen) in enumerate(_choices(codes, kinds, counts)):
                for at in range(0, len(codes), BATCH):
                    some = slice(at, at + BATCH)
                    _step(priors[level], above[some], own[level], squares[level], rows[:, some], chosen[some])
            seen += len(codes)
    if seen:
        moved = ((own - weights) * np.float32(seen)).reshape(-1, SLICE, CLASSES)
        parts = [part.tobytes() for part in moved]
        yield pa.record_batch([pa.array(np.arange(len(parts))), pa.array([float(seen)] * len(parts)), pa.array(parts)], ["slice", "tokens", "moved"])


def _sum_moves(key: tuple, rows: pa.Table) -> pa.Table:
    total = np.zeros(SLICE * CLASSES)
    for packed in rows["moved"].to_pylist():
        total += np.frombuffer(packed, np.float32)
    tokens = sum(rows["tokens"].to_pylist())
    return pa.table({"slice": [key[0].as_py()], "moved": [(total / tokens).astype(np.float32).tobytes()]})


def train(docs: DataFrame, priors: list[np.ndarray], rounds: int = ROUNDS) -> np.ndarray:
    """The weights of each level, learned from the texts of
    ``docs`` in ``rounds`` parts; the tables have a fixed size."""
    weights = np.zeros((LEVELS, ROWS, CLASSES), np.float32)
    for turn in range(rounds):
        part = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(rounds)) == turn).select("text")
        shared = docs.sparkSession.sparkContext.broadcast((weights, priors))
        moves = part.mapInArrow(lambda batches, shared=shared: _learn(batches, *shared.value), "slice long, tokens double, moved binary")
        found = moves.groupBy("slice").applyInArrow(_sum_moves, "slice long, moved binary").collect()
        weights = weights.copy()
        for r in found:
            weights.reshape(-1, SLICE, CLASSES)[r.slice] += np.frombuffer(r.moved, np.float32).reshape(SLICE, CLASSES)
    return weights


def _chunk_tokens(rows: pa.Table) -> Iterator[tuple]:
    """Per block of texts what ``_tokens`` gives, and whether each token trains."""
    for at, to, text in blocks(rows["text"]):
        codes, kinds, counts = _tokens(text)
        yield codes, kinds, counts, np.repeat(~rows["held_out"].slice(at, to - at).to_numpy(), counts)


def _ask(key: tuple, rows: pa.Table, parts: int) -> pa.Table:
    """A chunk's distinct tokens by bucket, with their class and their number in
    documents that train."""
    tokens = list(_chunk_tokens(rows))
    code, first, place = np.unique(np.concatenate([t[0] for t in tokens]), return_index=True, return_inverse=True)
    kind = np.concatenate([t[1] for t in tokens])[first]
    count = np.bincount(place, np.concatenate([t[3] for t in tokens]), len(code)).astype(np.uint32)
    bucket = (code >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # ascends with the code
    out = [(b, key[0].as_py(), code[s].tobytes(), kind[s].tobytes(), pack_planes(count[s])) for b, s in bucket_slices(bucket, parts)]
    columns = list(zip(*out, strict=True))
    return pa.table([pa.array(c, t) for c, t in zip(columns, (*[pa.int32()] * 2, *[pa.binary()] * 3), strict=True)], names=["bucket", CHUNK, "codes", "kinds", "counts"])


def _answer(key: tuple, rows: pa.Table) -> pa.Table:
    """The corpus's count of all that a chunk asks for, in its order; and as
    chunk -1 the tokens and distinct tokens of each last subclass."""
    asked = [np.frombuffer(x, np.uint64) for x in rows["codes"].to_pylist()]
    code, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    total = np.bincount(place, np.concatenate([unpack_planes(x, np.uint32) for x in rows["counts"].to_pylist()]), len(code))
    ends = np.cumsum([len(x) for x in asked])
    answers = [pack_planes(total[place[end - len(x) : end]].astype(np.uint32)) for x, end in zip(asked, ends, strict=True)]
    cell = _cells(code, unpack(rows["kinds"], np.uint8)[first])
    answers.append(np.concatenate([np.bincount(cell, x, CELLS) for x in (total, total > 0)]).astype(np.int64).tobytes())
    chunks = [*rows[CHUNK].to_pylist(), -1]
    return pa.table([pa.array(chunks, pa.int32()), pa.array([key[0].as_py()] * len(chunks), pa.int32()), pa.array(answers)], names=[CHUNK, "bucket", "counts"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Base-10 log probabilities of each row's whole text.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; rows held out are scored
    but not learned from.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that the training texts hold), ``train_tokens``,
    ``base_score`` by smoothed token counts alone, and ``score`` by the model.
    A null text counts as empty.
    """
    parts = part_count(docs.sparkSession)
    docs = docs.select("doc_id", "text", "held_out")
    chunked = with_chunk(docs, "doc_id", parts)
    asked = chunked.groupBy(CHUNK).applyInArrow(lambda key, rows: _ask(key, rows, parts), f"bucket int, {CHUNK} int, codes binary, kinds binary, counts binary")
    answers = write_table(asked.groupBy("bucket").applyInArrow(_answer, f"{CHUNK} int, bucket int, counts binary"), "token_counts")
    sums = np.zeros((2, CELLS), np.int64)
    for row in answers.where(F.col(CHUNK) == -1).select("counts").toLocalIterator():
        sums += np.frombuffer(row[0], np.int64).reshape(2, CELLS)
    model = docs.sparkSession.sparkContext.broadcast((train(docs.where("not held_out"), _priors(sums)), sums))
    found = answers.where(F.col(CHUNK) >= 0)
    return chunked.groupBy(CHUNK).cogroup(found.groupBy(CHUNK)).applyInArrow(
        lambda rows, counts: _score(rows, counts, *model.value),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _log_model(weights: np.ndarray, priors: list[np.ndarray], codes: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Base-10 log probability of each token's last subclass."""
    out = np.zeros(len(codes))
    for level, (above, rows, chosen) in enumerate(_choices(codes, kinds, counts)):
        for at in range(0, len(codes), BATCH):
            some = slice(at, at + BATCH)
            branches, total = _weigh(priors[level], above[some], weights[level], rows[:, some])
            chances = np.log(np.maximum(branches[np.arange(len(total)), chosen[some]], 1e-30) / total)
            # The end has no others in its class.
            out[some] += np.where(kinds[some] == END_CLASS, 0, chances) if level else chances
    return out / np.log(10)


def _score(rows: pa.Table, answers: pa.Table, weights: np.ndarray, sums: np.ndarray) -> pa.Table:
    packed = answers.sort_by("bucket")["counts"].to_pylist()
    counts = np.concatenate([unpack_planes(x, np.uint32) for x in packed])
    texts = list(_chunk_tokens(rows))
    counts = counts[np.unique(np.concatenate([t[0] for t in texts]), return_inverse=True)[1]]
    everything = sums[0].sum()
    base_total = np.log10(everything + 0.5 * (sums[1].sum() + 1))
    cell_total, priors = np.log10(_cell_totals(sums)), _priors(sums)
    out, begin = [], 0
    for codes, kinds, lengths, _ in texts:
        count, begin = counts[begin : begin + len(codes)], begin + len(codes)
        share = np.log10(count + 0.5)
        score = _log_model(weights, priors, codes, kinds, lengths) + share - cell_total[_cells(codes, kinds)]
        first = np.cumsum(lengths) - lengths
        out.append((lengths, np.add.reduceat((count > 0).astype(np.int64), first), np.add.reduceat(share - base_total, first), np.add.reduceat(score, first)))
    lengths, seen, base, score = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({
        "doc_id": rows["doc_id"].cast(pa.int64()), "held_out": rows["held_out"], "n_tokens": pa.array(lengths), "n_known": pa.array(seen),
        "train_tokens": pa.array(np.full(len(lengths), everything)), "base_score": pa.array(base), "score": pa.array(score),
    })


def document_scores(docs: DataFrame) -> DataFrame:
    """``score_texts`` of ``docs``, with the rows of fold 1 held out."""
    return score_texts(docs.select("doc_id", "text", (fold(F.col("doc_id")) == 1).alias("held_out")))
