"""Quality scores by random-indexing word vectors and a small neural network.

Every token has an *index vector*, a few signs at places that follow from its
hash.  Its *word vector* is the sum of the index vectors around it, over the
whole corpus, less what any token would get at those places.  Tokens share a table
of fixed size by their hashes.  A document's vector is the mean of its tokens'
word vectors; a network of two layers turns it into a probability, calibrated by a
temperature on documents kept back from training.

A token is a run of letters and digits or a run of other signs, so signs stuck to
words count as tokens of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.exchange import pack_planes, unpack_planes
from venuescope.llm.language_id import fold
from venuescope.llm.words import BYTE_STEP, blocks, span_codes

#: Rows of the word-vector table, values of a vector, and signs of an index vector.
ROW_BITS, SIZE, SIGNS = 14, 32, 4
ROWS = 1 << ROW_BITS
#: Tokens on either side that count as context.
REACH = 2
#: Table rows that travel as one packed row.
SLICE = 1024
#: Labelled documents that the network is fitted on, those with the least hashes
#: of their ids; and the share of them that only calibrates it.
MOST_LABELLED, KEPT_BACK = 20_000, 5
#: Hidden units, passes, rows of a step, step size and weight decay.
HIDDEN, PASSES, BATCH, STEP, DECAY = 32, 60, 64, 0.003, 0.0005
#: A score from which a document counts as good.
GOOD = 0.3


def _kinds() -> np.ndarray:
    """Of each byte: 0 white space, 1 letters, digits and all bytes beyond ASCII,
    2 other signs."""
    return np.array([0 if b == 32 or 9 <= b <= 13 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


KINDS = _kinds()


def tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token of a block of texts, and the tokens of each text."""
    text = text.fill_null("")
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = KINDS[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    used = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][used], edges[1:][used]
    codes = span_codes(data.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_STEP)
    return codes, np.diff(np.searchsorted(starts, offsets))


def _rows(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def _add_contexts(total: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> None:
    """Add the index vectors around each token to its row of ``total``."""
    row, document = _rows(codes) * SIZE, np.repeat(np.arange(len(counts)), counts)
    for sign in range(SIGNS):
        bits = (codes >> np.uint64(8 * sign)).astype(np.int64) & 255
        place, up = bits & (SIZE - 1), bits & 128 > 0
        for back in range(1, REACH + 1):
            near = document[back:] == document[:-back]
            for own, other in ((slice(back, None), slice(None, -back)), (slice(None, -back), slice(back, None))):
                keys = row[own][near] + place[other][near]
                positive = up[other][near]
                total += np.bincount(keys[positive], minlength=len(total))
                total -= np.bincount(keys[~positive], minlength=len(total))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors from the whole texts of ``docs``, each of length
    one, or 0 where no token fell.  Tasks send partial sums of fixed size."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * SIZE, np.int64)
        for batch in batches:
            for _, _, text in blocks(batch["text"]):
                _add_contexts(total, *tokens(text))
        if total.any():
            parts = [pack_planes(part) for part in total.reshape(-1, SLICE * SIZE)]
            yield pa.record_batch([pa.array(np.arange(len(parts))), pa.array(parts)], ["slice", "sums"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(unpack_planes(x, np.int64) for x in rows["sums"].to_pylist())
        return pa.table({"slice": [key[0].as_py()], "sums": [total.tobytes()]})

    kind = "slice long, sums binary"
    found = docs.select("text").mapInArrow(contexts, kind).groupBy("slice").applyInArrow(add, kind).collect()
    sums = np.zeros((ROWS, SIZE))
    for r in found:
        sums[r.slice * SLICE : (r.slice + 1) * SLICE] = np.frombuffer(r.sums, np.int64).reshape(SLICE, SIZE)
    # What a token gets at each place by chance follows from its number of contexts.
    amount = np.abs(sums).sum(1, keepdims=True)
    sums -= amount * (sums.sum(0) / max(amount.sum(), 1))
    return (sums / np.maximum(np.sqrt((sums**2).sum(1, keepdims=True)), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array | pa.ChunkedArray, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros without tokens."""
    found = [np.zeros((0, SIZE), np.float32)]
    for _, _, text in blocks(texts):
        codes, counts = tokens(text)
        means = np.zeros((len(counts), SIZE), np.float32)
        some = counts > 0
        if some.any():
            first = (np.cumsum(counts) - counts)[some]
            means[some] = np.add.reduceat(vectors[_rows(codes)], first, axis=0) / counts[some, None]
        found.append(means)
    return np.concatenate(found)


@dataclass
class QualityModel:
    """A network over standardised document vectors."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of the hidden layer and the output
    temperature: float = 1.0

    def scores(self, means: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        hidden_weights, hidden, weights, offset = self.layers
        inner = np.tanh((means - self.centre) / self.spread @ hidden_weights + hidden)
        return 1 / (1 + np.exp(-np.clip((inner @ weights + offset) / self.temperature, -50, 50)))


def _fit(model: QualityModel, means: np.ndarray, labels: np.ndarray) -> None:
    """Gradient steps with running first and second moments."""
    rng = np.random.default_rng(0)
    layers = model.layers
    first, second = ([np.zeros_like(x) for x in layers] for _ in range(2))
    inputs, turn = (means - model.centre) / model.spread, 0
    for _ in range(PASSES):
        order = rng.permutation(len(inputs))
        for at in range(0, len(order), BATCH):
            x, y = inputs[order[at : at + BATCH]], labels[order[at : at + BATCH]]
            inner = np.tanh(x @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -50, 50))) - y) / len(y)
            back = np.outer(error, layers[2]) * (1 - inner**2)
            gradients = [x.T @ back + DECAY * layers[0], back.sum(0), inner.T @ error + DECAY * layers[2], error.sum(keepdims=True)]
            turn += 1
            for layer, gradient, m, v in zip(layers, gradients, first, second, strict=True):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                layer -= STEP * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)


def train(docs: DataFrame, labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> QualityModel | None:
    """A model from the texts of ``docs`` and the ``quality`` (0 or 1) of the rows
    ``labelled`` (``doc_id``, ``text``, ``quality``); None unless both labels occur.
    At most ``most_labelled`` labelled rows are used."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    known = labelled.where("quality in (0, 1) and text is not null").withColumn("hash", F.xxhash64("doc_id"))
    # A bound on the hashes keeps the texts of all other rows out of the sort.
    last = known.select("hash").orderBy("hash").limit(most_labelled).agg(F.max("hash")).first()[0]
    if last is None:
        return None

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = pooled(batch["text"], shared.value)
            yield pa.record_batch([batch["hash"], batch["quality"], pa.array([m.tobytes() for m in means], pa.binary())], ["hash", "quality", "means"])

    near = known.where(F.col("hash") <= last).select("hash", F.col("quality").cast("int").alias("quality"), "text")
    rows = near.mapInArrow(pool, "hash long, quality int, means binary").orderBy("hash", "quality", "means").limit(most_labelled).collect()
    means = np.array([np.frombuffer(r.means, np.float32) for r in rows], float)
    labels = np.array([r.quality for r in rows], float)
    if len(set(labels)) < 2:
        return None
    back = np.arange(len(labels)) % KEPT_BACK == 0
    if len(set(labels[back])) < 2 or len(set(labels[~back])) < 2:
        back[:] = False  # too few to keep any back
    rng = np.random.default_rng(1)
    layers = [rng.standard_normal((SIZE, HIDDEN)) / np.sqrt(SIZE), np.zeros(HIDDEN), rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    model = QualityModel(vectors, means.mean(0), means.std(0) + 1e-6, layers)
    _fit(model, means[~back], labels[~back])
    if back.any():
        model.temperature = _temperature(model, means[back], labels[back])
    return model


def _temperature(model: QualityModel, means: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which documents kept back are most likely."""
    chance = np.clip(model.scores(means), 1e-12, 1 - 1e-12)
    scores, choices = np.log(chance / (1 - chance)), np.geomspace(0.1, 20, 120)
    loss = [np.logaddexp(0, np.where(labels > 0, -scores, scores) / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def with_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good.  A null text
    counts as empty.  Without a model every score is 0.5.  An earlier column of
    this name is replaced."""
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = QualityModel(*shared.value)
        return pd.Series(model.scores(pooled(pa.array(texts, pa.string()), model.vectors)), dtype=float)

    return docs.withColumn("score", score("text"))


def document_quality_scores(docs: DataFrame, labels: DataFrame, good: float = GOOD) -> DataFrame:
    """A quality score for each row of ``docs``, by labels outside fold 0:
    ``doc_id``, ``held_out``, ``score`` and ``predicted``, 1 from ``good`` on.

    ``labels`` has ``doc_id`` and ``quality``; a document may have several labels
    or none."""
    docs = docs.select("doc_id", "text", (fold(F.col("doc_id")) == 0).alias("held_out"))
    known = labels.where(fold(F.col("doc_id")) != 0).select("doc_id", "quality")
    model = train(docs, docs.join(known, "doc_id"))
    found = with_quality(docs, model)
    return found.select("doc_id", "held_out", "score", F.when(F.col("score") >= good, 1).otherwise(0).alias("predicted"))
