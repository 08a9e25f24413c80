"""Language identification by a sparse multinomial logistic regression.

A text's features are its hashed runs of two and three characters, weighted by
term frequency and inverse document frequency.  Document frequencies come from
all labelled documents.  The regression is trained with follow-the-regularised-
leader and elastic-net penalties on a bounded sample of each language, so that
rare ones are learned too, and a temperature fitted on a part kept back turns
its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.llm.words import blocks

UNKNOWN = "und"
FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS
#: Labelled documents that the regression is fitted on, shared evenly by the
#: languages; each may give as many as the bounds below, however many there are.
MOST_LABELLED = 2000
LEAST_SHARE, MOST_SHARE = 50, 1000
#: Step size, smoothing, and weights of the absolute and squared penalties.
STEP, SMOOTHING, ABSOLUTE, SQUARED = 0.3, 1.0, 0.02, 0.001
PASSES = 3
#: Documents whose counts are held at once.
ROWS = 256


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # features x labels, with the inverse document frequencies
    idf: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(_weighted(counts, self.idf) @ self.weights / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def _small_letters() -> np.ndarray:
    """The lower-case form of each code point below 0x250; others than letters
    become a space."""
    return np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else 32 for c in map(chr, range(0x250))], np.uint32)


def character_counts(texts: pa.ChunkedArray | pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The first row and the feature counts of runs of whole texts."""
    small = _small_letters()
    for row, _, text in blocks(texts):
        text = text.fill_null("")
        for at in range(0, len(text), ROWS):
            some = text.slice(at, ROWS).to_pylist()
            points = np.frombuffer("\0".join([*some, ""]).encode("utf-32-le"), np.uint32)
            ends = np.cumsum([len(x) + 1 for x in some])
            document = np.repeat(np.arange(len(some)), np.diff(ends, prepend=0))
            points = np.where(points < 0x250, small[np.minimum(points, 0x24F)], points)
            counts = np.zeros(len(some) * FEATURES, np.int64)
            two = points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA77)
            three = two[:-1] * np.uint32(0xC2B2AE3D) + points[2:] * np.uint32(0x27D4EB2F)
            for codes in (two, three):
                place = document[: len(codes)]
                inside = document[len(points) - len(codes) :] == place  # runs end with their text
                keys = place * FEATURES + ((codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - FEATURE_BITS))
                counts += np.bincount(keys[inside], minlength=len(counts))
            yield row + at, counts.reshape(len(some), FEATURES)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts.astype(np.float32)) * idf
    return values / np.maximum(np.sqrt((values**2).sum(1, keepdims=True)), 1e-9)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs, and their number at the end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for _, counts in character_counts(batch["text"]):
                seen[:-1] += (counts > 0).sum(0)
                seen[-1] += len(counts)
        yield pa.record_batch([pa.array(np.arange(len(seen))), pa.array(seen)], ["feature", "n"])

    found = np.zeros(FEATURES + 1, np.int64)
    for feature, n in docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        found[feature] = n
    return found


def train(labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> LanguageModel | None:
    """A model of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Document frequencies cover all its rows; the regression is fitted on the
    rows of each language with the smallest hashes of their ids: an even share
    of ``most_labelled``, but ``LEAST_SHARE`` to ``MOST_SHARE`` rows.  None if
    no row has a language.
    """
    labelled = labelled.where("lang is not null and text is not null").withColumn("hash", F.xxhash64("doc_id"))
    labels = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not labels:
        return None
    share = min(max(most_labelled // len(labels), LEAST_SHARE), MOST_SHARE)
    limits = _first_of_each(labelled.select("lang", "hash"), share).groupBy("lang").agg(F.max("hash").alias("last")).collect()
    seen = _document_frequencies(labelled)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + np.float32(1)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in character_counts(batch["text"]):
                values = _weighted(counts, idf)
                used = [np.flatnonzero(x).astype(np.uint16) for x in values]
                some = [batch[c].slice(row, len(counts)) for c in ("hash", "lang")]
                yield pa.record_batch([*some, pa.array([u.tobytes() for u in used]), pa.array([x[u].tobytes() for x, u in zip(values, used, strict=True)])], ["hash", "lang", "features", "amounts"])

    last = F.broadcast(labelled.sparkSession.createDataFrame(limits, "lang string, last long"))
    near = labelled.join(last, "lang").where("hash <= last").select("hash", "lang", "text")
    sample = _first_of_each(near, share)  # ids may repeat
    rows = sample.mapInArrow(sparse, "hash long, lang string, features binary, amounts binary").orderBy("hash").collect()
    place = {lang: i for i, lang in enumerate(labels)}
    learned, kept_back, seen_of = [], [], [0] * len(labels)
    for r in rows:
        label = place[r.lang]
        seen_of[label] += 1
        # A language of fewer than five documents keeps none back.
        (learned if seen_of[label] % 5 else kept_back).append((np.frombuffer(r.features, np.uint16), np.frombuffer(r.amounts, np.float32), label))
    weights = _fit(learned, len(labels))
    return LanguageModel(labels, weights, idf, _temperature(kept_back or learned, weights))


def _first_of_each(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of each ``lang`` with the smallest ``hash``."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return rows.withColumn("_rank_", rank).where(F.col("_rank_") <= n).drop("_rank_")


def _fit(data: list[tuple[np.ndarray, np.ndarray, int]], labels: int) -> np.ndarray:
    """Follow the regularised leader, one document after the other."""
    lead, squares = np.zeros((FEATURES, labels)), np.zeros((FEATURES, labels))

    def weights(lead: np.ndarray, squares: np.ndarray) -> np.ndarray:
        moved = np.sign(lead) * np.maximum(np.abs(lead) - ABSOLUTE, 0)
        return -moved / ((SMOOTHING + np.sqrt(squares)) / STEP + SQUARED)

    for _ in range(PASSES):
        for features, amounts, label in data:
            now, past = weights(lead[features], squares[features]), squares[features]
            error = _softmax(amounts @ now)
            error[label] -= 1
            gradient = amounts[:, None] * error
            squares[features] += gradient**2
            lead[features] += gradient - (np.sqrt(squares[features]) - np.sqrt(past)) / STEP * now
    return weights(lead, squares).astype(np.float32)


def _temperature(data: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> float:
    """The temperature under which documents kept back are most likely."""
    scores, label = np.array([x @ weights[f] for f, x, _ in data]), np.array([y for *_, y in data])
    choices = np.geomspace(0.02, 20, 120)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(label)), label] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability.  A text that
    is null or has no letter gets ``UNKNOWN`` and 0, as do all without a model.
    Earlier columns of these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        chances = [model.probabilities(counts) for _, counts in character_counts(pa.array(texts, pa.string()))]
        chances = np.concatenate(chances) if chances else np.empty((0, 1))
        return pd.DataFrame({"lang": [model.labels[i] for i in chances.argmax(1)] if len(chances) else [], "score": chances.max(1)})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found_", predict(F.col("text"))).withColumn("lang_pred", F.when(lettered, F.col("_found_.lang")).otherwise(UNKNOWN))
    return found.withColumn("score", F.when(lettered, F.col("_found_.score")).otherwise(0.0)).drop("_found_")


def fold(doc_id: Column) -> Column:
    """A fifth of all ids each, 0 to 4; rows without an id are in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(-1))


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of each row of ``docs`` by a model of the rows outside fold
    0: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    held_out = fold(F.col("doc_id")) == 0
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
