"""K-means segmentation of feature vectors.

One start often stops in a poor local optimum, so several starts (``k-means||``
and random initialisation, several seeds each) are tried and the lowest cost
wins.  Spark ML draws the first centres.  It would then need a job for each step of
each start; here all starts, whatever their number of groups, take each step together
in one pass over the vectors, each until nothing moves.  The features are
repartitioned by key and sorted first, so a seed gives the same result
however the input was split.  Labels are renumbered by falling cluster size,
then by smallest member key, so they do not depend on the seed that won.

Only the centres, their sizes and costs reach the driver.  The vectors stay cached
only while the starts are fitted; the assignment is written as a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.sources.sinks import write_table

DEFAULT_SEEDS = tuple(range(6))
INIT_MODES = ("k-means||", "random")
MAX_CONCURRENT_DRAWS = 8
# The feature rows of a partition, and the fewest partitions: a start depends on
# the partitions, so their number follows from the data and not from the cluster.
PARTITION_ROWS, LEAST_PARTITIONS = 10_000, 4
# Vectors that a task compares at once with all centres.
BLOCK_ROWS = 4096
# Centres that differ by less are the same: sums vary that much with their order.
STILL = 1e-12
# Segmentations that are written at the same time.
MAX_CONCURRENT_WRITES = 4
# Steps to number the fitted centres, at most.
MAX_SETTLING = 20


@dataclass
class Segmentation:
    """Result of a clustering: per-key labels and the renumbered centres."""

    labels: DataFrame  # key, cluster_label, distance
    members: DataFrame  # key, features, cluster_label
    centres: list[list[float]]  # indexed by renumbered label
    sizes: list[int]
    cost: float


def kmeans_segments(
    features: DataFrame,
    k: int = 5,
    key: str = "neighbourhood",
    seeds=DEFAULT_SEEDS,
    max_iter: int = 300,
) -> Segmentation:
    """Cluster ``features`` (key, features array<double>) into at most ``k``
    groups by squared Euclidean distance, each key weighted once.

    Fewer than ``k`` distinct vectors give fewer groups.  A start is judged after
    ``max_iter`` steps at most; the best one goes on until nothing moves.
    ``features`` is read several times."""
    return kmeans_segmentations(features, [(k, seeds)], key, max_iter)[0]


def kmeans_segmentations(
    features: DataFrame,
    wanted: Sequence[tuple[int, Iterable[int]]],
    key: str = "neighbourhood",
    max_iter: int = 300,
) -> list[Segmentation]:
    """A clustering like that of ``kmeans_segments`` for each ``k`` and its seeds in
    ``wanted``, all fitted in the same passes over ``features``."""
    n_distinct = features.select("features").distinct().limit(max(2, *[k for k, _ in wanted])).count()
    if n_distinct == 0:
        empty = features.select(key, F.lit(None).cast("int").alias("cluster_label"),
                                F.lit(None).cast("double").alias("distance")).limit(0)
        members = features.select(key, "features", F.lit(None).cast("int").alias("cluster_label")).limit(0)
        return [Segmentation(empty, members, [], [], 0.0) for _ in wanted]
    if n_distinct == 1:  # all alike: one group around that vector, nothing to fit
        only = features.select(key, "features", F.lit(0).alias("cluster_label"))
        summary = only.agg(F.count(F.lit(1)), F.first("features")).first()
        labels = only.select(key, "cluster_label", F.lit(0.0).alias("distance"))
        return [Segmentation(labels, only, [summary[1]], [summary[0]], 0.0) for _ in wanted]

    partitions = max(LEAST_PARTITIONS, -(-features.count() // PARTITION_ROWS))
    data = (
        features.select(key, "features", array_to_vector("features").alias("vec"))
        .repartition(partitions, key)
        .sortWithinPartitions(key)
        .cache()
    )

    def draw(start: tuple[int, int, str, int]) -> np.ndarray:
        _, k, mode, seed = start
        drawn = KMeans(k=k, seed=seed, maxIter=0, featuresCol="vec", predictionCol="raw_label", solver="row", initMode=mode).fit(data)
        return np.array(drawn.clusterCenters())

    starts = [(at, min(k, n_distinct), mode, seed) for at, (k, seeds) in enumerate(wanted) for mode in INIT_MODES for seed in seeds]
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_DRAWS, len(starts))) as pool:
        drawn = list(pool.map(draw, starts))
    blocks = data.select("features").mapInArrow(_packed, "width int, vectors binary").rdd
    blocks = blocks.map(lambda b: np.frombuffer(b.vectors).reshape(-1, b.width)).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = _fitted(blocks, drawn, max_iter)
    best = [min((f for f, start in zip(fitted, starts) if start[0] == at), key=lambda f: f[0])[1] for at in range(len(wanted))]
    best = _fitted(blocks, best)
    blocks.unpersist()
    data.unpersist()

    rows = write_table(features.select(key, "features").repartition(partitions, key), "kmeans_features")

    def segmentation(found: tuple[float, np.ndarray]) -> Segmentation:
        cost, centres = found
        labelled, centres, sizes = _settled(rows, key, centres.tolist())
        labelled = write_table(labelled, "kmeans_assigned")  # evaluated once
        labels = labelled.select(key, "cluster_label", "distance")
        return Segmentation(labels, labelled.select(key, "features", "cluster_label"), centres, sizes, cost)

    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_WRITES) as pool:
        return list(pool.map(segmentation, best))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of each ``BLOCK_ROWS`` rows as the bytes of one matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            vectors = batch.column(0).slice(start, BLOCK_ROWS)
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "width": pa.array([len(values) // len(vectors)], pa.int32()), "vectors": pa.array([values.tobytes()], pa.binary()),
            })


def _squares(vectors: np.ndarray, starts: list[np.ndarray]) -> list[np.ndarray]:
    """The squared distances of each start's centres (rows) to ``vectors`` (columns)."""
    centres = np.concatenate(starts)
    squares = centres @ vectors.T
    squares *= -2
    squares += (centres * centres).sum(axis=1)[:, None]
    squares += (vectors * vectors).sum(axis=1)
    return np.split(squares, np.cumsum([len(start) for start in starts])[:-1])


def _members(vectors: np.ndarray, starts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the centres of all ``starts`` in one row each: how many ``vectors`` are
    nearest to them among those of their start, and the sum of these.  Then the total
    squared distance of each start."""
    nearest, costs = [], []
    for own in _squares(vectors, starts):
        least, label = own[0].copy(), np.zeros(len(vectors), np.int32)
        for j in range(1, len(own)):
            label[own[j] < least] = j
            np.minimum(least, own[j], out=least)
        nearest.append(label == np.arange(len(own))[:, None])
        costs.append(least.sum())
    members = np.concatenate(nearest).astype(float)
    return members.sum(axis=1), members @ vectors, np.array(costs)


def _fitted(blocks: RDD, starts: list[np.ndarray], max_iter: int | None = None) -> list[tuple[float, np.ndarray]]:
    """The cost and the centres that each of ``starts`` ends with.  Each step moves
    the centres to the means of their members; a start that stands still is done."""
    centres, costs, moving = list(starts), [0.0] * len(starts), list(range(len(starts)))
    steps = 0
    while moving and steps != max_iter:
        steps += 1
        known = blocks.context.broadcast([centres[i] for i in moving])

        def step(part: Iterator[np.ndarray], known=known):
            total = None
            for vectors in part:
                found = _members(vectors, known.value)
                total = found if total is None else _added(total, found)
            return [] if total is None else [total]

        sizes, sums, found_costs = blocks.mapPartitions(step).treeReduce(_added)
        known.destroy()
        first, left = 0, []
        for i, cost in zip(moving, found_costs):
            own = slice(first, first + len(centres[i]))
            first = own.stop
            size = sizes[own, None]
            means = np.where(size > 0, sums[own] / np.maximum(size, 1), centres[i])  # a centre without members stays
            if not np.allclose(means, centres[i], rtol=STILL, atol=STILL):
                left.append(i)
            centres[i], costs[i] = means, float(cost)
        moving = left
    return list(zip(costs, centres))


def _added(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def _squares_to(centres: list[list[float]]):
    """A function of a vector column: its squared distance to each centre, free of the
    rounding that products bring."""

    @F.pandas_udf("array<double>")
    def squares(vectors: pd.Series) -> pd.Series:
        rows = np.array(vectors.tolist()).reshape(len(vectors), -1)
        return pd.Series([*np.stack([((rows - c) ** 2).sum(axis=1) for c in np.array(centres)], axis=1)])

    return squares


def _settled(rows: DataFrame, key: str, centres: list[list[float]]) -> tuple[DataFrame, list[list[float]], list[int]]:
    """``rows`` with the label of their nearest centre and its distance, the
    centres and the sizes, such that the centres are the means of their members,
    sizes fall with the labels and ties in distance go to the lower label.

    The centres are fitted already, so this takes a step or two: one to number
    them, and more only if that moves a row that lies between two centres."""
    for _ in range(MAX_SETTLING):
        measured = rows.select("*", _squares_to(centres)("features").alias("squares")).select("*", F.array_min("squares").alias("least"))
        label = (F.array_position("squares", F.col("least")) - 1).cast("int")
        labelled = measured.select(key, "features", label.alias("cluster_label"), F.sqrt("least").alias("distance"))
        groups = labelled.groupBy("cluster_label").agg(
            F.count(F.lit(1)).alias("size"), F.min(key).alias("first"), Summarizer.mean(array_to_vector("features")).alias("mean")
        ).collect()
        groups.sort(key=lambda g: (-g["size"], g["first"] is None, g["first"]))
        means = [g["mean"].toArray().tolist() for g in groups]
        apart = max((abs(x - y) for c, m in zip(centres, means) for x, y in zip(c, m)), default=0.0)
        if [g["cluster_label"] for g in groups] == list(range(len(centres))) and apart < 1e-12:
            break
        centres = means
    return labelled, centres, [g["size"] for g in groups]


def centre_weights(seg: Segmentation, vocab: list[str]) -> DataFrame:
    """cluster_label, size, rank, venue_category, weight for every category
    whose centre weight (mean of its feature over the cluster's members) is
    above 0, ranked within each label by falling weight then category."""
    exploded = seg.members.select("cluster_label", F.posexplode("features").alias("i", "w"))
    means = exploded.groupBy("cluster_label", "i").agg(
        F.count(F.lit(1)).alias("size"), F.avg("w").alias("weight")
    )
    names = F.array(*[F.lit(v) for v in vocab]) if vocab else F.array().cast("array<string>")
    positive = means.filter(F.col("weight") > 0).withColumn("venue_category", F.get(names, F.col("i")))
    order = Window.partitionBy("cluster_label").orderBy(F.desc("weight"), F.col("venue_category"))
    ranked = positive.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("cluster_label", "size", "rank", "venue_category", "weight")
