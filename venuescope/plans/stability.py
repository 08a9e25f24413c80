"""How far the segments depend on the clustering's random starts and on the
number of groups."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.operators.clustering import DEFAULT_SEEDS, kmeans_segmentations

# Random seeds that each run tries.
SEEDS_PER_RUN = 6

STABILITY = "run_a int, run_b int, n_names bigint, n_changed bigint, overlap array<array<bigint>>"


def most_shared(overlap: list[list[int]]) -> int:
    """The most members that two groupings share when each group of the first is
    matched with at most one of the second.  ``overlap[i][j]`` counts the members
    of groups i and j.  Works through the sets of matched groups."""
    best = {0: 0}
    for row in overlap:
        after = dict(best)
        for used, shared in best.items():
            for j, count in enumerate(row):
                if not used >> j & 1:
                    now = used | 1 << j
                    after[now] = max(after.get(now, 0), shared + count)
        best = after
    return max(best.values())


def compare_runs(labelled: DataFrame, runs: list[int], key: str = "neighbourhood") -> DataFrame:
    """Each pair of ``runs`` over the same names: names in both groups, and how
    many change their group.  ``labelled`` has ``run``, the key and
    ``cluster_label``, one row for each run and name.  A few numbers a pair reach
    the driver."""
    by_name = labelled.groupBy(key).pivot("run", runs).agg(F.first("cluster_label")).drop(key)
    by_name = by_name.groupBy(*[f"`{run}`" for run in runs]).count()  # names that move together
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("run_a"), F.lit(b).alias("run_b"), F.col(f"`{a}`").alias("i"), F.col(f"`{b}`").alias("j"))
        for at, a in enumerate(runs) for b in runs[at + 1 :]
    ]))
    counted = by_name.select("count", pairs.alias("p")).groupBy("p.run_a", "p.run_b", "p.i", "p.j").agg(F.sum("count").alias("n"))
    cells: dict[tuple[int, int], dict[tuple[int, int], int]] = {}
    for a, b, i, j, n in counted.collect():
        cells.setdefault((a, b), {})[i, j] = n
    rows = []
    for (a, b), found in sorted(cells.items()):
        overlap = [[found.get((i, j), 0) for j in range(max(j for _, j in found) + 1)] for i in range(max(i for i, _ in found) + 1)]
        names = sum(found.values())
        rows.append((a, b, names, names - most_shared(overlap), overlap))
    return labelled.sparkSession.createDataFrame(rows, STABILITY)


def cluster_stability(features: DataFrame, k: int, runs: int = 5) -> DataFrame:
    """Cluster ``features`` once for each run, with seeds of its own, and compare
    the groupings."""
    fitted = kmeans_segmentations(features, [(k, range(run * SEEDS_PER_RUN, (run + 1) * SEEDS_PER_RUN)) for run in range(runs)])
    labelled = [found.labels.select(F.lit(run).alias("run"), "neighbourhood", "cluster_label") for run, found in enumerate(fitted)]
    return compare_runs(reduce(DataFrame.unionByName, labelled), list(range(runs)))


def segment_count_choice(features: DataFrame, counts: range = range(2, 11)) -> DataFrame:
    """Cost and mean silhouette, by squared distances, of groupings with different
    numbers of groups; ``best`` marks the greatest silhouette.  Numbers above that
    of distinct vectors are left out."""
    evaluator = ClusteringEvaluator(featuresCol="vec", predictionCol="cluster_label", distanceMeasure="squaredEuclidean")
    n_distinct = features.select("features").distinct().limit(counts.stop).count()
    possible = [k for k in counts if k <= n_distinct]
    rows = []
    for k, found in zip(possible, kmeans_segmentations(features, [(k, DEFAULT_SEEDS) for k in possible]) if possible else []):
        cost = found.labels.agg(F.sum(F.pow("distance", F.lit(2)))).first()[0]
        silhouette = evaluator.evaluate(found.members.select("cluster_label", array_to_vector("features").alias("vec")))
        rows.append((k, float(cost), float(silhouette)))
    best = max(rows, key=lambda r: (r[2], -r[0]), default=None)
    return features.sparkSession.createDataFrame([(*r, r == best) for r in rows], "k int, cost double, silhouette double, best boolean")
