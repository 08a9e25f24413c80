"""Approximate nearest neighbours by stable projections in kd-trees.

Rows are dealt into blocks by a hash of their id.  A block projects its vectors
on a few random normal directions and puts the projections in a kd-tree.  A
query takes the tree's leaves in order of their projected distance and compares
its true distances with the leaf's vectors.  It stops once a chi-square test
says that a nearer vector would have shown up by now: the squared projected
distance of a vector at distance r is r squared times a chi-square variable.
The best of all blocks are merged.

Nearness is the inner product.  One more coordinate, which gives all indexed
vectors of a block the same length, turns it into distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Every row whose id is divisible by this is a query.
QUERY_STEP = 20
#: Projections (an even number), vectors in a leaf, and the chance that the
#: stopping test may leave of missing a neighbour.
PROJECTIONS, LEAF_SIZE, MISS = 8, 128, 0.05
#: Vectors of a block, and queries that search it in one task.
BLOCK_ROWS = 4096


def nearest_neighbours(vectors: DataFrame, k: int = NEIGHBOURS, query_step: int = QUERY_STEP, block_rows: int = BLOCK_ROWS, miss: float = MISS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner
    product in double precision) of each query's ``k`` nearest other rows,
    ties to the smaller id.

    Rows with a null id, and vectors that are null, empty, zero or hold a null
    or non-finite number, take no part.  Vectors are compared with those of
    their own length.  Of rows that repeat an id, each is a candidate.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null").where(sound)
    blocks = max(1, math.ceil(vectors.count() / block_rows))
    parts = math.ceil(blocks / query_step)  # of the queries, as large as a block

    def dealt(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        frame = frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)))
        return frame.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))).withColumn("size", F.size("embedding"))

    keys = ["size", "block", "part"]
    index = dealt(rows, "block", blocks, "part", parts)
    queries = dealt(rows.where(F.col("vec_id") % query_step == 0), "part", parts, "block", blocks)
    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(lambda a, b: _search(a, b, k, miss), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def chi_square_limit(chance: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees of
    freedom exceeds with this chance."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if above > chance else (low, middle)
    return high


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)


def leaves_of(points: np.ndarray, size: int) -> list[np.ndarray]:
    """The leaves of a kd-tree: halves of halves along the widest direction."""
    open_, leaves = [np.arange(len(points))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        here = points[rows]
        order = np.argpartition(here[:, np.argmax(np.ptp(here, axis=0))], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def _search(index: pa.Table, queries: pa.Table, k: int, miss: float) -> pa.Table:
    if not len(index) or not len(queries):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    ids, vectors = _matrix(index)
    query_ids, wanted = _matrix(queries)
    # Copies are indexed once; each stands for its ids in order.
    distinct, copy_of = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, copy_of))
    ids, first = ids[order], np.searchsorted(copy_of[order], np.arange(len(distinct) + 1))

    near = _nearest(distinct, wanted, k + 1, miss)
    out = []
    for query, own, rows in zip(wanted, query_ids, near, strict=True):
        rows = rows[rows >= 0]
        # The sum is taken alike wherever a vector stands, so copies tie exactly.
        scores = (distinct[rows] * query).sum(1)
        members = [ids[first[r] : min(first[r + 1], first[r] + k + 1)] for r in rows]
        members = [m[m != own] for m in members]
        candidates, scores = np.concatenate(members), np.repeat(scores, [len(m) for m in members])
        best = np.lexsort((candidates, -scores))[:k]
        out.append((np.full(len(best), own), candidates[best], scores[best]))
    a, b, c = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": c})


def _nearest(vectors: np.ndarray, queries: np.ndarray, k: int, miss: float) -> np.ndarray:
    """Rows of ``vectors`` with the largest inner products found for each
    query, -1 where there are fewer than ``k``."""
    squares = (vectors**2).sum(1)
    longest = squares.max()
    level = np.sqrt(np.maximum(0, longest - squares))
    directions = np.random.default_rng(5).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    points, asked = np.column_stack([vectors, level]) @ directions, queries @ directions[:-1]
    leaves = leaves_of(points, LEAF_SIZE)
    gap = np.zeros((len(queries), len(leaves)))
    for d in range(PROJECTIONS):
        low, high = (np.array([f(points[leaf, d]) for leaf in leaves]) for f in (np.min, np.max))
        gap += np.maximum(0, np.maximum(low - asked[:, d, None], asked[:, d, None] - high)) ** 2
    visit = np.argsort(gap, axis=1)
    limit = chi_square_limit(miss, PROJECTIONS)
    reach = (queries**2).sum(1) + longest  # squared distance = reach - 2 * inner product

    best, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf_of = visit[active, step]
        going = gap[active, leaf_of] < limit * np.maximum(reach[active] - 2 * best[active].min(1), 0)
        active, leaf_of = active[going], leaf_of[going]
        if not len(active):
            break
        for leaf in np.unique(leaf_of):
            some, members = active[leaf_of == leaf], leaves[leaf]
            scores = np.concatenate([best[some], queries[some] @ vectors[members].T], 1)
            both = np.concatenate([rows[some], np.broadcast_to(members, (len(some), len(members)))], 1)
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            best[some], rows[some] = np.take_along_axis(scores, top, 1), np.take_along_axis(both, top, 1)
    return rows
