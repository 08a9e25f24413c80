"""Connected components of a graph, by alternating large-star and small-star.

Each step rewires every edge towards the smallest neighbour of one of its
ends, until only stars remain whose centres are the smallest members.  A step
is two aggregations and joins over the edge table, and its result is written
to the shared work folder, so a lost executor repeats one step at most.

Joins are told to sort and merge.  Edges are packed so tightly in their files
that Spark takes a large table for a small one, and would gather it in the driver
to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.sources.sinks import write_table

#: Tasks that share the neighbours of one node.  A node can have most of all edges;
#: adaptive execution splits what is still too large.
SPREAD = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has the long columns ``a`` and ``b``.  Returns one row for
    every node that an edge links with another: ``node`` and ``component``,
    the smallest node that it reaches."""
    edges = _settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = _fingerprint(edges)
    while True:
        edges = _settled(_small_star(_large_star(edges)))
        if (now := _fingerprint(edges)) == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _settled(edges: DataFrame) -> DataFrame:
    return write_table(edges.distinct(), "component_edges")


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and sum of hashes of the edges: equal when nothing changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.max("v").alias("most")).where("most > u")
    least = least.select("u", "m", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    larger = both.where("v > u").withColumn("part", F.pmod(F.xxhash64("v"), F.lit(SPREAD)).cast("int"))
    return larger.join(least.hint("merge"), ["u", "part"]).select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return moved.union(least.select("a", F.col("m").alias("b")))
