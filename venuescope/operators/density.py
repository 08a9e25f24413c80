"""Density clusters of points, without comparing all points of a crowd.

A core has at least ``crowd`` points within the radius, and cores within the radius
of each other share a cluster.  Points are unit vectors in cubes so small that any
two points of one cube lie within the radius:

* All points of a cube that holds a crowd are cores of one cluster.
* The other cubes hold fewer points than a crowd.  Only these points are compared
  with all points around them.
* Two cubes with crowds are linked if any of their points lie within the radius.
  Boxes around the points decide that: they are apart, or wholly within the radius, or
  are split into halves along each axis and looked at again.

So the work grows with the number of points, however close they lie.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.geo import EARTH_RADIUS_M, haversine_m
from venuescope.operators.components import connected_components
from venuescope.operators.spatial import radius_candidates
from venuescope.sources.sinks import write_table

_AXES = ("x", "y", "z")
# The radius in widths of a cube: a cube's diagonal is a little shorter.
_REACH = math.sqrt(3) * (1 + 1e-6)
# Slack for rounding when boxes are compared, in widths of a cube.
_SLACK = 1e-7
# Boxes with at most so many pairs of points are compared point by point.
_FEW_PAIRS = 1000
# Halvings of a cube, at most; what is left then is compared point by point.
_LEVELS = 20


def density_clusters(points: DataFrame, radius_m: float, crowd: int) -> DataFrame:
    """``point``, ``is_core`` and ``cluster`` of each of ``points``, which have a long
    ``point``, ``latitude``, ``longitude`` and ``held``, the number of things at that
    point; no two share coordinates.

    ``cluster`` is the smallest core that a core is linked with.  Other points have
    the cluster of their nearest core within the radius (by whole millimetres, then
    the smaller ``point``), or null.
    """
    placed = write_table(_in_cubes(points, radius_m), "points_in_cubes")
    cubes = placed.groupBy("cube").agg((F.sum("held") >= crowd).alias("crowded"), F.min("point").alias("first"))
    placed = placed.join(cubes, "cube").withColumn("node", F.when(F.col("crowded"), F.col("first")).otherwise(F.col("point")))
    placed = write_table(placed.drop("cube", "first"), "points_by_crowd")
    crowds, single = placed.filter("crowded"), placed.filter("not crowded")

    others = placed.select(
        F.col("point").alias("other"), "held", "node", "crowded",
        F.col("latitude").alias("venue_latitude"), F.col("longitude").alias("venue_longitude"),
    )
    # Sorted and merged: each point becomes many cells, too many for the driver to broadcast.
    near = radius_candidates(single.select("latitude", "longitude"), others.hint("merge"), radius_m)
    near = near.groupBy("latitude", "longitude", "node", "crowded").agg(
        F.sum("held").alias("held"), F.min(F.struct(F.round("distance_m", 3).alias("away"), "other")).alias("nearest")
    )
    near = write_table(near.join(single.select("point", "latitude", "longitude"), ["latitude", "longitude"]), "points_around")

    cores = near.groupBy("point").agg((F.sum("held") >= crowd).alias("is_core"))
    core_ids = cores.filter("is_core").select("point")
    to_cores = near.join(core_ids.toDF("node").withColumn("core", F.lit(True)), "node", "left").filter("crowded or core")
    links = to_cores.join(core_ids, "point", "left_semi").select(F.col("point").alias("a"), F.col("node").alias("b"))
    linked = connected_components(links.union(_linked_crowds(crowds, radius_m)))
    nearest = to_cores.groupBy("point").agg(F.min(F.struct("nearest", "node"))["node"].alias("node"))
    found = cores.join(nearest, "point", "left").union(crowds.select("point", F.lit(True), "node"))
    return found.join(linked, "node", "left").select("point", "is_core", F.coalesce("component", "node").alias("cluster"))


def _in_cubes(points: DataFrame, radius_m: float) -> DataFrame:
    """``points`` with their place in widths of a cube and their ``cube``."""
    width = 2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2) / _REACH
    lat, lon = F.radians("latitude"), F.radians("longitude")
    vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    placed = points.select("*", *[((v + 1) / width).alias(a) for v, a in zip(vector, _AXES, strict=True)])
    return placed.withColumn("cube", _box(0))


def _box(level: int) -> Column:
    """The box that holds a point after ``level`` halvings of its cube."""
    return F.struct(*[F.floor(F.col(a) * 2**level).alias(a) for a in _AXES])


def _linked_crowds(crowds: DataFrame, radius_m: float) -> DataFrame:
    """``a`` and ``b``: the nodes of cubes that hold points within the radius of each
    other."""
    firsts = crowds.filter("point = node").select("node", "latitude", "longitude")
    others = firsts.select(F.col("node").alias("b"), F.col("latitude").alias("venue_latitude"), F.col("longitude").alias("venue_longitude"))
    # Each first point is within the radius of all others in its cube.
    around = radius_candidates(firsts.select("latitude", "longitude"), others.hint("merge"), 3 * radius_m + 1)
    pairs = around.join(firsts, ["latitude", "longitude"]).filter("node < b").select(F.col("node").alias("a"), "b")
    pairs, keys, found = write_table(pairs, "crowds_around"), {"a": ["a"], "b": ["b"]}, []
    for level in range(_LEVELS + 1):
        if pairs.isEmpty():
            break
        boxed = crowds.withColumn("box", _box(level)).withColumn("parent", _box(level - 1))
        boxes = boxed.groupBy("node", "box", "parent").agg(
            F.count(F.lit(1)).alias("n"), *[f(a).alias(f"{name}_{a}") for a in _AXES for name, f in (("low", F.min), ("high", F.max))]
        )
        for side, on in keys.items():
            named = boxes.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in boxes.columns if c != "node"])
            pairs = pairs.join(named, on)
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_low_{x}") - F.col(f"b_high_{x}"), F.col(f"b_low_{x}") - F.col(f"a_high_{x}")) for x in _AXES]
        spans = [F.greatest(F.col(f"a_high_{x}") - F.col(f"b_low_{x}"), F.col(f"b_high_{x}") - F.col(f"a_low_{x}")) for x in _AXES]
        least, most = (F.sqrt(reduce(Column.__add__, [d * d for d in side])) for side in (gaps, spans))
        few = (F.col("a_n") * F.col("b_n") <= _FEW_PAIRS) | F.lit(level == _LEVELS)
        measured = pairs.filter(least <= _REACH + _SLACK).select("a", "b", "a_box", "b_box", (most < _REACH - _SLACK).alias("within"), few.alias("few"))
        measured = write_table(measured, "boxes_around")

        within = measured.filter("within").select("a", "b").distinct()
        unsure = measured.join(within, ["a", "b"], "left_anti")
        compared = unsure.filter("few")
        for side in "ab":
            named = boxed.select(F.col("node").alias(side), F.col("box").alias(f"{side}_box"), *[F.col(c).alias(f"{side}_{c}") for c in ("latitude", "longitude")])
            compared = compared.join(named, [side, f"{side}_box"])
        close = compared.filter(haversine_m("a_latitude", "a_longitude", "b_latitude", "b_longitude") <= radius_m)
        found.append(write_table(within.union(close.select("a", "b")).distinct(), "linked_crowds"))
        pairs = unsure.filter("not few").join(found[-1], ["a", "b"], "left_anti")
        pairs = pairs.select("a", "b", F.col("a_box").alias("a_parent"), F.col("b_box").alias("b_parent"))
        keys = {"a": ["a", "a_parent"], "b": ["b", "b_parent"]}
    return reduce(DataFrame.union, found, pairs.select("a", "b").limit(0))
