"""The nearest target of each point, however far away.

A search with a radius either misses distant targets or compares too much.  Here
points and targets are unit vectors in a tree of cubes.  All points start at its
eight largest cubes and go down level by level: a cube that holds targets is split
into its children, and a point keeps only the children that can hold its nearest
target.  A child can't if the box around its targets is further away than the far
corner of another child's box.

Each level is an equi-join on the cube and a minimum per point.  The number of cubes
that a point keeps depends on how its nearest targets lie, not on how many there
are.  A first look at the cubes that a point itself lies in tells how far its nearest
target can be at most, so in crowded places few cubes are kept on any level.  Unit
vectors need no special case at the poles or where longitudes wrap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.geo import haversine_m
from venuescope.sources.sinks import write_table

# Levels below the first; each splits a cube eightfold along every axis.  The
# smallest cubes are about 25 m wide.
LEVELS = 6
_BITS = 3
_SIDE = 2 << (_BITS * LEVELS)
_AXES = ("x", "y", "z")
# Slack for rounding when boxes are compared, as a part of the Earth's radius.
_SLACK = 1e-12


def _placed(points: DataFrame) -> DataFrame:
    """``points`` with their unit vectors, and ``path``, their cube on each level."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    vectors = points.select(
        "*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )
    numbers = [F.least(F.lit(_SIDE - 1), F.floor((F.col(a) + 1) * (_SIDE / 2))).cast("long") for a in _AXES]

    def cube(level: int) -> Column:
        """A leading one, then the cube's number on each axis: unique over all levels."""
        code, width = F.lit(1).cast("long"), 1 + _BITS * level
        for number in numbers:
            code = F.shiftleft(code, width).bitwiseOR(F.shiftright(number, _BITS * (LEVELS - level)))
        return code

    return vectors.select("*", F.array(*[cube(level) for level in range(LEVELS + 1)]).alias("path"))


def _cubes(places: DataFrame) -> DataFrame:
    """All cubes that hold targets, with their parent (themselves on the first
    level), the number of targets and the box around these."""
    box = [f(a).alias(f"{a}_{name}") for a in _AXES for name, f in (("low", F.min), ("high", F.max))]
    levels = places.select(*_AXES, "path", F.posexplode("path").alias("level", "cube"))
    parent = F.get("path", F.greatest(F.col("level") - 1, F.lit(0))).alias("parent")
    return levels.groupBy("level", parent, "cube").agg(F.count(F.lit(1)).alias("held"), *box)


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest_targets(points: DataFrame, targets: DataFrame, others: bool = False) -> DataFrame:
    """The nearest target of each distinct point: ``latitude``, ``longitude``,
    ``target_id`` and ``distance_m``.

    ``points`` has ``latitude`` and ``longitude``; ``targets`` has these and
    ``target_id``.  Coordinates are neither null nor NaN.  Of targets at one
    point, and of those equally far by 1 mm, the smallest id counts.  With
    ``others`` all points are targets too, and targets at the point itself are
    passed over.  A point has no row if there is no target left.
    """
    places = _placed(targets.groupBy("latitude", "longitude").agg(F.min("target_id").alias("target_id")))
    places = write_table(places, "nearest_places")
    cubes = write_table(_cubes(places), "nearest_cubes")

    low = _length([F.greatest(F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high"), F.lit(0.0)) for a in _AXES])
    high = _length([F.greatest(F.abs(F.col(f"{a}_low") - F.col(a)), F.abs(F.col(f"{a}_high") - F.col(a))) for a in _AXES])
    # A point's own cube holds one target the less.
    own = F.array_contains("path", F.col("cube")).cast("int") if others else F.lit(0)
    of_point = ("latitude", "longitude", *_AXES, "path", "within")
    placed = _placed(points.select("latitude", "longitude").distinct())

    around = placed.select("latitude", "longitude", *_AXES, F.explode("path").alias("cube")).join(cubes, "cube")
    around = around.filter(F.col("held") > int(others)).groupBy("latitude", "longitude").agg(F.min(high).alias("within"))
    placed = placed.join(around, ["latitude", "longitude"], "left").fillna(2.0, ["within"])  # the Earth's diameter

    first = F.array(*[F.lit(8 + number).cast("long") for number in range(8)])
    kept = placed.select("*", F.explode(first).alias("parent"))
    nearest_far = F.least("within", F.min("far").over(Window.partitionBy("latitude", "longitude")))
    for level in range(LEVELS + 1):
        below = kept.join(cubes.filter(F.col("level") == level), "parent").filter(F.col("held") > own)
        below = below.filter(low <= F.col("within") + _SLACK).select(*of_point, "cube", low.alias("near"), high.alias("far"))
        below = below.withColumn("within", nearest_far).filter(F.col("near") <= F.col("within") + _SLACK)
        kept = below.select(*of_point, F.col("cube").alias("parent"))

    last = places.select(
        F.get("path", F.lit(LEVELS)).alias("parent"), "target_id",
        F.col("latitude").alias("target_latitude"), F.col("longitude").alias("target_longitude"),
    )
    pairs = kept.join(last, "parent")
    if others:
        same = (F.col("latitude") == F.col("target_latitude")) & (F.col("longitude") == F.col("target_longitude"))
        pairs = pairs.filter(~same)
    distance = haversine_m("latitude", "longitude", "target_latitude", "target_longitude")
    best = F.min(F.struct(F.round(distance, 3).alias("rounded"), "target_id", distance.alias("distance_m")))
    return pairs.groupBy("latitude", "longitude").agg(best.alias("best")).select(
        "latitude", "longitude", "best.target_id", "best.distance_m"
    )


def nearest_others(targets: DataFrame) -> DataFrame:
    """``target_id`` and ``nearest_m``, the distance to the nearest other target:
    0 if another one has the same point, null if there is no other."""
    shared = targets.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("held"))
    alone = nearest_targets(shared.filter(F.col("held") == 1), targets, others=True)
    found = targets.join(shared, ["latitude", "longitude"]).join(
        alone.select("latitude", "longitude", "distance_m"), ["latitude", "longitude"], "left"
    )
    return found.select("target_id", F.when(F.col("held") > 1, 0.0).otherwise(F.col("distance_m")).alias("nearest_m"))
