"""Radius join: pair points with the venues within a great-circle distance.

Spark has no spatial index and a bare distance predicate would compare every
pair, so the join is given an equi-join key:

* The sphere is cut into latitude bands one search radius tall.  Each band is
  cut into as many longitude cells as fit at its pole-ward edge, so cells are
  never narrower than the radius and bands near the poles have few cells.
* Each venue gets exactly one cell (from its canonical coordinates), so a pair
  can never be produced twice.
* Each search point is exploded to every cell its circle can touch: the bands
  of its latitude range and, in each, the cells of its longitude half-width
  ``asin(sin(r / R) / cos(lat))``, wrapping at the antimeridian and taking
  whole bands when the circle covers a pole.
* Pairs are joined on ``(band, cell)`` and then filtered by the exact
  haversine distance.

Spark decides from real sizes whether the search side (one row per distinct
point and cell) is broadcast; otherwise both sides are shuffled on the cell key
and adaptive execution splits hot cells.  The nearest-``limit`` step is a
ranking window; Spark inserts a partial per-point limit before the shuffle,
so even a point with a very large number of candidates sends at most
``limit`` rows per input split across the network.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.geo import EARTH_RADIUS_M, canonical_point, haversine_m

# Slack added to the circle when choosing cells, in metres, so rounding can
# never drop a venue that lies within the radius.
_CELL_SLACK_M = 1.0


class CellGrid:
    """Latitude bands of height ``h`` degrees, each cut into longitude cells.

    Cells are as tall as the radius, or ``cell_m``: a circle touches fewer of larger
    cells, but they hold more venues that lie outside it."""

    def __init__(self, radius_m: float, earth_radius_m: float = EARTH_RADIUS_M, cell_m: float | None = None):
        self.radius_m = float(radius_m)
        self.earth_radius_m = earth_radius_m
        self.height = max(math.degrees((cell_m or self.radius_m) / earth_radius_m), 1e-6)
        self.n_bands = int(math.ceil(180.0 / self.height))

    def band_of(self, lat: Column) -> Column:
        b = F.floor((lat + F.lit(90.0)) / F.lit(self.height))
        return F.least(F.lit(self.n_bands - 1), F.greatest(F.lit(0), b)).cast("int")

    def cells_in_band(self, band: Column) -> Column:
        lo = band * F.lit(self.height) - F.lit(90.0)
        hi = F.least(lo + F.lit(self.height), F.lit(90.0))
        far = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))
        n = F.floor(F.lit(360.0 / self.height) * F.cos(F.radians(far)))
        return F.greatest(F.lit(1), n).cast("long")

    def cell_of(self, lon: Column, n: Column) -> Column:
        return F.pmod(F.floor((lon + F.lit(180.0)) * n / F.lit(360.0)), n)

    def venue_cell(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        clat, clon = canonical_point(lat, lon)
        band = self.band_of(clat)
        return band, self.cell_of(clon, self.cells_in_band(band))

    def covering_cells(self, lat: Column, lon: Column) -> Column:
        """Array of struct(band, cell) for every cell the circle can touch."""
        clat, clon = canonical_point(lat, lon)
        alpha = (self.radius_m + _CELL_SLACK_M) / self.earth_radius_m
        alpha_deg = math.degrees(alpha)
        lat_lo, lat_hi = clat - F.lit(alpha_deg), clat + F.lit(alpha_deg)
        covers_pole = (lat_hi >= 90.0) | (lat_lo <= -90.0)
        ratio = F.lit(math.sin(alpha)) / F.cos(F.radians(clat))
        half_width = F.when(covers_pole | (ratio >= 1.0), F.lit(180.0)).otherwise(
            F.degrees(F.asin(ratio))
        )
        b_lo = self.band_of(F.greatest(lat_lo, F.lit(-90.0)))
        b_hi = self.band_of(F.least(lat_hi, F.lit(90.0)))

        def band_cells(b: Column) -> Column:
            n = self.cells_in_band(b)
            c_lo = F.floor((clon - half_width + F.lit(180.0)) * n / F.lit(360.0))
            c_hi = F.floor((clon + half_width + F.lit(180.0)) * n / F.lit(360.0))
            whole = (half_width >= 180.0) | (c_hi - c_lo + 1 >= n)
            span = F.when(whole, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(
                F.transform(F.sequence(c_lo, c_hi), lambda c: F.pmod(c, n))
            )
            return F.transform(span, lambda c: F.struct(b.alias("band"), c.alias("cell")))

        return F.flatten(F.transform(F.sequence(b_lo, b_hi), band_cells))


def radius_candidates(
    points: DataFrame,
    venues: DataFrame,
    radius_m: float = 500.0,
) -> DataFrame:
    """Every (point, venue) pair within ``radius_m`` metres, no limit.

    ``points`` has ``latitude`` and ``longitude`` (non-null, ideally distinct);
    ``venues`` has ``venue_id``, ``venue_latitude``, ``venue_longitude`` and
    any payload columns.  The result has the point columns, the venue columns
    and ``distance_m``.
    """
    grid = CellGrid(radius_m)
    point_cells = points.select(
        "latitude", "longitude", F.explode(grid.covering_cells(F.col("latitude"), F.col("longitude"))).alias("k")
    ).select("latitude", "longitude", F.col("k.band").alias("band"), F.col("k.cell").alias("cell"))

    band, cell = grid.venue_cell(F.col("venue_latitude"), F.col("venue_longitude"))
    venue_cells = venues.withColumn("band", band).withColumn("cell", cell)

    # Adaptive execution broadcasts the search side if its real size allows.
    pairs = venue_cells.join(point_cells, ["band", "cell"], "inner").drop("band", "cell")
    distance = haversine_m("latitude", "longitude", "venue_latitude", "venue_longitude")
    return pairs.withColumn("distance_m", distance).filter(F.col("distance_m") <= F.lit(float(radius_m)))


def nearest_per_point(candidates: DataFrame, limit: int | None = 100, rank_col: str | None = None) -> DataFrame:
    """Keep each point's ``limit`` nearest candidates, by distance rounded to
    1 mm and then smaller ``venue_id``.  ``rank_col`` names an optional output
    column holding the 1-based rank."""
    if limit is None:
        return candidates
    order = Window.partitionBy("latitude", "longitude").orderBy(
        F.round("distance_m", 3), F.col("venue_id")
    )
    ranked = candidates.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= limit)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def radius_join(
    areas: DataFrame,
    venues: DataFrame,
    radius_m: float = 500.0,
    limit: int | None = 100,
) -> DataFrame:
    """Pair each area row with up to ``limit`` nearest venues within
    ``radius_m`` metres.

    The search runs once per distinct point; area rows that share a point
    (repeats, several names at one point) then all receive its pairs.  Areas
    with a null coordinate and areas with no venue give no rows.
    """
    located = areas.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = located.select("latitude", "longitude").distinct()
    usable = venues.filter(F.col("venue_latitude").isNotNull() & F.col("venue_longitude").isNotNull())
    nearest = nearest_per_point(radius_candidates(points, usable, radius_m), limit)
    return located.join(nearest, ["latitude", "longitude"], "inner")
