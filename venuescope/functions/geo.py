"""Great-circle geometry as Spark column expressions.

All expressions are built-in functions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), the sphere the distances are taken on.
EARTH_RADIUS_M = 6_371_008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    Null in, null out.  The inner term is clamped to 1 so rounding near the
    antipode cannot leave the domain of asin.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(clamped))


def canonical_point(lat, lon) -> tuple[Column, Column]:
    """The same point on the sphere with latitude in [-90, 90] and longitude
    in [-180, 180].

    Distances are unchanged: the haversine term equals (1 - p1.p2) / 2 for the
    unit vectors of the points, so any (lat, lon) naming the same vector
    gives the same distance.  Grid cells use the canonical form.
    """
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    x = F.cos(la) * F.cos(lo)
    y = F.cos(la) * F.sin(lo)
    z = F.sin(la)
    clat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    clon = F.degrees(F.atan2(y, x))
    return clat, clon
