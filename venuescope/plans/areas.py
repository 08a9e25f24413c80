"""The area directory: postal rows cleaned, combined per postcode and
borough, and located.

Plan shape: the page rows are filtered before the grouping, the names are
joined with an ordered ``listagg`` (partial aggregation before the shuffle on
the postcode), and the coordinates are attached with a left join that
adaptive execution broadcasts when the coordinates table is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.text import NOT_ASSIGNED, contains_text

AREA_COLUMNS = ("postcode", "borough", "neighbourhood", "latitude", "longitude")

# The city whose boroughs make up the directory.
CITY = "Larkport"


def drop_sentinel(rows: DataFrame, column: str = "borough", sentinel: str = NOT_ASSIGNED) -> DataFrame:
    """Drop rows whose ``column`` is exactly ``sentinel``; a null stays."""
    return rows.filter(~F.coalesce(F.col(column) == F.lit(sentinel), F.lit(False)))


def join_names(rows: DataFrame, keys=("postcode", "borough"), name: str = "neighbourhood",
               order=("url", "row_pos"), sep: str = ",") -> DataFrame:
    """Join each group's names with ``sep`` in source order, repeats kept and
    nulls skipped."""
    order_sql = ", ".join(f"`{c}`" for c in order)
    joined = F.expr(f"listagg(`{name}`, '{sep}') WITHIN GROUP (ORDER BY {order_sql})")
    return rows.groupBy(*keys).agg(joined.alias(name))


def replace_sentinel(column: str, fallback: str, sentinel: str = NOT_ASSIGNED) -> Column:
    """``column`` with an exact ``sentinel`` replaced by ``fallback``."""
    c = F.col(column)
    return F.when(c == F.lit(sentinel), F.col(fallback)).otherwise(c)


def combine_postal_rows(rows: DataFrame) -> DataFrame:
    """One row per (postcode, borough) with the joined names; a group whose
    names are only the sentinel takes the borough as its name."""
    grouped = join_names(drop_sentinel(rows))
    return grouped.select(
        "postcode", "borough", replace_sentinel("neighbourhood", "borough").alias("neighbourhood")
    )


def attach_points(areas: DataFrame, points: DataFrame) -> DataFrame:
    """Left join of the coordinates on the exact postcode text; every
    matching coordinates row gives its own output row."""
    pts = points.select(
        F.col("postal_code").alias("_code"), "latitude", "longitude"
    )
    joined = areas.join(pts, areas["postcode"] == pts["_code"], "left")
    return joined.select(*AREA_COLUMNS)


def all_areas(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Located areas of every borough: postcode, borough, neighbourhood,
    latitude, longitude."""
    return attach_points(combine_postal_rows(rows), points)


def narrow_to_city(areas: DataFrame, city: str = CITY, regex: bool = False) -> DataFrame:
    """Areas whose borough contains ``city`` (case-sensitive), or matches it
    as a regular expression."""
    return areas.filter(contains_text("borough", city, regex))


def area_directory(rows: DataFrame, points: DataFrame, city: str = CITY) -> DataFrame:
    """The located area directory narrowed to the city's boroughs."""
    return narrow_to_city(all_areas(rows, points), city)


def head_preview(directory: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` directory rows in a stable order (nulls last)."""
    order = [F.col(c).asc_nulls_last() for c in AREA_COLUMNS]
    return directory.orderBy(*order).limit(n)


def shared_area_names(directory: DataFrame) -> DataFrame:
    """Names held by two or more distinct postcodes: neighbourhood,
    n_postcodes."""
    counted = directory.groupBy("neighbourhood").agg(F.count_distinct("postcode").alias("n_postcodes"))
    return counted.filter(F.col("n_postcodes") >= 2)


def areas_without_points(directory: DataFrame) -> DataFrame:
    """Distinct directory areas with a null latitude or longitude."""
    missing = directory.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
    return missing.select("postcode", "borough", "neighbourhood").distinct()


def located(directory: DataFrame) -> DataFrame:
    """Directory rows with both coordinates."""
    return directory.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def located_area_at(directory: DataFrame, position: int = 0) -> DataFrame:
    """The located area at ``position``, counted from 0 in (postcode, borough,
    latitude, longitude) order, as a frame of one row; none past the end."""
    return located(directory).orderBy("postcode", "borough", "latitude", "longitude").offset(position).limit(1)
