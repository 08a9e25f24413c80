"""Validation of the postcode coordinates table.

A row is trusted when its normalised code has the form letter digit letter,
space, digit letter digit, and its point is present, in range and not (0, 0).
A code whose trusted rows disagree on the point is a conflict and is left out
of the clean table.  Everything is one aggregation keyed by the code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.text import normalise_postcode

# Shape of a postcode: letter, digit, letter, one space, digit, letter, digit.
POSTCODE_PATTERN = r"^[A-Z][0-9][A-Z] [0-9][A-Z][0-9]$"


def point_problem(code: Column, lat: Column, lon: Column) -> Column:
    """Why a coordinates row cannot be trusted, or null when it can."""
    return (
        F.when(~F.coalesce(code.rlike(POSTCODE_PATTERN), F.lit(False)), F.lit("bad_code"))
        .when(lat.isNull() | lon.isNull(), F.lit("no_point"))
        .when(~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)), F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero_point"))
    )


def checked_points(points: DataFrame) -> DataFrame:
    """Every row with its normalised code and problem (null when valid)."""
    code = normalise_postcode("postal_code")
    return points.select(
        F.col("postal_code").alias("raw_postal_code"),
        code.alias("postal_code"),
        "latitude",
        "longitude",
        point_problem(code, F.col("latitude"), F.col("longitude")).alias("problem"),
    )


def _per_code(points: DataFrame) -> DataFrame:
    valid = checked_points(points).filter(F.col("problem").isNull())
    return valid.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )


def postcode_points_clean(points: DataFrame) -> DataFrame:
    """One trusted point per normalised postcode.

    Columns: postal_code, latitude, longitude, n_rows (valid rows, repeats
    included).  Codes whose valid rows hold two or more points are dropped.
    """
    per_code = _per_code(points)
    single = (F.col("min_latitude") == F.col("max_latitude")) & (
        F.col("min_longitude") == F.col("max_longitude")
    )
    return per_code.filter(single).select(
        "postal_code",
        F.col("min_latitude").alias("latitude"),
        F.col("min_longitude").alias("longitude"),
        "n_rows",
    )


def postcode_point_conflicts(points: DataFrame) -> DataFrame:
    """Codes whose valid rows disagree on the point.

    Columns: postal_code, n_points (distinct valid points), n_rows,
    min_latitude, max_latitude.
    """
    valid = checked_points(points).filter(F.col("problem").isNull())
    per_code = valid.groupBy("postal_code").agg(
        F.count_distinct("latitude", "longitude").alias("n_points"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
    )
    return per_code.filter(F.col("n_points") >= 2)


def postcode_points_quarantine(points: DataFrame) -> DataFrame:
    """Rows left out of the clean table, with the reason: 'bad_code',
    'no_point', 'out_of_range', 'zero_point' for invalid rows and 'conflict'
    for valid rows of a conflicting code."""
    checked = checked_points(points)
    conflicts = postcode_point_conflicts(points).select("postal_code", F.lit(True).alias("conflict"))
    joined = checked.join(conflicts, "postal_code", "left")
    reason = F.coalesce(F.col("problem"), F.when(F.col("conflict"), F.lit("conflict")))
    return joined.select(
        F.col("raw_postal_code").alias("postal_code"),
        F.col("postal_code").alias("normalised_code"),
        "latitude",
        "longitude",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())
