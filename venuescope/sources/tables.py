"""Declared schemas of the input tables and a reader for each.

Every input is read with its schema declared, never inferred, and a file that
lacks a declared column is refused: Spark would read that column as nulls.  Column pruning
and filters still reach the Parquet scan because the readers return plain
scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTAL_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

POSTCODE_POINTS = T.StructType(
    [
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

GEOCODE_ENTRIES = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("priority", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)

VENUE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("radius_m", T.IntegerType()),
        T.StructField("limit_n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

VENUE_CATEGORY_REF = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("primary", T.BooleanType()),
    ]
)

VENUES = T.StructType(
    [
        T.StructField("venue_id", T.LongType()),
        T.StructField("venue_ref", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("categories", T.ArrayType(VENUE_CATEGORY_REF)),
        T.StructField("address", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("price_tier", T.IntegerType()),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

VENUE_CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("plural_name", T.StringType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("level", T.IntegerType()),
    ]
)

CENSUS_PAGES = POSTAL_PAGES  # fetches of another site, stored alike

AREA_DEMOGRAPHICS = T.StructType(
    [
        T.StructField("postcode", T.StringType()),
        T.StructField("survey_year", T.IntegerType()),
        T.StructField("population", T.LongType()),
        T.StructField("households", T.LongType()),
        T.StructField("household_spending", T.DoubleType()),
        T.StructField("restaurant_spending", T.DoubleType()),
    ]
)

# Searches restricted to one category.
CATEGORY_RESPONSES = T.StructType([*VENUE_RESPONSES.fields, T.StructField("category_id", T.LongType())])

SCHEMAS: dict[str, T.StructType] = {
    "postal_pages": POSTAL_PAGES,
    "postcode_points": POSTCODE_POINTS,
    "geocode_entries": GEOCODE_ENTRIES,
    "venue_responses": VENUE_RESPONSES,
    "venues": VENUES,
    "venue_categories": VENUE_CATEGORIES,
}

INPUT_TABLES = tuple(SCHEMAS)

COORDINATES_HEADER = ("Postal Code", "Latitude", "Longitude")

# Tables that single jobs read besides.
EXTRA_SCHEMAS = {
    "census_pages": CENSUS_PAGES,
    "area_demographics": AREA_DEMOGRAPHICS,
    "category_responses": CATEGORY_RESPONSES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    declared, path = (SCHEMAS | EXTRA_SCHEMAS)[name], table_path(root, name)
    missing = set(declared.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(declared).parquet(path)


def read_coordinates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a coordinates CSV headed ``Postal Code,Latitude,Longitude`` into
    the ``postcode_points`` schema; a file with another header fails.

    Cell text is kept as written, with outer spaces and line breaks; an empty
    quoted code stays empty.  Postcode validation normalises it later."""
    declared = T.StructType([T.StructField(name, f.dataType) for name, f in zip(COORDINATES_HEADER, POSTCODE_POINTS, strict=True)])
    rows = (
        spark.read.schema(declared)
        .options(header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, escape='"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        # Spark reads a cell that equals nullValue as null; a quoted empty code must not.
        .option("nullValue", "\0")
        .csv(path)
    )
    return rows.toDF(*POSTCODE_POINTS.names)


class Tables:
    """Lazy accessors for the input tables of one data folder.

    ``points_csv`` names a coordinates CSV to read in place of the table
    ``postcode_points``."""

    def __init__(self, spark: SparkSession, root: str, points_csv: str | None = None):
        self.spark = spark
        self.root = root
        self.points_csv = points_csv

    def __getattr__(self, name: str) -> DataFrame:
        if name == "postcode_points" and self.points_csv:
            return read_coordinates_csv(self.spark, self.points_csv)
        if name in SCHEMAS or name in EXTRA_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
