"""Column functions: distance, text rules, ordinals, palette, GeoJSON."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from venuescope.functions.geo import EARTH_RADIUS_M, canonical_point, haversine_m
from venuescope.functions.geojson import point_feature
from venuescope.functions.palette import cluster_colour, cluster_palette
from venuescope.functions.text import (
    address_key,
    contains_text,
    first_category_name,
    normalise_postcode,
    ordinal_label,
)


def _py_haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(max(0.0, min(1.0, a))))


def test_haversine_matches_python_and_boundary_cases(spark):
    rows = [
        (0.0, 0.0, 0.00449, 0.0),
        (0.0, 0.0, 0.00450, 0.0),
        (0.0, 179.999, 0.0, -179.999),
        (89.999, 0.0, 89.999, 180.0),
        (42.0, -80.9, 42.003, -80.905),
        (None, 1.0, 2.0, 3.0),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    for row, value in zip(rows, got):
        if row[0] is None:
            assert value is None
        else:
            assert math.isclose(value, _py_haversine(*row), rel_tol=1e-12)
    assert got[0] < 500 < got[1]
    assert math.isclose(got[2], 222.4, abs_tol=0.1) and math.isclose(got[3], 222.4, abs_tol=0.1)


def test_canonical_point_keeps_distance(spark):
    df = spark.createDataFrame([(100.0, 10.0), (-95.0, 200.0), (42.0, -80.0)], "lat double, lon double")
    clat, clon = canonical_point(F.col("lat"), F.col("lon"))
    rows = df.select("lat", "lon", clat.alias("clat"), clon.alias("clon")).collect()
    for r in rows:
        assert -90 <= r.clat <= 90 and -180 <= r.clon <= 180
        assert _py_haversine(r.lat, r.lon, r.clat, r.clon) < 1e-6


def test_text_rules(spark):
    # Made-up category names and codes for the test.
    df = spark.createDataFrame(
        [("Thai Restaurant",), ("Restaurant",), ("restaurant",), ("Café",), (None,)], "c string"
    )
    flags = [r[0] for r in df.select(contains_text("c", "Restaurant")).collect()]
    assert flags == [True, True, False, False, False]
    codes = spark.createDataFrame([("  a1b 2c3\t",), ("A1B2C3",)], "c string")
    assert [r[0] for r in codes.select(normalise_postcode("c")).collect()] == ["A1B 2C3", "A1B2C3"]
    assert [r[0] for r in codes.select(address_key("c")).collect()] == ["a1b 2c3", "a1b2c3"]


def test_first_category_name_is_null_safe(spark):
    df = spark.createDataFrame(
        [([("x", True), ("y", False)],), ([],), (None,)], "cats array<struct<name:string,primary:boolean>>"
    )
    assert [r[0] for r in df.select(first_category_name("cats")).collect()] == ["x", None, None]


def test_ordinal_labels(spark):
    df = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 101, 111)], "n int")
    labels = [r[0] for r in df.select(ordinal_label("n")).collect()]
    suffixes = [label.split(" ")[0] for label in labels]
    assert suffixes == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "22nd", "23rd", "101st", "111th"]
    assert labels[0] == "1st Most Common Venue"


def test_palette_and_label_colours(spark):
    assert cluster_palette(5) == ["#8000ff", "#00b5eb", "#80ffb4", "#ffb360", "#ff0000"]
    df = spark.createDataFrame([(0,), (1,), (4,), (None,)], "l int")
    assert [r[0] for r in df.select(cluster_colour("l", 5)).collect()] == ["#ff0000", "#8000ff", "#ffb360", "#808080"]


def test_point_feature_is_geojson_lon_lat(spark):
    df = spark.createDataFrame([(42.5, -80.25, None)], "lat double, lon double, x int")
    text = df.select(point_feature("lon", "lat", {"label": F.lit("a"), "x": F.col("x")})).first()[0]
    feature = json.loads(text)
    assert feature["type"] == "Feature"
    assert feature["geometry"] == {"type": "Point", "coordinates": [-80.25, 42.5]}
    assert feature["properties"] == {"label": "a", "x": None}
