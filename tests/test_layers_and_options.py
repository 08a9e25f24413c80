"""Map layers property by property, the members of a cluster, and the options
of the readers and filters, on small rows made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from venuescope.functions.palette import NO_CLUSTER_COLOUR
from venuescope.functions.text import contains_text
from venuescope.plans import areas, pipeline
from venuescope.plans.segments import cluster_members
from venuescope.session import new_run_dir
from venuescope.sources import layers
from venuescope.sources.tables import COORDINATES_HEADER, Tables, read_table

AREA = "postcode string, borough string, neighbourhood string, latitude double, longitude double"


def _features(layer):
    return [json.loads(r.feature) for r in layer.orderBy("postcode").collect()]


def test_area_points(spark):
    rows = [("A", "East", "Quay", 42.5, -80.5), ("B", "East", "Hill", None, -80.0)]
    (marker,) = _features(layers.area_point_layer(spark.createDataFrame(rows, AREA)))
    assert marker["geometry"] == {"type": "Point", "coordinates": [-80.5, 42.5]}
    assert marker["properties"] == {"label": "Quay, East", "radius": 5, "color": "blue", "fill_color": "#3186cc",
                                    "fill_opacity": 0.7}


def test_cluster_points_and_competitors(spark):
    rows = [("A", "East", "Quay", 42.5, -80.5, 1), ("B", "East", "Hill", 42.0, -80.0, None)]
    clusters = layers.cluster_point_layer(spark.createDataFrame(rows, AREA + ", cluster_label int"))
    labelled, unlabelled = [f["properties"] for f in _features(clusters)]
    assert (labelled["label"], labelled["cluster_label"], labelled["radius"]) == ("Quay Cluster 1", 1, 5)
    assert labelled["color"].startswith("#") and labelled["color"] != NO_CLUSTER_COLOUR
    assert unlabelled["label"] == "Hill" and unlabelled["color"] == NO_CLUSTER_COLOUR

    pairs = spark.createDataFrame(
        [("A", 42.5, -80.5, "Lotus", "Thai Restaurant", 42.501), ("A", 42.5, -80.5, "Mug", "Bar", 42.502)],
        "postcode string, latitude double, longitude double, venue string, venue_category string, venue_latitude double")
    overlay = layers.competitor_overlay_layer(clusters, pairs)
    assert overlay.groupBy("layer").count().orderBy("layer").collect() == [("cluster", 2), ("competitor", 1)]
    (marker,) = _features(overlay.filter("layer = 'competitor'"))
    assert marker["geometry"]["coordinates"] == [-80.5, 42.5]  # the area's point, not the venue's
    assert marker["properties"] == {"label": "Lotus", "radius": 2, "color": "black", "fill_color": "yellow",
                                    "fill_opacity": 0.6}


def test_cluster_members(spark):
    rows = spark.createDataFrame([("Quay", 0, "Bar"), ("Hill", 1, "Cafe"), ("Dale", None, None)],
                                 "neighbourhood string, cluster_label int, top_1 string")
    assert cluster_members(rows, 1, n=1).collect() == [("Hill", 1, "Cafe")]


def test_patterns_and_positions(spark):
    rows = spark.createDataFrame([("C", "West", "c", 1.0, 1.0), ("A", "East", "a", 1.0, 1.0),
                                  ("B", "East", "b", None, 1.0)], AREA)
    assert {r.postcode for r in areas.narrow_to_city(rows, "^(W|Ea)", regex=True).collect()} == {"A", "B", "C"}
    assert areas.narrow_to_city(rows, "^(W|Ea)").count() == 0
    assert rows.filter(contains_text(F.lit(None).cast("string"), ".*", regex=True)).count() == 0
    assert [[r.postcode for r in areas.located_area_at(rows, i).collect()] for i in range(3)] == [["A"], ["C"], []]


def test_coordinates_come_from_csv_or_table(spark, tiny_dir):
    path = new_run_dir(spark, "coordinates")
    points = read_table(spark, tiny_dir, "postcode_points").toDF(*COORDINATES_HEADER)
    points.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    from_csv = pipeline.all_areas(Tables(spark, tiny_dir, points_csv=path))
    from_table = pipeline.all_areas(Tables(spark, tiny_dir))
    assert sorted(map(str, from_csv.collect())) == sorted(map(str, from_table.collect()))


def test_a_renamed_column_is_refused(spark):
    root = new_run_dir(spark, "renamed")
    spark.createDataFrame([("A", 1.0, 2.0)], "postal_code string, lat double, longitude double").write.parquet(
        f"{root}/postcode_points.parquet")
    with pytest.raises(ValueError, match="latitude"):
        read_table(spark, root, "postcode_points")
