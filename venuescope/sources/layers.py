"""Map layers exported as GeoJSON features.

Each layer is a DataFrame with one GeoJSON Feature (as JSON text) per row,
built on the executors with ``to_json``; ``write_layer`` writes the feature
column as a folder of newline-delimited GeoJSON text files, one per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions.geojson import point_feature
from venuescope.functions.palette import NO_CLUSTER_COLOUR, cluster_colour
from venuescope.functions.text import COMPETITOR, contains_text


def _located(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def area_point_layer(areas: DataFrame) -> DataFrame:
    """One blue marker per located area row: postcode, feature."""
    feature = point_feature(
        "longitude",
        "latitude",
        {
            "label": F.concat("neighbourhood", F.lit(", "), "borough"),
            "radius": F.lit(5),
            "color": F.lit("blue"),
            "fill_color": F.lit("#3186cc"),
            "fill_opacity": F.lit(0.7),
        },
    )
    return _located(areas).select("postcode", feature.alias("feature"))


def cluster_point_layer(segments: DataFrame, k: int = 5) -> DataFrame:
    """One marker per located segmented area, coloured and labelled by
    cluster; areas without a label are grey and labelled by name only.
    Columns: postcode, cluster_label, feature."""
    label = F.col("cluster_label")
    text = F.when(label.isNull(), F.col("neighbourhood")).otherwise(
        F.concat("neighbourhood", F.lit(" Cluster "), label)
    )
    colour = F.when(label.isNull(), F.lit(NO_CLUSTER_COLOUR)).otherwise(cluster_colour(label, k))
    feature = point_feature(
        "longitude",
        "latitude",
        {
            "label": text,
            "cluster_label": label,
            "radius": F.lit(5),
            "fill_opacity": F.lit(0.7),
            "color": colour,
        },
    )
    return _located(segments).select("postcode", "cluster_label", feature.alias("feature"))


def competitor_layer(pairs: DataFrame, text: str = COMPETITOR) -> DataFrame:
    """One black-and-yellow marker per competitor pair, placed at the area's
    point.  Columns: postcode, feature."""
    competitors = _located(pairs).filter(contains_text("venue_category", text))
    feature = point_feature(
        "longitude",
        "latitude",
        {
            "label": F.col("venue"),
            "radius": F.lit(2),
            "color": F.lit("black"),
            "fill_color": F.lit("yellow"),
            "fill_opacity": F.lit(0.6),
        },
    )
    return competitors.select("postcode", feature.alias("feature"))


def competitor_overlay_layer(cluster_layer: DataFrame, pairs: DataFrame, text: str = COMPETITOR) -> DataFrame:
    """The cluster layer and the competitor markers in one table: layer,
    postcode, feature."""
    clusters = cluster_layer.select(F.lit("cluster").alias("layer"), "postcode", "feature")
    competitors = competitor_layer(pairs, text).select(F.lit("competitor").alias("layer"), "postcode", "feature")
    return clusters.unionByName(competitors)


def write_layer(layer: DataFrame, path: str) -> str:
    """Write the feature column as newline-delimited GeoJSON text under
    ``path`` (which must not exist yet) and return the path."""
    layer.select("feature").write.mode("errorifexists").text(path)
    return path
