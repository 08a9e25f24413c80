"""GeoJSON features as JSON text built by ``to_json`` on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_feature(longitude, latitude, properties: dict[str, Column]) -> Column:
    """A GeoJSON Point Feature as text.  Coordinates are ``[lon, lat]``;
    properties keep their order and null values are written as null."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(_col(longitude).cast("double"), _col(latitude).cast("double")).alias("coordinates"),
        ).alias("geometry"),
        F.struct(*[value.alias(name) for name, value in properties.items()]).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})
