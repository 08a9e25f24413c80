"""Incremental refresh of the written area-venue table as venue versions
arrive.

The table holds every pair of an area point and a current venue within the
radius; the limit of nearest venues applies when it is read.  So a venue that
closes or moves away makes room for the next nearest without a new search, and
a micro-batch only removes the pairs of its changed venues and adds their new
ones.  It reads the catalog's parts that hold these venues and the pairs' parts
around their old and new positions.

Pairs are written before the catalog: a batch repeated after a stop between the
two still sees the old positions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from venuescope.operators.spatial import nearest_per_point, radius_candidates
from venuescope.sources.catalog import changed_versions, stored_versions
from venuescope.sources.merged_tables import PART, finish_stopped_merge, merge_rows, parts_of, read_merged

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("venue_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("venue_latitude", T.DoubleType()),
        T.StructField("venue_longitude", T.DoubleType()),
        T.StructField("venue_category", T.StringType()),
        T.StructField("distance_m", T.DoubleType()),
    ]
)


def _map_part() -> Column:
    """Part of an area point: its cell of a twentieth of a degree, some five
    kilometres, so a batch rewrites the neighbourhoods that it touches."""
    return (F.floor(F.col("latitude") * 20) * 7200 + F.floor(F.col("longitude") * 20)).cast("int")


def _located(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "venue_id", "venue", "venue_category", "is_closed",
        F.col("latitude").alias("venue_latitude"), F.col("longitude").alias("venue_longitude"),
    )


def refresh_batch(batch: DataFrame, points: DataFrame, out: str, radius_m: float) -> None:
    """Merge one batch of venue rows into the pairs, then into the catalog."""
    spark = batch.sparkSession
    catalog, pairs = os.path.join(out, "catalog"), os.path.join(out, "pairs")
    for table in (pairs, catalog):
        finish_stopped_merge(spark, table)

    changed, changed_parts = changed_versions(batch, catalog)
    before = stored_versions(spark, catalog, changed_parts).join(changed.select("venue_id"), "venue_id", "left_semi")
    old = radius_candidates(points, _located(before.filter(~F.col("is_closed"))), radius_m)
    new = radius_candidates(points, _located(changed.filter(~F.col("is_closed"))), radius_m)
    new = new.select(*PAIR_SCHEMA.names, _map_part().alias(PART)).persist()
    touched = parts_of(old.select(_map_part().alias(PART)).union(new.select(PART)))
    # A row without a venue keeps each part from becoming empty.
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in PAIR_SCHEMA]
    keepers = spark.range(1).select(*nulls, F.explode(F.lit(touched).cast("array<int>")).alias(PART))
    replaced = changed.select("venue_id").union(keepers.select("venue_id"))
    merge_rows(new.unionByName(keepers), pairs, ["venue_id"], replaced, touched)
    merge_rows(changed, catalog, ["venue_id"], None, changed_parts)
    for frame in (changed, new):
        frame.unpersist()


def start_incremental_refresh(venue_stream: DataFrame, areas: DataFrame, out: str, checkpoint: str,
                              radius_m: float = 500.0) -> StreamingQuery:
    """Start the refresh stream for the located rows of ``areas``."""
    located = areas.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = located.select("latitude", "longitude").distinct()

    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, points, out, radius_m)

    return (
        venue_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def refreshed_area_venues(spark: SparkSession, out: str, areas: DataFrame, limit: int | None = 100) -> DataFrame:
    """Each area row with its ``limit`` nearest venues as of the last batch."""
    pairs = read_merged(spark, os.path.join(out, "pairs"), PAIR_SCHEMA).filter(F.col("venue_id").isNotNull())
    joined = areas.join(nearest_per_point(pairs, limit), ["latitude", "longitude"], "inner")
    return joined.select(
        "postcode", "borough", "neighbourhood", "latitude", "longitude",
        "venue_id", "venue", "venue_latitude", "venue_longitude", "venue_category", "distance_m",
    )
