"""Streaming maintenance of the response-derived tables.

Response area-venues: each micro-batch of stored responses is checked and
decoded by the rules of the batch job.  A postcode's rows are replaced when a
greater version ``(requested_at, response_id)`` arrives, so an older response
arriving late changes nothing, whatever the arrival order.  Unusable responses
go to the quarantine, one part per micro-batch.

Hourly volume: a streaming aggregation over one-hour windows of
``requested_at``; rows received more than a day after the request are
dropped before counting.  The window state lives in the checkpointed state
store (one row per hour), and each micro-batch replaces the windows it updated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from venuescope.functions.text import COMPETITOR
from venuescope.operators.profiles import pattern_counts
from venuescope.sources.merged_tables import PART, finish_stopped_merge, hashed_part, merge_rows, parts_of, read_merged
from venuescope.sources.responses import (
    RESPONSE_VENUE_COLUMNS,
    chosen_responses,
    first_group_items,
    is_late,
    item_rows,
    response_decode_quarantine,
    with_problem,
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("postcode", T.StringType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("venue_ref", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("venue_latitude", T.DoubleType()),
        T.StructField("venue_longitude", T.DoubleType()),
        T.StructField("venue_category", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("responses", T.LongType()),
        T.StructField("usable", T.LongType()),
    ]
)

# Parts of the written response table.
RESPONSE_PARTS = 32


def merge_responses(batch: DataFrame, batch_id: int, out: str, parts: int = RESPONSE_PARTS) -> None:
    """Merge one batch of stored responses into the tables below ``out``."""
    spark = batch.sparkSession
    table, quarantine = os.path.join(out, "items"), os.path.join(out, "quarantine")
    for written in (table, quarantine):
        finish_stopped_merge(spark, written)

    checked = chosen_responses(batch, keep_unusable=True).persist()
    unusable = response_decode_quarantine(checked).withColumn(PART, F.lit(batch_id).cast("int"))
    merge_rows(unusable, quarantine, ["response_id"])

    chosen = checked.filter(F.col("problem").isNull()).withColumn(PART, hashed_part(parts, "postcode"))
    stored = read_merged(spark, table, ITEM_SCHEMA, parts_of(chosen))
    version = F.struct("requested_at", "response_id")
    held = stored.groupBy("postcode").agg(F.max(version).alias("held"))
    newer = chosen.join(held, "postcode", "left").filter(F.col("held").isNull() | (version > F.col("held")))
    # A response without items keeps one row, which holds its version.
    items = F.posexplode_outer(first_group_items(F.col("doc"))).alias("item_pos", "item")
    rows = item_rows(newer.select("*", items), "requested_at", "response_id", PART).persist()
    merge_rows(rows, table, ["postcode"])
    for frame in (checked, rows):
        frame.unpersist()


def start_response_tables(response_stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the response area-venue table and the quarantine under ``out``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_responses(batch, batch_id, out)

    return (
        response_stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_response_venues(spark: SparkSession, out: str) -> DataFrame:
    """The response area-venue table: the items of each postcode's greatest
    version."""
    rows = read_merged(spark, os.path.join(out, "items"), ITEM_SCHEMA)
    return rows.filter(F.col("item_pos").isNotNull()).select(*RESPONSE_VENUE_COLUMNS)


def response_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Every unusable response seen by the stream, with the reason."""
    return read_merged(spark, os.path.join(out, "quarantine"), QUARANTINE_SCHEMA).drop(PART).distinct()


def competitor_counts(area_venues: DataFrame) -> DataFrame:
    """Competitor pairs per neighbourhood of the current response rows."""
    return pattern_counts(area_venues, "neighbourhood", COMPETITOR)


def hourly_volume_updates(response_stream: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Streaming counts per hour of requested_at: responses kept and usable."""
    kept = with_problem(response_stream).filter(~is_late(F.col("received_at"), F.col("requested_at"), max_lag_hours))
    counted = kept.groupBy(F.window("requested_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("problem").isNull()).alias("usable")
    )
    return counted.select(F.col("window.start").alias("window_start"), "responses", "usable")


def start_hourly_volume(response_stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the counts of every window in the table ``out``, a part per month."""
    updates = hourly_volume_updates(response_stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        finish_stopped_merge(batch.sparkSession, out)
        month = F.year("window_start") * 100 + F.month("window_start")
        merge_rows(batch.withColumn(PART, month), out, ["window_start"])

    return (
        updates.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def hourly_volume(spark: SparkSession, out: str) -> DataFrame:
    """The current counts of every window."""
    return read_merged(spark, out, VOLUME_SCHEMA).drop(PART)
