"""Runnable streaming jobs of ``(spark, data_dir)``.

Each job streams an input table from ``data_dir`` (a folder of arriving
files, or the single table file), processes everything available, stops,
and returns the maintained table.  Checkpoints and tables go to a new folder
below the shared work folder; starting the same job again with that folder
resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from venuescope.plans import pipeline
from venuescope.session import new_run_dir
from venuescope.sources.catalog import written_catalog
from venuescope.sources.tables import VENUE_RESPONSES, VENUES, Tables, table_path
from venuescope.streaming import catalog_stream, refresh, response_stream

# Files read per micro-batch.  Each batch has a fixed cost, so a backlog is
# taken in large batches; the bound keeps one batch's input within what the
# cluster holds.
FILES_PER_BATCH = 1000


def source_path(spark: SparkSession, root: str, name: str) -> str:
    """Stream source path for table ``name`` under ``root``: a folder of
    arriving files when it is a folder, else a pattern matching the single
    file (the file source needs a folder or a pattern)."""
    plain = table_path(root, name)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(plain)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(location) and files.getFileStatus(location).isDirectory():
        return plain
    return plain[:-1] + "[t]"


def _stream(spark: SparkSession, root: str, name: str, schema, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(spark, root, name))


def venue_catalog_stream_upsert(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Stream venue versions into the current-venues table."""
    run = run_dir or new_run_dir(spark, "streams/venue_catalog")
    query = catalog_stream.start_catalog_upsert(
        _stream(spark, root, "venues", VENUES), os.path.join(run, "table"), os.path.join(run, "checkpoint")
    )
    query.awaitTermination()
    return written_catalog(spark, os.path.join(run, "table"))


def response_stream_area_venues(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Stream stored responses into the response area-venue table."""
    run = run_dir or new_run_dir(spark, "streams/response_venues")
    query = response_stream.start_response_tables(
        _stream(spark, root, "venue_responses", VENUE_RESPONSES), os.path.join(run, "tables"),
        os.path.join(run, "checkpoint"),
    )
    query.awaitTermination()
    return response_stream.current_response_venues(spark, os.path.join(run, "tables"))


def response_stream_competitor_counts(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Competitor counts per name over the streamed response rows."""
    return response_stream.competitor_counts(response_stream_area_venues(spark, root, run_dir))


def hourly_response_volume(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Responses and usable responses per hour of request, late rows dropped."""
    run = run_dir or new_run_dir(spark, "streams/hourly_volume")
    query = response_stream.start_hourly_volume(
        _stream(spark, root, "venue_responses", VENUE_RESPONSES), os.path.join(run, "table"),
        os.path.join(run, "checkpoint"),
    )
    query.awaitTermination()
    return response_stream.hourly_volume(spark, os.path.join(run, "table"))


def area_venues_incremental_refresh(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Keep the area-venue table current as venue batches arrive."""
    run = run_dir or new_run_dir(spark, "streams/area_venues_refresh")
    areas = pipeline.written_directory(Tables(spark, root))
    query = refresh.start_incremental_refresh(
        _stream(spark, root, "venues", VENUES), areas, os.path.join(run, "tables"),
        os.path.join(run, "checkpoint"), pipeline.RADIUS_M,
    )
    query.awaitTermination()
    return refresh.refreshed_area_venues(spark, os.path.join(run, "tables"), areas, pipeline.VENUE_LIMIT)
