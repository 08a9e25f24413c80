"""Tables that stay current by merging batches of rows into them.

Such a table is Parquet partitioned by ``part``, a column that its writer
derives from the key.  A merge reads and rewrites only the parts that its rows
belong to, so its cost follows the batch and not the table's history.

Spark replaces parts one after another.  The new content is therefore written
whole to a folder of its own first.  Whatever merge comes next after a stop finds
that content and puts it in place before anything else, once, so no part is lost
half way and no later merge is undone.
A merge of rows that the table already holds leaves it as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
# Marks staged content that is in place (Parquet readers skip such files).
PLACED = "_PLACED"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that holds it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    location, files = _file_system(spark, path)
    return bool(files.exists(location))


def hashed_part(parts: int, *keys: str) -> Column:
    """One of ``parts`` parts of about equal size.  The number must stay the
    same for the life of a table; a part should fit one task."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def with_part(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])


def parts_of(rows: DataFrame) -> list[int]:
    """The parts that ``rows`` belong to, at most as many as the table has."""
    return [row[PART] for row in rows.select(PART).distinct().collect()]


def read_merged(spark: SparkSession, table: str, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
    """The table's rows, or those of ``parts`` alone; none before the first
    merge.  ``schema`` leaves out ``part``, the result has it."""
    if not path_exists(spark, table):
        # Spark knows this frame to be empty and leaves out what would be joined with it.
        nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in with_part(schema)]
        return spark.range(1).where(F.lit(False)).select(*nulls)
    rows = spark.read.schema(with_part(schema)).parquet(table)
    return rows if parts is None else rows.where(F.col(PART).isin(parts))


def _replace_parts(rows: DataFrame, table: str) -> None:
    # Rebalancing writes few files a part and splits a part too large for one task.
    (rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(table))


def finish_stopped_merge(spark: SparkSession, table: str) -> None:
    """Put in place what a stopped merge had written whole.  Call it before the
    table is read for a merge.  Such content is marked, and never used again."""
    pattern, files = _file_system(spark, f"{table}_merges/*/_SUCCESS")
    for status in list(files.globStatus(pattern) or []):
        staged = status.getPath().getParent().toString()
        if not path_exists(spark, f"{staged}/{PLACED}"):
            _replace_parts(spark.read.parquet(staged), table)
            _mark_placed(spark, staged)


def _mark_placed(spark: SparkSession, staged: str) -> None:
    marker, files = _file_system(spark, f"{staged}/{PLACED}")
    files.create(marker).close()


def merge_rows(rows: DataFrame, table: str, keys: list[str], replaced: DataFrame | None = None,
               parts: list[int] | None = None) -> None:
    """Put ``rows`` (with their ``part``) into the table.  ``parts`` are those
    that they belong to, if the caller has them already.

    Stored rows of the same parts go when ``keys`` match a row of
    ``replaced``, by default ``rows`` itself; null keys match each other.
    A part that loses rows must get at least one, or it stays as it was.
    Call ``finish_stopped_merge`` first, and repeat a merge that was stopped.
    """
    spark = rows.sparkSession
    parts = parts_of(rows) if parts is None else parts
    if not parts:
        return
    if not path_exists(spark, table):
        _replace_parts(rows, table)
        return
    schema = T.StructType([field for field in rows.schema if field.name != PART])
    stored = read_merged(spark, table, schema, parts).alias("stored")
    gone = (rows if replaced is None else replaced).select(*keys).alias("gone")
    match = [F.col(f"stored.{key}").eqNullSafe(F.col(f"gone.{key}")) for key in keys]
    attempt = f"{table}_merges/{uuid.uuid4().hex}"
    stored.join(gone, match, "left_anti").unionByName(rows).write.parquet(attempt)
    _replace_parts(spark.read.parquet(attempt), table)
    written, files = _file_system(spark, attempt)
    files.delete(written, True)
