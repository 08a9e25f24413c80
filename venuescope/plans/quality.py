"""Input table reports: shapes and repeated rows.  They read the files with
their own schema, so that added columns count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.sources.tables import INPUT_TABLES, table_path


def table_shapes(spark: SparkSession, root: str, tables=INPUT_TABLES) -> DataFrame:
    """table_name, n_rows and n_columns (top-level) of each input table.
    Row counts come from Parquet footers."""
    parts = []
    for name in tables:
        df = spark.read.parquet(table_path(root, name))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name.lower()).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row, so that long texts are compared without being
    shuffled.  Nulls differ from the text 'null', timestamps keep their
    microseconds, and -0.0 equals 0.0."""
    exact = {"timestamp": F.unix_micros, "double": lambda c: c + F.lit(0.0), "float": lambda c: c + F.lit(0.0)}
    fields = [exact.get(kind, lambda c: c)(F.col(f"`{name}`")).alias(name) for name, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def duplicate_row_report(spark: SparkSession, root: str, tables=INPUT_TABLES) -> DataFrame:
    """table_name, n_rows, n_distinct_rows (exact repeats removed, nested
    values and nulls compared as values) and n_distinct_first (distinct
    non-null values of the first column)."""
    parts = []
    for name in tables:
        df = spark.read.parquet(table_path(root, name))
        first = df.columns[0]
        # Each distinct count groups by its own value; one aggregate with both
        # would shuffle every row twice.
        copies = df.groupBy(row_digest(df).alias("row")).count()
        whole = copies.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"), F.count("row").alias("n_distinct_rows"))
        firsts = df.agg(F.count_distinct(F.col(first)).alias("n_distinct_first"))
        parts += [counts.withColumn("table_name", F.lit(name)) for counts in (whole, firsts)]
    counted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = ("n_rows", "n_distinct_rows", "n_distinct_first")
    return counted.groupBy("table_name").agg(*[F.max(n).alias(n) for n in names])
