"""Written tables.

A derived table that several later steps read (the area-venue pairs, the
current catalog, the segments) is written once as Parquet and read back.
That cuts the lineage, so a lost executor recomputes from the written files
rather than from the raw inputs, and later scans get column pruning and
filter pushdown.  Every write goes to a new folder below the shared work
folder; nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from venuescope.session import new_run_dir


def write_table(frame: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``frame`` as Parquet (to ``path``, or a fresh folder named after
    ``name`` below the work folder) and return a scan of the written files."""
    spark = frame.sparkSession
    target = path or new_run_dir(spark, f"tables/{name}")
    frame.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
