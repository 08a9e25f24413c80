"""Session construction and the shared work folder.

Jobs that write tables or checkpoints need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; the
library only reads the setting.  A local session without the setting (a
laptop, a unit test) gets a fresh folder made for that session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app_name: str = "venuescope",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    UTC time, Arrow transfer for pandas UDFs and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a new folder for the life of the session;
    a cluster session without one is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "before running jobs that write tables or checkpoints"
        )
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="venuescope-")
        sc.setCheckpointDir(_LOCAL_WORK_DIRS[key])
    return _LOCAL_WORK_DIRS[key]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder below the work folder for one job run."""
    return os.path.join(work_dir(spark), purpose, uuid.uuid4().hex)
